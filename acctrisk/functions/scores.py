"""Numerically stable probabilities and losses from logits of any magnitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p

from acctrisk.functions.columns import to_column


def sigmoid(logit: Column | str) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-to_column(logit)))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def log_loss(
    logit: Column | str, label: Column | str, pos_weight: Column | float
) -> Column:
    """Compute the per-account log loss, weighting the positive class by ``pos_weight``."""
    logit, label = to_column(logit), to_column(label)
    return label * pos_weight * softplus(-logit) + (1 - label) * softplus(logit)
