"""An order-invariant baseline model that the sequence classifier is expected to outperform."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
    zip_with,
)

from acctrisk.errors import InputError
from acctrisk.functions.columns import json_literal, coalesce_zero
from acctrisk.functions.scores import sigmoid
from acctrisk.model.dataset import Dataset
from acctrisk.operators.metrics import roc_auc
from acctrisk.operators.splits import TRAIN, VALIDATION, compute_split_sizes
from acctrisk.settings import Settings
from acctrisk.workspace import materialize

log = logging.getLogger(__name__)

# Sentinel feature index appended to every event, used to count the events per account.
_EVENT = -1


def mean_vectors(dataset: Dataset) -> DataFrame:
    """Return each account's ``mean`` event vector over its window, excluding padding."""
    exploded = dataset.features.encode(dataset.windows).withColumn(
        "index", explode(array_append("ones", _EVENT))
    )
    is_event = col("index") == _EVENT
    account_totals = (
        exploded.groupBy("acct", "index")
        .agg(count("*").alias("count"), F.sum("amount_z").alias("amounts"))
        .groupBy("acct")
        .agg(
            F.sum(when(is_event, col("count"))).alias("events"),
            coalesce_zero(F.sum(when(is_event, col("amounts")))).alias("amounts"),
            collect_list(struct("index", "count")).alias("counts"),
        )
    )

    def compute_feature_mean(counts: Column, index: Column) -> Column:
        return (
            coalesce_zero(counts[index]) + when(index == 0, col("amounts")).otherwise(0)
        ) / col("events")

    count_maps = array_repeat(map_from_entries("counts"), dataset.features.width)
    return account_totals.select(
        "acct", transform(count_maps, compute_feature_mean).alias("mean")
    )


def score_baseline(
    events: DataFrame, settings: Settings, reg_param: float = 0.01
) -> DataFrame:
    """Fit a class-weighted logistic regression to the training accounts' mean vectors, and score every account."""
    dataset = Dataset.from_events(events, settings).with_split(settings)
    accounts = materialize(dataset.labels.join(mean_vectors(dataset), "acct"))
    pos_weight = (
        compute_split_sizes(accounts, settings.validation_split).first().pos_weight
    )
    if not pos_weight:
        raise InputError("the baseline needs training accounts of both labels")
    examples = accounts.withColumns(
        {
            "features": array_to_vector("mean"),
            "weight": when(col("label") == 1, pos_weight).otherwise(1.0),
        }
    )
    estimator = LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-4)
    model = estimator.fit(examples.filter(col("split") == TRAIN))
    # The fitted model references its SparkSession, which can't always be serialised to tasks, so use only its weights.
    coefficients = json_literal(model.coefficients.toArray().tolist(), "array<double>")
    terms = zip_with(
        "mean", coefficients, lambda value, coefficient: value * coefficient
    )
    logit = aggregate(terms, lit(model.intercept), lambda acc, x: acc + x)
    scores = accounts.select(
        "acct", "label", "split", sigmoid(logit).alias("probability")
    )
    auc = (
        roc_auc(scores.filter(col("split") == VALIDATION), score="probability")
        .first()
        .auc
    )
    log.info("order-free baseline: validation AUC %s", auc)
    return scores
