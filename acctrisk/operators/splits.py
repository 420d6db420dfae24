"""Reproducible, stratified train/validation splits and folds of labelled accounts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
    xxhash64,
)

from acctrisk.operators.ordering import with_row_numbers

TRAIN, VALIDATION = "train", "validation"


def compute_split_sizes(accounts: DataFrame, validation_fraction: float) -> DataFrame:
    """Return one row with the training and validation account counts per label and the class weight.

    The validation size is ``validation_fraction`` of all accounts, rounded up, and is allocated to the labels by the
    largest remainder method, with ties going to label 1. ``pos_weight`` balances the two classes in training.
    """
    numerator, denominator = Fraction(str(validation_fraction)).as_integer_ratio()
    counts = accounts.agg(
        count("*").alias("n_accounts"), count_if(col("label") == 1).alias("positives")
    )
    return (
        counts.withColumn(
            "n_validation",
            expr(
                f"(CAST(n_accounts AS DECIMAL(19)) * {numerator} + {denominator - 1}) DIV {denominator}"
            ),
        )
        # With two labels, the largest remainder method is equivalent to rounding half up.
        .withColumn(
            "held_positives",
            expr(
                "(CAST(n_validation AS DECIMAL(19)) * 2 * positives + n_accounts) DIV greatest(2 * n_accounts, 1)"
            ),
        )
        .withColumn("held_negatives", col("n_validation") - col("held_positives"))
        .withColumn(
            "train_negatives",
            col("n_accounts") - col("positives") - col("held_negatives"),
        )
        .withColumn("train_positives", col("positives") - col("held_positives"))
        .withColumn("pos_weight", try_divide("train_negatives", "train_positives"))
        .drop("positives")
    )


def stratified_split(
    accounts: DataFrame, validation_fraction: float, seed: int
) -> DataFrame:
    """Add ``split`` to a DataFrame of ``acct`` and ``label``, using the exact sizes from ``compute_split_sizes``."""
    sizes = compute_split_sizes(accounts, validation_fraction).first()
    holdout_size = when(col("label") == 1, sizes.held_positives).otherwise(
        sizes.held_negatives
    )
    split = when(col("draw") <= holdout_size, VALIDATION).otherwise(TRAIN)
    return (
        _with_random_rank(accounts, seed, sizes.n_accounts)
        .withColumn("split", split)
        .drop("draw")
    )


def stratified_folds(accounts: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add ``fold``, from 1 to ``num_folds``. Within a label, fold sizes differ by at most one account."""
    fold = ((col("draw") - 1) % num_folds + 1).cast("int")
    return (
        _with_random_rank(accounts, f"folds {seed}")
        .withColumn("fold", fold)
        .drop("draw")
    )


def _with_random_rank(
    accounts: DataFrame, seed: int | str, max_rows: int | None = None
) -> DataFrame:
    """Number each label's accounts in a pseudo-random order that depends only on the seed and the accounts."""
    return with_row_numbers(
        accounts,
        ["label"],
        [xxhash64(lit(seed), "acct"), "acct"],
        "draw",
        at_most=max_rows,
    )
