"""Validation metrics for DataFrames with ``label`` and ``logit`` columns, computed per ``group_cols``."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from acctrisk.functions.columns import to_column, coalesce_zero
from acctrisk.functions.scores import log_loss, sigmoid
from acctrisk.operators.joins import lookup
from acctrisk.operators.ordering import search_sorted, with_running_totals
from acctrisk.workspace import materialize


def clean_logits(raw_logits: DataFrame) -> DataFrame:
    """Drop null logits and the duplicate rows left by retries."""
    return raw_logits.filter(col("logit").isNotNull()).distinct()


def _label_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _pair_count(left: Column, right: Column) -> Column:
    """Count pairs with exact decimal arithmetic so that equal AUCs compare as equal."""
    return left.cast("decimal(19)") * right


def _normalise_auc(doubled_u_statistic: Column) -> Column:
    return try_divide(
        doubled_u_statistic.cast("double"),
        _pair_count(F.sum("positives"), 2 * F.sum("negatives")).cast("double"),
    )


def weighted_log_loss(
    scores: DataFrame, group_cols: Sequence[str], pos_weight: Column | float
) -> DataFrame:
    """Compute ``n_accounts`` and the mean class-weighted log ``loss`` per group."""
    loss = avg(log_loss("logit", "label", pos_weight))
    return scores.groupBy(*group_cols).agg(
        count("*").alias("n_accounts"), loss.alias("loss")
    )


def roc_auc(
    scores: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "logit",
    max_rows: int | None = None,
    pos_weight: float | str | None = None,
) -> DataFrame:
    """Compute the exact ``auc``: the fraction of positive-negative pairs ranked correctly, with ties counting half.

    If ``pos_weight`` is given (a value or column name), the same pass also computes the ``loss`` of ``weighted_log_loss``.
    """
    label_counts = scores.groupBy(*group_cols, score).agg(*_label_counts())
    cumulative = with_running_totals(
        label_counts,
        group_cols,
        [score],
        sums={"at_or_below": "negatives"},
        at_most=max_rows,
    )
    return cumulative.groupBy(*group_cols).agg(*_auc_aggregates(score, pos_weight))


@lru_cache
def _auc_aggregates(score: str, pos_weight: float | str | None) -> tuple[Column, ...]:
    """Build the ``roc_auc`` aggregates. Cached because they are slow to build and needed after every training epoch."""
    positives = col("positives")
    negatives = col("negatives")
    aggregates = (
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        _normalise_auc(
            F.sum(_pair_count(positives, 2 * col("at_or_below") - negatives))
        ).alias("auc"),
    )
    if pos_weight is None:
        return aggregates
    weight = to_column(pos_weight)
    losses = positives * log_loss(score, lit(1), weight) + negatives * log_loss(
        score, lit(0), weight
    )
    return *aggregates, try_divide(F.sum(losses), F.sum(positives + negatives)).alias(
        "loss"
    )


def roc_auc_bounds(
    scores: DataFrame, group_cols: Sequence[str], num_quantiles: int = 127
) -> DataFrame:
    """Compute guaranteed AUC bounds, ``auc_low`` and ``auc_high``, without sorting the scores.

    Scores are binned at quantiles of the negatives. Each boundary gets its own bin, in which all pairs tie.
    Only pairs strictly between adjacent boundaries have an unknown order: at most about ``1 / num_quantiles`` of all pairs.
    """
    scores = materialize(scores.select(*group_cols, "label", "logit"))
    negative_logits = when(col("label") == 0, col("logit"))
    quantiles = scores.groupBy(*group_cols).agg(
        percentile_approx(
            negative_logits,
            [i / (num_quantiles + 1) for i in range(1, num_quantiles + 1)],
            20 * num_quantiles,
        ).alias("points")
    )
    binned = search_sorted(
        lookup(scores, materialize(quantiles), group_cols),
        col("points"),
        col("logit"),
        num_quantiles,
        "place",
    )
    is_between_boundaries = ~get("points", col("place") - 1).eqNullSafe(col("logit"))
    bin_counts = binned.groupBy(
        *group_cols, "place", is_between_boundaries.alias("between")
    ).agg(*_label_counts())

    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy("place", "between")
    )
    uncertainty = when(col("between"), col("negatives")).otherwise(0)
    midpoint = 2 * col("at_or_below") - col("negatives")
    return (
        bin_counts.withColumn("at_or_below", cumulative_negatives)
        .groupBy(*group_cols)
        .agg(
            F.sum(col("positives") + col("negatives")).alias("n_accounts"),
            _normalise_auc(
                F.sum(_pair_count(col("positives"), midpoint - uncertainty))
            ).alias("auc_low"),
            _normalise_auc(
                F.sum(_pair_count(col("positives"), midpoint + uncertainty))
            ).alias("auc_high"),
        )
    )


def replay_early_stopping(aucs: DataFrame, runs: DataFrame) -> DataFrame:
    """Replay early stopping on each run's ``auc`` per ``epoch`` to find its best epoch and stopping epoch.

    Only a strictly higher AUC counts as an improvement. Each window partition is bounded by one run's epoch limit.
    """
    epoch_window = Window.partitionBy("run_id").orderBy("epoch")
    preceding_window = epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    is_improvement = coalesce(
        col("auc") > coalesce(F.max("auc").over(preceding_window), lit(-1.0)),
        lit(False),
    )
    last_improvement_row = coalesce_zero(
        F.max(when(col("improves"), col("turn"))).over(epoch_window)
    )
    replayed = (
        runs.select("run_id", "epochs", "early_stopping_patience")
        .join(aucs, "run_id")
        .filter(col("epoch") <= col("epochs"))
        .withColumns(
            {"improves": is_improvement, "turn": row_number().over(epoch_window)}
        )
        .withColumn(
            "exhausted",
            col("turn") - last_improvement_row >= col("early_stopping_patience"),
        )
        .withColumn("after_stop", count_if("exhausted").over(preceding_window) > 0)
        .filter(~col("after_stop"))
        .groupBy("run_id")
        .agg(
            F.max(when(col("improves"), col("epoch"))).alias("best_epoch"),
            F.max("auc").alias("best_auc"),
            F.max("epoch").alias("stop_epoch"),
            bool_or("exhausted").alias("stopped_early"),
        )
    )
    return (
        runs.select("run_id")
        .join(replayed, "run_id", "left")
        .fillna(False, "stopped_early")
    )


def cutoff_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall and false positive rate using each distinct logit as an inclusive threshold."""
    label_counts = materialize(
        scores.groupBy(*group_cols, col("logit").alias("threshold")).agg(
            *_label_counts()
        )
    )
    totals = label_counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("positives", "negatives"))
    )
    cumulative = with_running_totals(
        label_counts,
        group_cols,
        ["threshold"],
        sums={"true_positives": "positives", "false_positives": "negatives"},
        descending=True,
    )
    n_flagged = col("true_positives") + col("false_positives")
    return lookup(cumulative, totals, group_cols).select(
        *group_cols,
        "threshold",
        n_flagged.alias("n_flagged"),
        "true_positives",
        try_divide("true_positives", n_flagged).alias("precision_rate"),
        try_divide("true_positives", "all_positives").alias("recall_rate"),
        try_divide("false_positives", "all_negatives").alias("false_positive_rate"),
    )


def calibration_curve(
    scores: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate in equal-width probability bins."""
    bin_index = least(floor(col("probability") * num_bins), lit(num_bins - 1)).cast(
        "int"
    )
    return (
        scores.withColumn("probability", sigmoid("logit"))
        .groupBy(*group_cols, bin_index.alias("band"))
        .agg(
            count("*").alias("n_accounts"),
            avg("probability").alias("mean_probability"),
            avg("label").alias("alert_rate"),
        )
    )
