"""Summary statistics of cleaned events to guide feature selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from acctrisk.functions.parsing import whole_day
from acctrisk.operators.events import account_labels, drop_missing_account
from acctrisk.operators.features import FeatureState
from acctrisk.operators.joins import lookup
from acctrisk.operators.ordering import with_running_totals
from acctrisk.schema import BEFORE_LEVEL, CATEGORY_COLUMNS, FROM, NEXT_LEVEL, TO
from acctrisk.workspace import materialize

_CATEGORY = ["source_column", "category"]


def build_account_profiles(events: DataFrame) -> DataFrame:
    """Summarise each account's full history in one row: amount statistics, flag shares and most frequent channel."""
    required_cols = [
        "acct",
        "label",
        "txn_day",
        "seconds",
        "amount",
        "flag",
        "channel_type",
    ]
    events = materialize(drop_missing_account(events).select(required_cols))
    share_cols = {
        flag: f"share_{flag.lower()}" for flag in (FROM, TO, NEXT_LEVEL, BEFORE_LEVEL)
    }
    share_exprs = [
        (count_if(col("flag") == flag) / count("*")).alias(name)
        for flag, name in share_cols.items()
    ]
    totals = account_labels(events, [count("*").alias("n_events"), *share_exprs])
    active_days = events.groupBy("acct").agg(
        count_distinct(whole_day("txn_day")).alias("active_days")
    )
    top_channels = (
        events.groupBy("acct", "channel_type")
        .count()
        .groupBy("acct")
        .agg(
            F.min(struct(-col("count"), "channel_type"))["channel_type"].alias(
                "top_channel"
            )
        )
    )
    joined = (
        totals.join(active_days, "acct")
        .join(_compute_amount_statistics(events), "acct")
        .join(top_channels, "acct")
    )
    amount_cols = ["amount_mean", "amount_median", "amount_max"]
    return joined.select(
        "acct",
        "label",
        "n_events",
        "active_days",
        *amount_cols,
        *share_cols.values(),
        "top_channel",
    )


def _compute_amount_statistics(events: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum amount per account.

    The median uses running counts because ``percentile`` would hold an account's amounts in memory.
    """
    amount_counts = materialize(events.groupBy("acct", "amount").count())
    event_counts = amount_counts.groupBy("acct").agg(F.sum("count").alias("size"))
    cumulative = with_running_totals(
        lookup(amount_counts, materialize(event_counts), "acct"),
        ["acct"],
        ["amount"],
        sums={"last": "count"},
    )
    midpoint = col("size") / 2
    spans_midpoint = (col("last") >= midpoint) & (
        col("last") - col("count") <= midpoint
    )
    return cumulative.groupBy("acct").agg(
        (F.sum(col("amount") * col("count")) / F.sum("count")).alias("amount_mean"),
        avg(when(spans_midpoint, col("amount"))).alias("amount_median"),
        F.max("amount").alias("amount_max"),
    )


def compute_category_lift(events: DataFrame) -> DataFrame:
    """Compute each category's event counts by label and ``lift``, its rate in alert events relative to candidate events."""
    counts = materialize(
        events.unpivot("label", CATEGORY_COLUMNS, *_CATEGORY)
        .groupBy(_CATEGORY)
        .agg(
            count_if(col("label") == 1).alias("n_alert"),
            count_if(col("label") == 0).alias("n_candidate"),
        )
    )
    first_col_counts = counts.filter(col("source_column") == CATEGORY_COLUMNS[0])
    alert_total, candidate_total = (
        lit(total)
        for total in first_col_counts.agg(
            F.sum("n_alert"), F.sum("n_candidate")
        ).first()
    )
    lift = try_divide(
        try_divide("n_alert", alert_total), try_divide("n_candidate", candidate_total)
    )
    return counts.withColumn("lift", lift)


def compute_feature_drift(events: DataFrame, saved_state: FeatureState) -> DataFrame:
    """Count events and accounts per category, marking it "known", "unseen" or "unused" against the saved vocabulary."""
    current_counts = (
        events.unpivot("acct", CATEGORY_COLUMNS, *_CATEGORY)
        .groupBy(_CATEGORY)
        .agg(count("*").alias("n_events"), count_distinct("acct").alias("n_accounts"))
    )
    vocabulary = (
        saved_state.table.filter(col("source_column").isin(*CATEGORY_COLUMNS))
        .select(*_CATEGORY)
        .distinct()
    )
    status = (
        when(isnull("n_events"), "unused")
        .when(col("saved"), "known")
        .otherwise("unseen")
    )
    return (
        current_counts.join(
            vocabulary.withColumn("saved", lit(True)), _CATEGORY, "full"
        )
        .select(*_CATEGORY, status.alias("status"), "n_events", "n_accounts")
        .fillna(0)
    )
