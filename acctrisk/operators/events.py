"""Label, clean and order the events from the two neighbourhood exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from acctrisk.functions.columns import evaluate_once, coalesce_zero
from acctrisk.functions.parsing import (
    hour_text,
    coalesce_unknown,
    to_number,
    to_seconds,
)
from acctrisk.operators.ordering import with_row_numbers
from acctrisk.schema import ALERT, CANDIDATE, CATEGORY_COLUMNS, EVENT_VALUES, FLAGS


def union_labelled(alert_events: DataFrame, candidate_events: DataFrame) -> DataFrame:
    """Union both inputs by column name, with ``label`` 1 for alert events and 0 for candidate events."""
    return alert_events.withColumn("label", lit(1)).unionByName(
        candidate_events.withColumn("label", lit(0)), allowMissingColumns=True
    )


def is_time_missing() -> Column:
    """Return a predicate that is true when the date or time is null."""
    return col("txn_date").isNull() | col("txn_time").isNull()


def drop_missing_time(events: DataFrame) -> DataFrame:
    """Drop events with a null date or time."""
    return events.filter(~is_time_missing())


def drop_malformed_time(events: DataFrame) -> DataFrame:
    """Parse the date and time into ``txn_day`` and ``seconds``, dropping events that fail to parse."""
    time_struct = struct(
        to_number("txn_date").alias("txn_day"), to_seconds("txn_time").alias("seconds")
    )
    parsed = (
        events.withColumn("_time", evaluate_once(time_struct))
        .select("*", "_time.*")
        .drop("_time")
    )
    return parsed.filter(col("txn_day").isNotNull() & col("seconds").isNotNull())


def fill_amount(events: DataFrame) -> DataFrame:
    """Parse ``txn_amt`` into a numeric ``amount`` column, defaulting to 0."""
    return events.withColumn("amount", coalesce_zero(to_number("txn_amt")))


def fill_categories(events: DataFrame) -> DataFrame:
    """Add ``txn_hour`` and fill nulls with "unknown" in every category column present in ``events``."""
    events = events.withColumn("txn_hour", hour_text("txn_time"))
    return events.withColumns(
        {
            name: coalesce_unknown(name)
            for name in CATEGORY_COLUMNS
            if name in events.columns
        }
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Drop events without a valid date and time, then parse and fill the remaining values.

    Duplicates and null accounts are retained. Supports streaming DataFrames.
    """
    valid_events = drop_malformed_time(drop_missing_time(events))
    return fill_categories(fill_amount(valid_events)).drop(
        "txn_date", "txn_time", "txn_amt"
    )


def time_order() -> list[Column]:
    """Return sort keys for day, then time of day, with alert events first on ties."""
    return [col("txn_day"), col("seconds"), -col("label")]


def file_order() -> list[Column]:
    """Return the ``time_order`` sort keys, with the source line number as the final tiebreaker."""
    return [*time_order(), col("line_no")]


def flag_rank() -> Column:
    """Return the 1-based position of ``flag`` in ``FLAGS``, or 0 for any other value."""
    ranks = (when(col("flag") == flag, rank) for rank, flag in enumerate(FLAGS, 1))
    return coalesce(*ranks, lit(0))


def content_order() -> list[Column]:
    """Return tiebreakers for simultaneous events with no file order: flag, amount, then the other categories."""
    return [flag_rank(), *map(col, EVENT_VALUES)]


def drop_missing_account(events: DataFrame) -> DataFrame:
    """Drop events with a null account."""
    return events.filter(col("acct").isNotNull())


def with_position(events: DataFrame) -> DataFrame:
    """Add ``pos``, each cleaned event's row number in its account's history, or null if the account is null."""
    numbered = with_row_numbers(events, ["acct"], file_order(), "pos")
    return numbered.withColumn("pos", when(col("acct").isNotNull(), col("pos")))


def earliest_label() -> Column:
    """Aggregate to the earliest event's label, so an account on both lists is not always labelled 1."""
    return min_by("label", struct(*time_order())).alias("label")


def account_labels(events: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Return one row per account with its ``label`` and any additional aggregates."""
    return (
        drop_missing_account(events).groupBy("acct").agg(earliest_label(), *extra_aggs)
    )


def select_scoring_accounts(accounts: DataFrame) -> DataFrame:
    """Return the accounts to score, which are those labelled 0."""
    return accounts.filter(col("label") == 0)


def label_report(events: DataFrame, length: int) -> DataFrame:
    """Report each account's label, whether it is scored, and how many events a window of ``length`` truncates."""
    in_both = (F.min("label") < F.max("label")).alias("in_both")
    return account_labels(events, [in_both, count("*").alias("n_events")]).select(
        "acct",
        "label",
        "in_both",
        (col("label") == 0).alias("to_score"),
        "n_events",
        greatest(col("n_events") - length, lit(0)).alias("n_truncated"),
    )


def cleaning_report(alert_events: DataFrame, candidate_events: DataFrame) -> DataFrame:
    """Count rows per source and overall: total, missing a date or time, malformed, and retained."""
    is_valid = to_number("txn_date").isNotNull() & to_seconds("txn_time").isNotNull()
    counts = [
        count("*").alias("rows"),
        count_if(is_time_missing()).alias("missing"),
        count_if(is_valid).alias("kept"),
    ]
    alert_counts, candidate_counts = (
        events.agg(*counts).withColumn("source", explode(lit([name, "all"])))
        for name, events in ((ALERT, alert_events), (CANDIDATE, candidate_events))
    )
    return (
        alert_counts.union(candidate_counts)
        .groupBy("source")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum("missing").alias("n_missing"),
            F.sum(col("rows") - col("missing") - col("kept")).alias("n_malformed"),
            F.sum("kept").alias("n_kept"),
        )
    )
