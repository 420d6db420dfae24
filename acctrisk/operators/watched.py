"""Derive the events of listed accounts from the parties they watch, without building the export.

An export pairs every transfer of a hub with every account that watches it, so it can be far larger than the input.
However, only a party's latest events can appear in a window, and only its first event can determine a label.

Each row of ``watches`` has an ``acct``, its ``label``, its list entry count (``times_listed``), a ``flag`` and a party.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from acctrisk.operators.events import clean_events, content_order, time_order
from acctrisk.operators.joins import find_hot_key_hashes
from acctrisk.operators.ordering import top_n_per_group
from acctrisk.operators.sequences import truncate
from acctrisk.operators.transfers import PARTY_KEY
from acctrisk.schema import ALERT, EVENT_VALUES
from acctrisk.session import partition_count, task_count
from acctrisk.workspace import COMPACT, materialize

EVENT_TIME_COLUMNS = ("txn_day", "seconds")
_EVENT_FIELDS = (*EVENT_TIME_COLUMNS, *EVENT_VALUES)


def label_watches(watches: DataFrame) -> DataFrame:
    """Replace ``list_name`` with a ``label``: 1 for the alert list, 0 for any other."""
    return watches.withColumn("label", (col("list_name") == ALERT).cast("int")).drop(
        "list_name"
    )


def build_party_activity(sides: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the cleaned transfers that have a valid date and time, keyed by party."""
    return materialize(
        clean_events(sides).select(*PARTY_KEY, *_EVENT_FIELDS, *extra_columns),
        **COMPACT,
    )


def join_party_activity(
    activity: DataFrame, watches: DataFrame, length: int, *extra_aggs: Column
) -> DataFrame:
    """Inner-join watches to their party's aggregated activity and materialize the result, shuffling events once.

    Each watch gets the time of the party's first event, any ``extra_aggs``, and the party's last ``length`` events as
    ``recent``, latest first. Hot keys in the events or watches are aggregated separately to avoid skew.
    """
    spark = activity.sparkSession
    n_events = activity.count()
    first_event_time = F.min(struct(*EVENT_TIME_COLUMNS))
    aggs = [
        *(first_event_time[name].alias(name) for name in EVENT_TIME_COLUMNS),
        *extra_aggs,
    ]
    latest_events = collect_list(when(col("recency") <= length, struct(*_EVENT_FIELDS)))
    recent = sort_array(latest_events, asc=False).alias("recent")
    hot_hashes = []
    # Equal values hash differently if their types differ.
    if activity.select(PARTY_KEY).dtypes == watches.select(PARTY_KEY).dtypes:
        hot_hashes = find_hot_key_hashes(
            activity, PARTY_KEY, n_events
        ) + find_hot_key_hashes(watches, PARTY_KEY)
    is_hot = xxhash64(*PARTY_KEY).isin(hot_hashes)

    recency = row_number().over(
        Window.partitionBy(PARTY_KEY).orderBy(*map(desc, _EVENT_FIELDS))
    )
    repartitioned = activity.filter(~is_hot).repartition(
        partition_count(spark, n_events), *PARTY_KEY
    )
    summaries = (
        repartitioned.withColumn("recency", recency)
        .groupBy(PARTY_KEY)
        .agg(*aggs, recent)
    )
    joined = summaries.join(watches.filter(~is_hot).hint("merge"), PARTY_KEY)
    if hot_hashes:
        hot_latest = top_n_per_group(
            activity.filter(is_hot),
            PARTY_KEY,
            _EVENT_FIELDS,
            length,
            "recency",
            descending=True,
        )
        hot_summaries = (
            activity.filter(is_hot)
            .groupBy(PARTY_KEY)
            .agg(*aggs)
            .join(hot_latest.groupBy(PARTY_KEY).agg(recent), PARTY_KEY)
        )
        hot_watches = watches.filter(is_hot).repartition(task_count(spark), "acct")
        joined = joined.unionByName(
            hot_watches.join(broadcast(hot_summaries), PARTY_KEY)
        )
    return materialize(joined.drop(*PARTY_KEY), **COMPACT)


def get_recent_events(watch_activity: DataFrame, length: int) -> DataFrame:
    """Explode ``join_party_activity`` output into the events that could be among each account's last ``length``."""
    exploded = watch_activity.select(
        "acct",
        "label",
        "flag",
        "times_listed",
        posexplode("recent").alias("later", "event"),
    )
    # An account listed k times gets k copies of each event, capped by the slots left after the party's later events.
    remaining_slots = greatest(length - col("later") * col("times_listed"), lit(0))
    copies = array_repeat(
        lit(0), least(remaining_slots, col("times_listed")).cast("int")
    )
    return exploded.withColumn("copy", explode(copies)).select(
        "acct", "label", "flag", "event.*"
    )


def get_latest_windows(events: DataFrame, length: int) -> DataFrame:
    """Return each account's last ``length`` events, breaking time ties by label and then content, as in the exports.

    A small file can explode into more events than one task can sort. Only hot accounts are therefore truncated before
    the shuffle, and the remaining events are sorted in partitions sized by row count.
    """
    order = [*time_order(), *content_order()]
    n_events = events.count()
    if hot_hashes := find_hot_key_hashes(events, ["acct"], n_events):
        is_hot = xxhash64("acct").isin(hot_hashes)
        events = events.filter(~is_hot).unionByName(
            truncate(events.filter(is_hot), length, order=order).drop("slot")
        )
    return truncate(
        events.repartition(partition_count(events.sparkSession, n_events), "acct"),
        length,
        order=order,
    )
