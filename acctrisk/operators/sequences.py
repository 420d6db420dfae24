"""Operators for building one sequence per account from cleaned events.

An account's *window* is the events retained after truncation, one row per event with its position in ``slot``.
Truncation happens before encoding or aggregation, which bounds the data per account.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from acctrisk.functions.columns import coalesce_zero
from acctrisk.functions.vectors import PRE, padding_step, pad, validate_side
from acctrisk.operators.events import file_order, drop_missing_account
from acctrisk.operators.features import FeatureState
from acctrisk.operators.ordering import Keys, top_n_per_group


def truncate(
    events: DataFrame,
    length: int,
    truncating: str = PRE,
    order: Keys | None = None,
    by: Sequence[str] = ("acct",),
) -> DataFrame:
    """Truncate each account's history to a window of at most ``length`` events.

    "pre" truncation keeps the last events and puts the latest in slot ``length``. "post" truncation
    keeps the first events and puts the earliest in slot 1.
    """
    keep_last = validate_side(truncating) == PRE
    truncated = top_n_per_group(
        drop_missing_account(events),
        by,
        order or file_order(),
        length,
        "slot",
        descending=keep_last,
    )
    return (
        truncated.withColumn("slot", length - col("slot") + 1)
        if keep_last
        else truncated
    )


def collect_steps(encoded: DataFrame, by: Sequence[str] = ("acct",)) -> DataFrame:
    """Aggregate each encoded window into one row, with its ``steps`` in slot order."""
    sorted_steps = sort_array(collect_list(struct("slot", "amount_z", "ones")))
    steps = arrays_zip(
        col("steps.amount_z").alias("amount_z"), col("steps.ones").alias("ones")
    )
    return (
        encoded.groupBy(*by).agg(sorted_steps.alias("steps")).withColumn("steps", steps)
    )


def pack_windows(windows: DataFrame) -> DataFrame:
    """Aggregate each account's events into a ``window`` array in slot order."""
    event = struct("slot", *windows.drop("acct", "slot").columns)
    return windows.groupBy("acct").agg(sort_array(collect_list(event)).alias("window"))


def encode_packed(accounts: DataFrame, features: FeatureState) -> DataFrame:
    """Replace each account's packed ``window`` with encoded ``steps``. Only a very large vocabulary requires a shuffle."""
    if (steps := features.encode_each("window")) is not None:
        return accounts.withColumn("steps", steps).drop("window")
    return accounts.drop("window").join(
        collect_steps(features.encode(accounts.select("acct", inline("window")))),
        "acct",
    )


def sequences(
    events: DataFrame, features: FeatureState, length: int, truncating: str = PRE
) -> DataFrame:
    """Return one row per account with ``acct`` and its unpadded ``steps``."""
    return collect_steps(features.encode(truncate(events, length, truncating)))


def slots(accounts: DataFrame, length: int, padding: str = PRE) -> DataFrame:
    """Pad and explode each sequence into ``length`` rows with ``slot``, ``is_padding``, ``amount_z`` and ``ones``."""
    passthrough_cols = [name for name in accounts.columns if name != "steps"]
    padded = pad("steps", length, padding_step(), padding)
    exploded = accounts.select(
        *passthrough_cols, size("steps").alias("events"), padded.alias("steps")
    ).select(*passthrough_cols, "events", posexplode("steps").alias("index", "step"))
    index = col("index")
    num_events = col("events")
    is_padding = index < length - num_events if padding == PRE else index >= num_events
    return exploded.select(
        *passthrough_cols,
        (index + 1).alias("slot"),
        is_padding.alias("is_padding"),
        "step.*",
    )


def count_feature_usage(accounts: DataFrame, features: FeatureState) -> DataFrame:
    """Count the steps that set each feature, as ``n_slots``. Every non-null amount counts towards feature index 0."""
    steps = accounts.select(inline("steps"))
    feature_indices = when(isnull("amount_z"), col("ones")).otherwise(
        array_prepend("ones", 0)
    )
    usage_counts = (
        steps.select(explode(feature_indices).alias("feature_index"))
        .groupBy("feature_index")
        .count()
    )
    feature_usage = features.table.join(usage_counts, "feature_index", "left")
    return feature_usage.select(
        "feature_index",
        "source_column",
        "category",
        coalesce_zero("count").alias("n_slots"),
    )
