"""Streaming jobs over labelled events. Events are ordered by event time, however late they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, inline, sort_array, struct

from acctrisk.model.classifier import RiskModel
from acctrisk.operators.events import clean_events, drop_missing_account
from acctrisk.operators.sequences import collect_steps, truncate
from acctrisk.sources.store import TableStore
from acctrisk.streaming.runner import StreamJob
from acctrisk.workspace import materialize

_SORT_COLUMNS = {"windows": "acct"}


def build_last_events_job(events: DataFrame, length: int) -> StreamJob:
    """Build a job that maintains each account's total ``n_events`` and ``window`` of the last ``length`` cleaned events."""
    process_batch = partial(_update_windows, length=length)
    return StreamJob(
        drop_missing_account(clean_events(events)),
        process_batch,
        "windows",
        sorted_by=_SORT_COLUMNS,
    )


def build_risk_scores_job(events: DataFrame, model: RiskModel) -> StreamJob:
    """Build a job that maintains each account's current ``probability``, rescoring only accounts with new events."""

    def process_batch(store: TableStore, new: DataFrame) -> None:
        encoded = model.features.encode(
            explode_windows(_update_windows(store, new, model.length))
        )
        store.upsert(
            "scores",
            model.score(collect_steps(encoded, by=["acct", "n_events"])).drop("logit"),
            ["acct"],
        )

    return StreamJob(
        drop_missing_account(clean_events(events)),
        process_batch,
        "scores",
        sorted_by=_SORT_COLUMNS,
    )


def explode_windows(windows: DataFrame) -> DataFrame:
    """Explode stored windows into one row per event, including its ``slot``."""
    return windows.select("acct", "n_events", inline("window"))


def _update_windows(store: TableStore, new: DataFrame, length: int) -> DataFrame:
    """Upsert and return the windows of the accounts in a micro-batch.

    Windows are stored in a table rather than in per-key streaming state, which would send all of a hot account's
    rows in a batch to one task. An event evicted from a window can never re-enter it, so older events are not retained.
    """
    events = new
    counts = new.groupBy("acct").agg(count("*").alias("n_events"))
    if "windows" in store:
        existing_windows = materialize(
            store.read("windows", near=new).join(counts, "acct", "left_semi")
        )
        events = new.unionByName(
            explode_windows(existing_windows).drop("n_events", "slot")
        )
        counts = (
            counts.union(existing_windows.select(counts.columns))
            .groupBy("acct")
            .agg(F.sum("n_events").alias("n_events"))
        )
    event_struct = struct("slot", *new.drop("acct").columns)
    windows = (
        truncate(events, length)
        .groupBy("acct")
        .agg(sort_array(collect_list(event_struct)).alias("window"))
    )
    return store.upsert("windows", counts.join(windows, "acct"), ["acct"])
