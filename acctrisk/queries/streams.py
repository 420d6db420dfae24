"""Queries that run a streaming job over all available input and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from acctrisk.model.classifier import RiskModel
from acctrisk.operators.events import union_labelled
from acctrisk.operators.lists import tag_list_entries
from acctrisk.queries.tables import Tables
from acctrisk.schema import ALERT
from acctrisk.settings import DEFAULTS
from acctrisk.streaming import events, inbox, transfers
from acctrisk.workspace import new_scratch_path


def stream_inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each inbox file once on arrival, and count the files by kind and status."""
    job = inbox.load_files(Tables(spark, data_dir).stream("inbox_files"))
    return inbox.summarize_file_loads(job.catch_up(new_scratch_path(spark, "stream")))


def stream_direct_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the deduplicated transfers of each listed account."""
    tables = Tables(spark, data_dir)
    return transfers.direct_transfers(
        tables.stream("transfers"), tables.entries
    ).catch_up(new_scratch_path(spark, "stream"))


def stream_second_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the number of second-hop transfers of each alerted account."""
    tables = Tables(spark, data_dir)
    job = transfers.second_hops(
        tables.stream("transfers"), tag_list_entries(tables.alerts, ALERT)
    )
    return job.catch_up(new_scratch_path(spark, "stream")).drop("list_name")


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listed account's daily incoming and outgoing totals."""
    tables = Tables(spark, data_dir)
    return transfers.daily_activity(
        tables.stream("transfers"), tables.entries
    ).catch_up(new_scratch_path(spark, "stream"))


def stream_last_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a sliding window of each account's latest events."""
    tables = Tables(spark, data_dir)
    labelled_df = union_labelled(
        tables.stream("alert_events"), tables.stream("candidate_events")
    )
    windows_df = events.build_last_events_job(
        labelled_df, DEFAULTS.max_sequence_length
    ).catch_up(new_scratch_path(spark, "stream"))
    return events.explode_windows(windows_df).select(
        "acct", "slot", "label", "line_no", "txn_day", "seconds", "amount"
    )


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore candidates with the saved model as their events arrive."""
    candidate_events_df = (
        Tables(spark, data_dir).stream("candidate_events").withColumn("label", lit(0))
    )
    return events.build_risk_scores_job(
        candidate_events_df, RiskModel.load(spark, data_dir)
    ).catch_up(new_scratch_path(spark, "stream"))
