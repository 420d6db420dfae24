"""Maintain a table of the latest risk score per account, from runs that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from acctrisk.operators.runs import get_run_timestamps
from acctrisk.sources.store import TableStore


def merge_runs(run_scores: DataFrame, store_path: str) -> DataFrame:
    """Upsert new runs into the scores table at ``store_path``, one commit per run, and return the table.

    Each account keeps the score from its latest run, ordered by timestamp and then id, so a late-arriving older run
    only increments ``n_runs``. The merge is idempotent: runs that are already merged are skipped.
    """
    store = TableStore(run_scores.sparkSession, store_path)
    scores = run_scores.select(
        "acct",
        "run_id",
        "run_timestamp",
        "probability",
        lit(1).cast("long").alias("n_runs"),
    )
    latest_score = F.max(struct("run_timestamp", "run_id", "probability"))
    for run_id in get_run_timestamps(run_scores):
        merged_run_ids = store.progress.get("runs", [])
        if run_id in merged_run_ids:
            continue
        incoming = scores.filter(col("run_id") == run_id)
        existing = store.read("scores", like=scores).join(
            incoming.select("acct"), "acct", "left_semi"
        )
        updates = (
            incoming.unionByName(existing)
            .groupBy("acct")
            .agg(
                *(latest_score[name].alias(name) for name in scores.columns[1:-1]),
                F.sum("n_runs").alias("n_runs")
            )
        )
        store.upsert("scores", updates, ["acct"])
        store.commit(runs=[*merged_run_ids, run_id])
    return store.read("scores", like=scores)
