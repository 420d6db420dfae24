"""Check that jobs give exact results for out-of-order rows in three micro-batches, with a failure during the second."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from acctrisk.errors import InputError
from acctrisk.model.classifier import RiskModel
from acctrisk.operators.events import union_labelled
from acctrisk.operators.lists import tag_list_entries
from acctrisk.queries import streams, streams_sql
from acctrisk.queries.tables import Tables
from acctrisk.sources import inbox as inbox_files
from acctrisk.sources.store import TableStore
from acctrisk.streaming import events, inbox, transfers
from acctrisk.streaming.runner import read_stream
from tests.by_hand import SavedModel
from tests.support import (
    accounts,
    assert_matches_sql,
    assert_rows_equal,
    make_payments_df,
    collect_rows,
    stop_at_commit,
)


@pytest.fixture
def feed(spark, tmp_path):
    def run(make_job, *sources: pa.Table):
        input_dirs = [tmp_path / f"source{i}" for i in range(len(sources))]

        def write_batch(batch_id):
            for input_dir, rows in zip(input_dirs, sources):
                input_dir.mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(list(range(batch_id, len(rows), 3))),
                    input_dir / f"{batch_id}.parquet",
                )

        def catch_up():
            job = make_job(
                *(
                    read_stream(spark, str(input_dir), files_per_batch=1)
                    for input_dir in input_dirs
                )
            )
            return job.catch_up(str(tmp_path / "job"))

        write_batch(0)
        write_batch(1)
        with stop_at_commit(lambda progress: progress["batch_id"] == 1):
            catch_up()
        write_batch(2)
        return catch_up()

    return run


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def source(tables, name):
    return pq.read_table(tables.path(name))


def test_direct_transfers(feed, tables):
    result = feed(
        lambda stream: transfers.direct_transfers(stream, tables.entries),
        source(tables, "transfers"),
    )
    assert_matches_sql(result, streams_sql.STREAM_DIRECT_TRANSFERS, tables.folder)


def test_replaying_committed_batch_is_idempotent(tables, tmp_path):
    job = transfers.direct_transfers(tables.stream("transfers"), tables.entries)
    job.catch_up(str(tmp_path))
    for commit_file in (tmp_path / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert_matches_sql(
        job.catch_up(str(tmp_path)), streams_sql.STREAM_DIRECT_TRANSFERS, tables.folder
    )


def test_resume_fails_without_checkpoint(spark, tables, tmp_path):
    TableStore(spark, str(tmp_path)).commit(batch_id=3)
    with pytest.raises(InputError, match="no stream checkpoint"):
        transfers.direct_transfers(tables.stream("transfers"), tables.entries).start(
            str(tmp_path)
        )


def test_running_job_picks_up_new_files(spark, tables, tmp_path):
    rows = source(tables, "transfers")
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    pq.write_table(rows[:100], input_dir / "first.parquet")
    job = transfers.direct_transfers(read_stream(spark, str(input_dir)), tables.entries)
    query = job.start(str(tmp_path / "job"), every_seconds=0.5)
    try:
        query.processAllAvailable()
        spark.createDataFrame(rows).write.parquet(str(input_dir), mode="append")
        # Wait twice: the first call may return based on a file listing that started before the write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    result = TableStore(spark, str(tmp_path / "job")).read(job.table)
    assert_matches_sql(result, streams_sql.STREAM_DIRECT_TRANSFERS, tables.folder)


def test_daily_activity(feed, tables):
    result = feed(
        lambda stream: transfers.daily_activity(stream, tables.entries),
        source(tables, "transfers"),
    )
    assert_matches_sql(result, streams_sql.STREAM_DAILY_ACTIVITY, tables.folder)


def test_state_store_excludes_unlisted_accounts_with_broadcast_disabled(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    unlisted = [("stranger", f"shop{i}") for i in range(50)]
    make_payments_df(session, ("A", "X"), ("Y", "A"), *unlisted).write.parquet(
        f"{tmp_path}/in"
    )
    job = transfers.daily_activity(
        read_stream(session, f"{tmp_path}/in"),
        tag_list_entries(accounts(session, "A"), "alert"),
    )
    query = job.start(f"{tmp_path}/job")
    query.awaitTermination()
    assert sorted(
        state.numRowsUpdated for state in query.recentProgress[0].stateOperators
    ) == [1, 2]


def test_second_hops(feed, tables):
    entries = tag_list_entries(tables.alerts, "alert")
    result = feed(
        lambda stream: transfers.second_hops(stream, entries),
        source(tables, "transfers"),
    )
    assert_matches_sql(
        result.drop("list_name"), streams_sql.STREAM_SECOND_HOPS, tables.folder
    )


def test_last_events(feed, tables):
    sources = source(tables, "alert_events"), source(tables, "candidate_events")
    windows = feed(
        lambda *input_streams: events.build_last_events_job(
            union_labelled(*input_streams), 100
        ),
        *sources,
    )
    result = events.explode_windows(windows).select(
        "acct", "slot", "label", "line_no", "txn_day", "seconds", "amount"
    )
    assert_matches_sql(result, streams_sql.STREAM_LAST_EVENTS, tables.folder)


def test_risk_scores(spark, feed, tables):
    model = RiskModel.load(spark, tables.folder)
    reference = SavedModel(tables.folder)
    histories = {
        acct: [event for event in history if event["label"] == 0]
        for acct, history in reference.histories.items()
    }
    expected = [
        (acct, len(history), reference.probability(history))
        for acct, history in histories.items()
        if history
    ]
    result = feed(
        lambda stream: events.build_risk_scores_job(
            stream.withColumn("label", lit(0)), model
        ),
        source(tables, "candidate_events"),
    )
    assert_rows_equal(result, expected, 1e-5)
    assert_rows_equal(streams.stream_risk_scores(spark, tables.folder), expected, 1e-5)


def test_duplicate_inbox_files_are_loaded_once(spark, feed, sample_dir, tmp_path):
    originals = source(Tables(spark, sample_dir), "inbox_files")
    missing_file = {
        "file_name": "never came.csv",
        "file_kind": "roster",
        "file_bytes": None,
    }
    deliveries = (
        [*originals.to_pylist(), missing_file] * 2
        + [missing_file]
        + originals.to_pylist()[:7]
    )
    inbox_table = pa.Table.from_pylist(
        [row | {"file_id": i} for i, row in enumerate(deliveries)], originals.schema
    )

    delivery_counts = Counter(
        (row["file_name"], row["file_kind"], row["file_bytes"]) for row in deliveries
    )
    expected = {}
    audit_df = inbox_files.audit_files(
        inbox_files.split_into_blocks(spark.createDataFrame(inbox_table))
    )
    for file_id, kind, _, status, records in collect_rows(audit_df):
        if count := delivery_counts.pop(
            (deliveries[file_id]["file_name"], kind, deliveries[file_id]["file_bytes"]),
            None,
        ):
            metrics = count, 1, records if status == "ok" else 0
            expected[kind, status] = [
                a + b for a, b in zip(expected.get((kind, status), (0, 0, 0)), metrics)
            ]

    assert_rows_equal(
        inbox.summarize_file_loads(feed(inbox.load_files, inbox_table)),
        [(*key, *metrics) for key, metrics in expected.items()],
    )
    store = TableStore(spark, str(tmp_path / "job"))
    assert all(
        store.read(kind).count() == expected[kind, "ok"][2]
        for kind in ("transfers", "events", "roster")
    )
    rejected_count = sum(
        file_count
        for (_, status), (_, file_count, _) in expected.items()
        if status != "ok"
    )
    assert store.read("rejected").count() == rejected_count
