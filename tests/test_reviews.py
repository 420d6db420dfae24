"""Test the review log jobs and daily rescoring against reference implementations."""

import math
from collections import defaultdict

import pytest

from acctrisk.errors import InputError
from acctrisk.model.classifier import RiskModel
from acctrisk.plans.rescoring import rescore
from acctrisk.queries.tables import Tables
from acctrisk.queries.tables_sql import (
    FILLED_CATEGORIES_SQL,
    HOP_CTES,
    REVIEW_CTES,
    SECONDS,
)
from acctrisk.schema import EVENT_VALUES, FLAGS
from acctrisk.sources.store import TableStore
from tests.by_hand import SavedModel
from tests.support import (
    accounts,
    assert_rows_equal,
    make_payments_df,
    collect_rows,
    run_sql,
    stop_at_commit,
)


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="module")
def alerted_on(awkward_dir):
    return dict(
        collect_rows(run_sql(f"WITH {REVIEW_CTES} FROM alert_days", awkward_dir))
    )


def test_resumed_rescoring_matches_full_recompute(spark, tables, tmp_path):
    statement = f"""
    WITH {HOP_CTES}, events AS (
        SELECT acct, (list_name = 'alert')::INT AS label, txn_day, {SECONDS} AS seconds, coalesce(txn_amt, 0) AS amount,
               {FILLED_CATEGORIES_SQL}, greatest(first_load_day, linked_on) AS entry_day
        FROM hops WHERE moment IS NOT NULL)
    FROM events ORDER BY txn_day, seconds, label DESC, list_position({list(FLAGS)}, flag), {", ".join(EVENT_VALUES)}"""
    reference = SavedModel(tables.folder)
    histories = defaultdict(list)
    for event in run_sql(statement, tables.folder).to_pylist():
        histories[event["acct"]].append(event)
    scores = {
        acct: reference.probability(events)
        for acct, events in histories.items()
        if events[0]["label"] == 0
    }
    updated_days = {
        acct: max(event["entry_day"] for event in histories[acct]) for acct in scores
    }
    top = sorted(scores, key=lambda acct: (-scores[acct], acct))[:3]
    expected = [
        (o, a, a in scores, scores.get(a, 0.0), int(a in top), updated_days.get(a))
        for o, a in collect_rows(tables.roster)
    ]

    def run_rescoring(roster=tables.roster):
        model = RiskModel.load(spark, tables.folder)
        return rescore(
            model, tables.transfers, tables.alerts, roster, 3, str(tmp_path), runs=2
        )

    with stop_at_commit(lambda progress: 9 in progress.get("load_days", [])):
        run_rescoring()
    assert_rows_equal(run_rescoring(), expected, 1e-5)
    files_before_rerun = sorted(tmp_path.rglob("*"))
    assert_rows_equal(run_rescoring(), expected, 1e-5)
    assert sorted(tmp_path.rglob("*")) == files_before_rerun and list(
        tmp_path.glob("submission_platform_*_day9.csv")
    )
    with pytest.raises(InputError, match="other lists"):
        run_rescoring(tables.roster.filter("ord > 0"))


def test_only_accounts_with_new_events_are_rescored(spark, awkward_dir, tmp_path):
    first_day_rows = ("A", "X", "1", "1", 1), ("B", "Y", "1", "1", 1)
    transfers = make_payments_df(
        spark, *first_day_rows, ("X", "Z", "1", "2", 2), ("B", "Y", "1.0", "1", 2)
    )
    model = RiskModel.load(spark, awkward_dir)
    rescore(
        model,
        transfers,
        accounts(spark),
        accounts(spark, "A", "B"),
        1,
        str(tmp_path),
        runs=2,
    )
    assert_rows_equal(
        spark.read.parquet(str(max(tmp_path.glob("tables/scores/*")))).select("acct"),
        [("A",)],
    )
    assert_rows_equal(
        TableStore(spark, f"{tmp_path}/tables").read("scores").drop("probability"),
        [("A", 2), ("B", 1)],
    )
