"""Test shuffle and write volumes with broadcast joins disabled. All accounts and payments are synthetic."""

import random

import pytest
from pyspark.sql import DataFrame

from acctrisk import session
from acctrisk.graph.propagation import propagate_risk
from acctrisk.model.classifier import RiskModel
from acctrisk.model.dataset import Dataset, PackedDataset
from acctrisk.operators import features, joins, neighbourhood
from acctrisk.operators.events import clean_events
from acctrisk.operators.lists import union_list_entries
from acctrisk.operators.ordering import with_presorted_row_numbers
from acctrisk.operators.transfers import build_delivery_report, join_watches
from acctrisk.plans.rescoring import rescore
from acctrisk.settings import Settings
from acctrisk.sources import store
from acctrisk.workspace import materialize, estimate_size_bytes
from tests.support import (
    accounts,
    assert_rows_equal,
    make_events_df,
    make_payments_df,
    collect_rows,
    table,
    traffic,
)

N = 4000
NAME_BYTES = 4_000_000


@pytest.fixture(scope="module")
def transfers(at_scale) -> DataFrame:
    """Return three payments involving accounts A and B, plus ``N`` between unrelated accounts."""
    unrelated = [
        (f"payer{n % 20}", f"payee{n % 20}", str(n), "50", 1) for n in range(N)
    ]
    related = [
        ("A", "X", "1", "1", 1),
        ("X", "B", "2", "50", 1),
        ("A", "B", "3", "50", 1),
    ]
    return materialize(make_payments_df(at_scale, *related, *unrelated))


@pytest.fixture(scope="module")
def entries(at_scale) -> DataFrame:
    return union_list_entries(accounts(at_scale, "A"), accounts(at_scale, "B"))


@pytest.fixture(scope="module")
def bulky(at_scale) -> DataFrame:
    """Return payments from A to X and from X to 500 accounts whose names total ``NAME_BYTES``, plus two duplicates."""
    rng = random.Random(0)
    names = [rng.randbytes(NAME_BYTES // 1000).hex() for _ in range(500)]
    duplicates = [("X", names[0], "-0"), ("X", names[1], "1.0")]
    return materialize(
        make_payments_df(
            at_scale,
            ("A", "X"),
            *(("X", name, str(n)) for n, name in enumerate(names)),
            *duplicates,
        )
    )


@pytest.fixture
def large_writes(monkeypatch) -> None:
    monkeypatch.setattr(store, "SORT_AT_BYTES", 10_000)


@pytest.mark.parametrize("most_words", [1, 1000])
def test_sparse_joins_are_exact_despite_filter_false_positives(
    at_scale, most_words, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_words)
    df = table(
        at_scale,
        "key string, value int",
        [(str(n % 150), n % 2) for n in range(300)] + [(None, 0)],
    )
    lookup_df = table(
        at_scale,
        "key string, name int",
        [(str(n % 60), n) for n in range(90)] + [(None, 0)],
    )
    for how in ("left", "left_anti"):
        assert_rows_equal(
            joins.sparse_lookup(df, lookup_df, "key", how),
            df.join(lookup_df, "key", how),
        )
    assert_rows_equal(
        joins.anti_join(df, lookup_df, ["key"]), df.filter("CAST(key AS int) >= 60")
    )


def test_sparse_fan_out_deduplicates_when_skewed_key_is_split(at_scale):
    left = table(
        at_scale,
        "key string, a int",
        [("hub", n % 40) for n in range(120)] + [("other", 0)],
    )
    right = table(at_scale, "key string, b int", [("hub", n % 10) for n in range(20)])
    assert_rows_equal(
        joins.sparse_fan_out(left, right, ["key"], distinct=True),
        left.distinct().join(right, "key"),
    )


def test_neighbourhoods_do_not_shuffle_unrelated_transfers(
    at_scale, transfers, entries
):
    with traffic(at_scale) as metrics:
        assert (
            len(collect_rows(neighbourhood.build_neighbourhoods(transfers, entries)))
            == 5
        )
    assert 0 < metrics["shuffled"] < N / 2


def test_single_hop_does_not_shuffle_unrelated_transfers(at_scale, transfers, entries):
    with traffic(at_scale) as metrics:
        assert_rows_equal(
            neighbourhood.build_neighbourhoods(
                transfers, entries, ["NEXT_LEVEL"]
            ).select("txn_amt"),
            [(2.0,)],
        )
    assert 0 < metrics["shuffled"] < N / 2


def test_watched_transfers_are_shuffled_once_and_not_materialized(at_scale, transfers):
    entries = union_list_entries(
        accounts(at_scale), accounts(at_scale, *(f"payee{n}" for n in range(20)))
    )
    with traffic(at_scale) as metrics:
        assert (
            len(collect_rows(neighbourhood.build_neighbourhoods(transfers, entries)))
            == N
        )
    assert N < metrics["shuffled"] < 1.5 * N and metrics["written"] < N / 2


def test_hub_fanout_does_not_shuffle_unrelated_transfers(at_scale, transfers, entries):
    with traffic(at_scale) as metrics:
        assert_rows_equal(
            neighbourhood.compute_hub_fanout(transfers, entries).select(
                "via", "second_hop_rows"
            ),
            [("X", 1), ("B", 0)],
        )
    assert 0 < metrics["shuffled"] < N / 2


def test_neighbourhood_sizes_do_not_shuffle_unrelated_transfers(
    at_scale, transfers, entries
):
    with traffic(at_scale) as metrics:
        sizes = neighbourhood.compute_neighbourhood_sizes(transfers, entries)
        assert_rows_equal(sizes.select("acct", "export_rows"), [("A", 3), ("B", 2)])
    assert 0 < metrics["shuffled"] < N / 2


def test_fitted_sequences_do_not_shuffle_unrelated_transfers(
    at_scale, transfers, entries
):
    with traffic(at_scale) as metrics:
        sequences = Dataset.from_transfers(transfers, entries).sequences()
        assert_rows_equal(
            sequences.selectExpr("acct", "label", "size(steps)"),
            [("A", 1, 3), ("B", 0, 2)],
        )
    assert 0 < metrics["shuffled"] < N / 2


def test_windows_do_not_shuffle_unrelated_transfers(at_scale, transfers, entries):
    with traffic(at_scale) as metrics:
        assert (
            len(
                collect_rows(
                    Dataset.from_transfers(transfers, entries, fit=False).windows
                )
            )
            == 5
        )
    assert 0 < metrics["shuffled"] < N / 2


def test_large_upsert_uses_single_shuffle(at_scale, large_writes, tmp_path):
    score_store = store.TableStore(at_scale, str(tmp_path), {"scores": "id"})
    score_store.append("scores", at_scale.range(N + 1).selectExpr("id", "0L AS score"))
    updates = at_scale.range(N).selectExpr("id", "xxhash64(id) AS score")
    with traffic(at_scale) as metrics:
        score_store.upsert("scores", updates, ["id"])
    score_store.commit()
    assert_rows_equal(score_store.read("scores"), [*collect_rows(updates), (N, 0)])
    assert metrics["shuffled"] == N


def test_risk_propagation_does_not_shuffle_account_names_every_iteration(at_scale):
    rng = random.Random(0)
    names = [rng.randbytes(1000).hex() for _ in range(200)]
    cycle_df = make_payments_df(at_scale, *zip(names, names[1:] + names[:1]))
    with traffic(at_scale) as metrics:
        assert_rows_equal(
            propagate_risk(cycle_df, accounts(at_scale, *names)),
            [(name, 1 / 200) for name in names],
        )
    assert 0 < metrics["bytes"] < 30 * sum(map(len, names))


def test_delivery_report_repartitions_to_bounded_size_before_aggregating(
    transfers, monkeypatch
):
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 100, raising=False)
    plan = (
        build_delivery_report(transfers)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )
    (exchange_index,) = (
        i
        for i, line in enumerate(plan)
        if "Exchange hashpartitioning(from_acct" in line
    )
    assert ", 41)" in plan[exchange_index] and not any(
        "Aggregate" in line for line in plan[exchange_index:]
    )


@pytest.mark.parametrize("most_words", [1, 1000])
def test_finds_all_duplicates_despite_filter_false_positives(
    at_scale, most_words, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_words)
    signed_zeros = [(None, 0.0), (None, -0.0), ("alone", -0.0)]
    df = table(
        at_scale,
        "key string, amount double",
        [(str(n % 150), None) for n in range(170)] + signed_zeros,
    )
    candidates_df, unique_df = joins.split_possible_duplicates(df, df.columns, 173)
    assert sorted(
        map(repr, collect_rows(unique_df.union(candidates_df.distinct())))
    ) == sorted(map(repr, collect_rows(df.distinct())))
    assert not unique_df.isEmpty()


def test_hub_fanout_does_not_shuffle_full_transfer_rows(at_scale, bulky, entries):
    with traffic(at_scale) as metrics:
        assert_rows_equal(
            neighbourhood.compute_hub_fanout(bulky, entries).select(
                "via", "n_out", "n_in"
            ),
            [("X", 500, 1)],
        )
    assert 0 < metrics["bytes"] < NAME_BYTES / 4


def test_neighbourhood_sizes_do_not_shuffle_full_transfer_rows(
    at_scale, bulky, entries
):
    with traffic(at_scale) as metrics:
        sizes = neighbourhood.compute_neighbourhood_sizes(bulky, entries)
        assert_rows_equal(sizes.select("acct", "export_rows"), [("A", 501), ("B", 0)])
    assert 0 < metrics["bytes"] < NAME_BYTES / 4


def test_join_watches_does_not_rematerialize_watch_table(at_scale, transfers):
    watches = materialize(
        at_scale.range(N).selectExpr("id AS acct", "'payer' AS side", "'X' AS party")
    )
    with traffic(at_scale) as metrics:
        assert len(collect_rows(join_watches(transfers, watches))) == N
    assert 0 < metrics["written"] < N / 2


def test_stored_watch_table_is_smaller_than_raw_account_names(at_scale, bulky):
    entries = union_list_entries(
        accounts(at_scale), bulky.selectExpr("to_acct AS acct").distinct()
    )
    watches = neighbourhood.build_watch_table(bulky, entries, ["TO"])
    # Each name appears twice, as the account and as the party.
    assert watches.count() == 501 and estimate_size_bytes(watches) < 1.5 * NAME_BYTES


def test_watched_events_are_shuffled_once_by_party_and_once_by_account(at_scale):
    transfers = materialize(
        make_payments_df(at_scale, *((None, str(n % 50), str(n)) for n in range(N)))
    )
    entries = union_list_entries(
        accounts(at_scale), accounts(at_scale, *map(str, range(50)))
    )
    with traffic(at_scale) as metrics:
        windows = Dataset.from_transfers(transfers, entries, fit=False).windows.select(
            "acct", "slot", "amount"
        )
        assert_rows_equal(
            windows, [(str(n % 50), 21 + n // 50, float(n)) for n in range(N)]
        )
    # A third shuffle carries only hashes.
    assert 3 * N < metrics["shuffled"] < 3.7 * N and N < metrics["written"] < 1.5 * N


def test_runs_on_same_events_share_one_window_shuffle(spark, monkeypatch):
    raw_events = [
        {
            "acct": str(n % 50),
            "txn_amt": str(n),
            "channel_type": str(n % 7),
            "label": n % 2,
        }
        for n in range(N)
    ]
    events = materialize(clean_events(make_events_df(spark, raw_events)))
    runs = [
        Settings(max_sequence_length=60),
        Settings(),
        Settings(feature_groups=("channel_type",)),
    ]

    def collect_steps(dataset: Dataset | PackedDataset) -> list[tuple]:
        exploded = dataset.sequences().selectExpr("acct", "label", "posexplode(steps)")
        return collect_rows(exploded.select("acct", "label", "pos", "col.*"))

    with traffic(spark) as metrics:
        steps_per_run = list(map(collect_steps, PackedDataset.for_each(events, runs)))
    assert N <= metrics["shuffled"] < 1.5 * N
    for run, rows in zip(runs, steps_per_run):
        assert_rows_equal(rows, collect_steps(Dataset.from_events(events, run)))
    monkeypatch.setattr(features, "INLINE_FEATURES", 3)
    assert_rows_equal(
        collect_steps(*PackedDataset.for_each(events, runs[-1:])), steps_per_run[-1]
    )


@pytest.mark.parametrize(
    "value, in_order", [("id", True), ("id * 7 % 4000", False), ("-id", False)]
)
def test_presorted_row_numbers_span_batches_and_partitions_and_handle_unsorted_input(
    spark, value, in_order
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 111)
    df = session.range(N, numPartitions=4).selectExpr(
        "id DIV 1700 AS key", f"{value} AS value"
    )
    expected = collect_rows(
        df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY value)")
    )
    with traffic(session) as metrics:
        assert_rows_equal(
            with_presorted_row_numbers(df, ["key"], ["value"], "pos"), expected
        )
    assert (metrics["shuffled"] < N / 10) == in_order


def test_rescoring_writes_unrelated_transfers_once(
    spark, transfers, awkward_dir, tmp_path
):
    model = RiskModel.load(spark, awkward_dir)
    transfers = spark.read.parquet(*transfers.inputFiles())
    with traffic(spark) as metrics:
        submission = rescore(
            model,
            transfers,
            accounts(spark, "A"),
            accounts(spark, "B"),
            1,
            str(tmp_path),
        )
    assert_rows_equal(
        submission.select("acct", "scored", "updated_day"), [("B", True, 1)]
    )
    assert 0 < metrics["shuffled"] < 1.5 * N and N < metrics["written"] < 1.5 * N


@pytest.mark.parametrize("most_words", [1, 1000])
def test_fetch_returns_only_latest_rows_despite_filter_false_positives(
    at_scale, most_words, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_words)
    score_store = store.TableStore(at_scale, str(tmp_path), {"scores": "id"})
    for step in (1, 2, 4):
        score_store.upsert(
            "scores",
            at_scale.range(0, 300, step).selectExpr("id", f"{step} AS step"),
            ["id"],
            in_order=True,
        )
        score_store.commit()
    expected = [
        (key, 1 if key % 2 else 2 if key % 4 else 4) for key in range(0, 300, 3)
    ]
    assert_rows_equal(score_store.fetch("scores", at_scale.range(0, 400, 3)), expected)
