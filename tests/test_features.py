import pytest
from pyspark.sql.functions import col, lit

from acctrisk.errors import InputError
from acctrisk.functions.vectors import dense_matrix, dense_vector, pad
from acctrisk.model.dataset import Dataset
from acctrisk.operators import events, features, sequences, splits
from acctrisk.operators.features import FeatureState
from acctrisk.operators.lists import union_list_entries
from acctrisk.plans.datasets import events_to_sequences
from acctrisk.queries.tables import Tables
from acctrisk.settings import Settings
from tests.support import (
    accounts,
    assert_rows_equal,
    make_events_df,
    make_payments_df,
    collect_rows,
    table,
)

# Synthetic rows with intentionally missing or malformed dates, times and amounts.
DIRTY_ROWS = [
    {"txn_date": "2", "txn_time": "21:05:00", "txn_amt": "10"},
    {"txn_date": "10", "txn_time": "9:05:00", "txn_amt": "x", "channel_type": None},
    {"txn_date": "2", "txn_time": "25:00:00", "txn_amt": None, "channel_type": "UNK"},
    {"txn_date": None},
    {"txn_time": None},
    {"txn_date": "abc"},
    {"txn_time": "noon"},
]


def cleaned(spark, column, values):
    return events.clean_events(
        make_events_df(spark, [{column: value} for value in values])
    )


def make_labelled_df(spark, n_positives, n_negatives):
    return table(
        spark,
        "acct string, label int",
        [(f"n{i:04}", int(i < n_positives)) for i in range(n_positives + n_negatives)],
    )


def test_cleaning_filters_fills_defaults_and_orders_events(spark):
    events_df = events.with_position(
        events.clean_events(make_events_df(spark, DIRTY_ROWS))
    )
    expected = [
        (1, 1, 75_900.0, "21", 10.0, "03"),
        (3, 2, 90_000.0, "25", 0.0, "UNK"),
        (2, 3, 32_700.0, "9", 0.0, "UNK"),
    ]
    assert_rows_equal(
        events_df.select(
            "line_no", "pos", "seconds", "txn_hour", "amount", "channel_type"
        ),
        expected,
    )


def test_cleaning_report_has_zero_counts_for_empty_input(spark):
    report_df = events.cleaning_report(
        make_events_df(spark, []), make_events_df(spark, DIRTY_ROWS)
    )
    assert_rows_equal(
        report_df,
        [("alert", 0, 0, 0, 0), ("candidate", 7, 2, 2, 3), ("all", 7, 2, 2, 3)],
    )


def test_account_label_comes_from_earliest_event(spark):
    history = [("tie", "1", 0), ("tie", "1", 1), ("later", "1", 0), ("later", "2", 1)]
    events_df = make_events_df(
        spark, [dict(zip(("acct", "txn_date", "label"), event)) for event in history]
    )
    assert_rows_equal(
        events.account_labels(events.clean_events(events_df)),
        [("tie", 1), ("later", 0)],
    )


@pytest.mark.parametrize(
    "amounts, expected",
    [
        (["1", "2", "3"], [-1.224745, 0.0, 1.224745]),
        (["1000000001", "1000000002", "1000000003"], [-1.224745, 0.0, 1.224745]),
        (["0.1"] * 3, [0.0] * 3),
    ],
)
@pytest.mark.parametrize("copies", [None, "copies"])
def test_amounts_are_scaled_by_population_stddev(spark, amounts, expected, copies):
    events_df = cleaned(spark, "txn_amt", amounts).withColumn("copies", lit(7))
    encoded_df = FeatureState.fit(events_df, copies=copies).encode(events_df)
    assert_rows_equal(encoded_df.select("amount_z"), [(z,) for z in expected], 1e-6)


def test_categories_are_sorted_and_unseen_values_encode_as_zeros(spark):
    state = FeatureState.fit(
        cleaned(spark, "currency_type", ["USD", "TWD", None, "USD"]), ["currency_type"]
    )
    assert_rows_equal(
        state.table.select("feature_index", "category"),
        [(0, "TWD"), (1, "UNK"), (2, "USD")],
    )
    encoded_df = state.encode(cleaned(spark, "currency_type", ["TWD", "USD", "JPY"]))
    expected = [("TWD", [1, 0, 0]), ("USD", [0, 0, 1]), ("JPY", [0, 0, 0])]
    assert_rows_equal(
        encoded_df.select(
            "currency_type", dense_vector("amount_z", "ones", state.width)
        ),
        expected,
    )


def test_fit_on_empty_input_yields_no_features(spark):
    assert FeatureState.fit(cleaned(spark, "txn_date", [None])).width == 0


def test_large_vocabulary_join_matches_inline_encoding(spark, awkward_dir, monkeypatch):
    events_df = Tables(spark, awkward_dir).events
    inline_state = FeatureState.load(spark, awkward_dir)
    expected = collect_rows(inline_state.encode(events_df))
    monkeypatch.setattr(features, "INLINE_FEATURES", 3)
    join_state = FeatureState.load(spark, awkward_dir)
    assert join_state.width == inline_state.width
    assert_rows_equal(join_state.encode(events_df), expected)


def test_duplicate_vocabulary_entry_sets_both_indices(spark):
    feature_rows = [
        (0, "flag", "FROM", None, None),
        (1, "flag", "TO", None, None),
        (2, "flag", "FROM", None, None),
    ]
    schema_ddl = "feature_index long, source_column string, category string, amount_mean double, amount_std double"
    assert FeatureState(table(spark, schema_ddl, feature_rows)).encode(
        cleaned(spark, "flag", ["FROM"])
    ).first().ones == [0, 2]


@pytest.mark.parametrize("truncating, kept", [("pre", [2, 3, 4]), ("post", [1, 2, 3])])
def test_truncation(spark, truncating, kept):
    truncated_df = sequences.truncate(
        cleaned(spark, "txn_date", ["3", "1", "4", "2"]), 3, truncating
    )
    assert_rows_equal(
        truncated_df.select("slot", col("txn_day").cast("int")),
        list(enumerate(kept, 1)),
    )


def test_padding(spark):
    df = table(spark, "values array<int>", [([1, 2],), ([],)])
    padded_df = df.select(pad("values", 3, lit(0)), pad("values", 3, lit(9), "post"))
    assert collect_rows(padded_df) == [([0, 1, 2], [1, 2, 9]), ([0, 0, 0], [9, 9, 9])]
    steps_df = table(
        spark,
        "steps array<struct<amount_z double, ones array<int>>>",
        [([(0.5, [2])],)],
    )
    matrices_df = steps_df.select(
        dense_matrix("steps", 2, 3), dense_matrix("steps", 2, 3, "post", -1.0)
    )
    assert collect_rows(matrices_df) == [
        ([[0, 0, 0], [0.5, 0, 1]], [[0.5, 0, 1], [-1, -1, -1]])
    ]
    with pytest.raises(InputError, match="middle"):
        pad("values", 3, lit(0), "middle")


def test_sequence_plan_limits_windows_before_single_shuffle_without_python_udfs(
    spark, sample_dir
):
    sequences_df = sequences.sequences(
        Tables(spark, sample_dir).events, FeatureState.load(spark, sample_dir), 100
    )
    post_shuffle_plan, pre_shuffle_plan = (
        sequences_df._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    )
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "Python" not in post_shuffle_plan + pre_shuffle_plan


def test_written_dense_matrices_match_sparse_sequences(
    spark, awkward_dir, tmp_path, caplog
):
    tables = Tables(spark, awkward_dir)
    with caplog.at_level("INFO", "acctrisk"):
        sparse_df = events_to_sequences(
            tables.alert_events, tables.candidate_events, str(tmp_path)
        )
    assert "dropped as malformed" in caplog.text
    width = FeatureState.load(spark, str(tmp_path)).width

    def to_dense_vector(step):
        return [
            step["amount_z"],
            *(float(index in step["ones"]) for index in range(1, width)),
        ]

    expected = [
        (
            acct,
            label,
            [[0.0] * width] * (100 - len(steps)) + list(map(to_dense_vector, steps)),
        )
        for acct, label, steps in collect_rows(sparse_df)
    ]
    matrices_df = spark.read.parquet(str(tmp_path / "matrices"))
    assert dict(matrices_df.dtypes)["matrix"] == "array<array<float>>"
    assert_rows_equal(matrices_df, expected, 1e-6)


def test_duplicate_list_entries_repeat_events_within_window(spark):
    transfers_df = make_payments_df(
        spark, *(("A", "B", str(day), str(day)) for day in range(1, 5))
    )
    entries_df = union_list_entries(
        accounts(spark, "A", "A"), accounts(spark, *["B"] * 9)
    )
    windows_df = Dataset.from_transfers(
        transfers_df, entries_df, Settings(max_sequence_length=5)
    ).windows
    expected = [
        ("A", slot, float(amount)) for slot, amount in enumerate([2, 3, 3, 4, 4], 1)
    ]
    assert_rows_equal(
        windows_df.select("acct", "slot", "amount"),
        expected + [("B", slot, 4.0) for slot in range(1, 6)],
    )


@pytest.mark.parametrize(
    "positives, negatives, held, weight",
    [
        (20, 80, (3, 12), 4.0),
        (10, 10, (2, 1), 9 / 8),
        (2, 98, (0, 15), 41.5),
        (0, 7, (0, 2), None),
        (0, 0, (0, 0), None),
    ],
)
def test_split_sizes(spark, positives, negatives, held, weight):
    sizes = splits.compute_split_sizes(
        make_labelled_df(spark, positives, negatives), 0.15
    ).first()
    assert ((sizes.held_positives, sizes.held_negatives), sizes.pos_weight) == (
        held,
        weight,
    )


def test_stratified_split_is_exact_deterministic_and_independent_of_account_order(
    spark, at_scale
):
    split_df = splits.stratified_split(make_labelled_df(spark, 200, 800), 0.15, 42)
    expected_counts = [
        (0, "train", 680),
        (0, "validation", 120),
        (1, "train", 170),
        (1, "validation", 30),
    ]
    assert_rows_equal(split_df.groupBy("label", "split").count(), expected_counts)
    assert_rows_equal(
        splits.stratified_split(
            make_labelled_df(at_scale, 200, 800).repartition(7), 0.15, 42
        ),
        split_df,
    )
    assert (
        40
        < split_df.filter(
            "label = 0 AND split = 'validation' AND acct < 'n0600'"
        ).count()
        < 80
    )
    assert (
        not splits.stratified_split(make_labelled_df(spark, 200, 800), 0.15, 43)
        .subtract(split_df)
        .isEmpty()
    )


def test_folds_are_balanced_within_each_label(either):
    folds_df = splits.stratified_folds(make_labelled_df(either, 10, 200), 3, 42)
    assert_rows_equal(
        folds_df.groupBy("label", "fold").count(),
        [(0, 1, 67), (0, 2, 67), (0, 3, 66), (1, 1, 4), (1, 2, 3), (1, 3, 3)],
    )


@pytest.mark.parametrize(
    "change",
    [
        {"epochs": 0},
        {"dropout_rate": 1.0},
        {"feature_groups": ()},
        {"feature_groups": ("x",)},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(InputError, match=next(iter(change))):
        Settings(**change)
