import pytest
from pyspark.sql.functions import explode, lit
from acctrisk.operators import lists, neighbourhood, transfers
from tests.support import accounts, assert_rows_equal, make_payments_df

# The assertions identify transfers by amount.
GRAPH = [
    ("A", "X", "100"),
    ("A", "X", "1e2"),
    ("A", "W", "100"),
    ("A", "X", "50"),
    ("X", "Y", "70"),
    ("X", "A", "40"),
    ("P", "A", "30"),
    ("Q", "P", "20"),
    ("A", "B", "10"),
    ("R", "B", "5"),
    ("C", "C", "1"),
    (None, None, "2"),
]
EXPECTED_AMOUNTS_A = {
    "FROM": [10, 50, 100, 100],
    "TO": [30, 40],
    "NEXT_LEVEL": [40, 70],
}
EXPECTED_AMOUNTS_C = {"FROM": [1], "TO": [1], "NEXT_LEVEL": [1], "BEFORE_LEVEL": [1]}


def flatten_amounts(**amounts):
    return [
        (acct, flag, float(amount))
        for acct in amounts
        for flag, flag_amounts in amounts[acct].items()
        for amount in flag_amounts
    ]


def export(spark, *account_ids):
    neighbourhoods_df = neighbourhood.build_neighbourhoods(
        make_payments_df(spark, *GRAPH),
        lists.tag_list_entries(accounts(spark, *account_ids), "alert"),
    )
    return neighbourhoods_df.select("acct", "flag", "txn_amt")


def test_neighbourhoods_include_all_four_relationship_flags(either):
    expected = flatten_amounts(
        A=EXPECTED_AMOUNTS_A | {"BEFORE_LEVEL": [5, 10]},
        B={"TO": [5, 10]},
        C=EXPECTED_AMOUNTS_C,
    )
    assert_rows_equal(export(either, "A", "B", "C", "Z", None), expected)


def test_duplicate_list_entry_produces_duplicate_rows(spark):
    assert_rows_equal(
        export(spark, "A", "B", "B"),
        flatten_amounts(
            A=EXPECTED_AMOUNTS_A | {"BEFORE_LEVEL": [5, 10]}, B={"TO": [5, 5, 10, 10]}
        ),
    )


def test_before_level_requires_payee_on_same_list(spark):
    entries_df = lists.union_list_entries(accounts(spark, "A"), accounts(spark, "B"))
    neighbourhoods_df = neighbourhood.build_neighbourhoods(
        make_payments_df(spark, *GRAPH), entries_df
    )
    assert_rows_equal(
        neighbourhoods_df.select("acct", "flag", "txn_amt"),
        flatten_amounts(A=EXPECTED_AMOUNTS_A, B={"TO": [5, 10]}),
    )


def test_deduplication_key_uses_normalised_amount_and_extra_columns(spark):
    transfers_df = make_payments_df(
        spark,
        *(
            ("A", "B", amount)
            for amount in ["0", "-0.0", None, None, "junk", "other junk"]
        )
    )
    assert transfers.deduplicate_transfers(transfers_df).count() == 4
    with_memos_df = transfers_df.withColumn("memo", explode(lit(["rent", "loan"])))
    assert transfers.deduplicate_transfers(with_memos_df).count() == 8


def test_only_malformed_amounts_fail_delivery_validation(spark):
    transfers_df = make_payments_df(
        spark,
        ("A", None, None, "1", 1),
        ("A", "B", "1,250", "1.5", 2),
        ("A", "B", "1,250", "1.5", 3),
        ("A", "B", "1", "x", 3),
    )
    expected = [
        (1, 1, 1, 1, 1, 0, 0, 0, True),
        (2, 1, 1, 0, 0, 1, 0, 1, False),
        (3, 2, 1, 0, 0, 1, 1, 1, False),
    ]
    assert_rows_equal(transfers.build_delivery_report(transfers_df), expected)
