"""Operators for the alert and candidate lists and the transfers involving their accounts.

``entries`` always has one row per list entry (``list_name``, ``acct``), including duplicates and nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from acctrisk.functions.parsing import to_number, to_seconds
from acctrisk.operators.joins import lookup, materialise_unless_small
from acctrisk.operators.ordering import with_row_numbers
from acctrisk.operators.transfers import deduplicate_by_party, deduplicate_transfers
from acctrisk.schema import ALERT, CANDIDATE, PAYER
from acctrisk.workspace import materialize


def tag_list_entries(accounts: DataFrame, list_name: str) -> DataFrame:
    """Tag each account with ``list_name`` to form the entries of one list."""
    return accounts.select(lit(list_name).alias("list_name"), "acct")


def union_list_entries(alerts: DataFrame, roster: DataFrame) -> DataFrame:
    """Union the entries of both lists so they can share a single scan of the transfers."""
    return tag_list_entries(alerts, ALERT).unionByName(
        tag_list_entries(roster, CANDIDATE)
    )


def get_distinct_accounts(accounts: DataFrame, output_col: str = "acct") -> DataFrame:
    """Return the distinct non-null ``acct`` values as ``output_col``."""
    return (
        accounts.select(col("acct").alias(output_col))
        .filter(col(output_col).isNotNull())
        .distinct()
    )


def get_listed_accounts(entries: DataFrame) -> DataFrame:
    """Return each list's distinct non-null accounts, with their entry count as ``times_listed``."""
    return (
        entries.filter(col("acct").isNotNull())
        .groupBy("list_name", "acct")
        .agg(count("*").alias("times_listed"))
    )


def number_entries(entries: DataFrame) -> DataFrame:
    """Number each list's entries from 1 as ``group_p``, in account order with nulls last."""
    entries_with_id = materialize(
        entries.withColumn("entry", monotonically_increasing_id())
    )
    return with_row_numbers(
        entries_with_id, ["list_name"], [isnull("acct"), "acct", "entry"], "group_p"
    ).drop("entry")


def listed_transfers(transfers: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each row once per list containing its payer or payee, with ``payer_listed`` and ``payee_listed``."""
    memberships = (
        entries.filter(col("acct").isNotNull())
        .groupBy("acct")
        .agg(collect_set("list_name"))
    )
    memberships = materialise_unless_small(memberships)
    payers = memberships.toDF("from_acct", "payer_lists")
    payees = memberships.toDF("to_acct", "payee_lists")
    # Each branch starts with an inner join, so its second join only processes transfers of listed accounts.
    payer_matches = lookup(
        lookup(transfers, payers, "from_acct"), payees, "to_acct", "left"
    )
    payee_only_matches = lookup(
        lookup(transfers, payees, "to_acct"), payers, "from_acct", "left_anti"
    )
    matched = payer_matches.unionByName(payee_only_matches, allowMissingColumns=True)
    payer_lists, payee_lists = (
        coalesce(name, array()) for name in ("payer_lists", "payee_lists")
    )
    return matched.withColumn(
        "list_name", explode(array_union(payer_lists, payee_lists))
    ).select(
        "list_name",
        array_contains(payer_lists, col("list_name")).alias("payer_listed"),
        array_contains(payee_lists, col("list_name")).alias("payee_listed"),
        *transfers.columns,
    )


def counterparties(transfers: DataFrame, entries: DataFrame) -> DataFrame:
    """Count distinct transfers per list and payer-payee pair, where at least one party is on the list."""
    non_null_transfers = transfers.filter(
        col("from_acct").isNotNull() & col("to_acct").isNotNull()
    )
    return (
        deduplicate_transfers(listed_transfers(non_null_transfers, entries))
        .groupBy("list_name", "from_acct", "to_acct", "payer_listed", "payee_listed")
        .agg(count("*").alias("n_transfers"))
    )


def compute_list_coverage(transfers: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each listed account's entry counts, distinct transfer count and day range of transfers with a valid time."""
    accounts = (
        entries.filter(col("acct").isNotNull())
        .groupBy(col("acct").alias("party"))
        .agg(
            count_if(col("list_name") == ALERT).alias("alert_entries"),
            count_if(col("list_name") == CANDIDATE).alias("roster_entries"),
        )
    )
    self_transfer_dedup_filter = (col("side") == PAYER) | ~col("from_acct").eqNullSafe(
        col("to_acct")
    )
    activity = (
        deduplicate_by_party(transfers, accounts)
        .filter(self_transfer_dedup_filter)
        .withColumn(
            "day", when(to_seconds("txn_time").isNotNull(), to_number("txn_date"))
        )
        .groupBy("party")
        .agg(
            count("*").alias("n_transfers"),
            count("day").alias("n_timed"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    coverage = accounts.join(activity, "party", "left").fillna(
        0, ["n_transfers", "n_timed"]
    )
    return coverage.withColumnRenamed("party", "acct")
