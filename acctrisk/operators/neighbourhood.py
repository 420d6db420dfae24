"""Operators for finding the transfers within two hops of each listed account.

For a listed account ``s``, a transfer is flagged

* ``FROM`` if ``s`` pays it, and ``TO`` if ``s`` receives it;
* ``NEXT_LEVEL`` if one of the payees of ``s`` pays it;
* ``BEFORE_LEVEL`` if one of the payees of ``s`` that is on the same list receives it.

Each flag selects all transfers paid or received by some party. A row of the *watch* table defines one such
match condition (``flag``, ``side``, ``party``), so all four relationships for both lists need only one join
with the transfers, and their row counts can be computed without that join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from acctrisk.operators.joins import fan_out, lookup, sparse_lookup
from acctrisk.operators.lists import get_listed_accounts
from acctrisk.operators.transfers import PARTY_KEY, deduplicate_by_party, join_watches
from acctrisk.schema import (
    BEFORE_LEVEL,
    EVENT_COLUMNS,
    FLAGS,
    FROM,
    NEXT_LEVEL,
    PAYEE,
    PAYER,
    TO,
)
from acctrisk.workspace import COMPACT, materialize

LINK_KEY = ["list_name", "acct", "via"]


def _get_list_members(entries: DataFrame) -> DataFrame:
    return get_listed_accounts(entries).select("list_name", "acct")


def _filter_listed_transfers(
    transfers: DataFrame,
    entries: DataFrame,
    account_col: str,
    counterparty_col: str,
    *extra_cols: str,
) -> DataFrame:
    """Return rows with a listed ``account_col`` (as ``acct``) and a non-null ``counterparty_col`` (as ``via``)."""
    pairs = transfers.select(
        col(account_col).alias("acct"), col(counterparty_col).alias("via"), *extra_cols
    )
    return sparse_lookup(
        pairs.filter(col("via").isNotNull()), _get_list_members(entries), "acct"
    )


def build_payee_links(
    transfers: DataFrame, entries: DataFrame, date_col: str | None = None
) -> DataFrame:
    """Return each listed account's distinct payees as ``via``, flagging those on the same list.

    If ``date_col`` is given, ``linked_on`` is its minimum over the link's transfers.
    """
    if date_col:
        payments = _filter_listed_transfers(
            transfers, entries, "from_acct", "to_acct", date_col
        )
        links = payments.groupBy(LINK_KEY).agg(F.min(date_col).alias("linked_on"))
    else:
        links = _filter_listed_transfers(
            transfers, entries, "from_acct", "to_acct"
        ).distinct()
    listed_payees = _get_list_members(entries).select(
        "list_name", col("acct").alias("via"), lit(True).alias("via_listed")
    )
    return lookup(links, listed_payees, ["list_name", "via"], "left").fillna(
        False, "via_listed"
    )


def _with_side(watches: DataFrame) -> DataFrame:
    return watches.withColumn(
        "side", when(col("flag").isin(FROM, NEXT_LEVEL), PAYER).otherwise(PAYEE)
    )


def build_direct_watches(entries: DataFrame) -> DataFrame:
    """Build the ``FROM`` and ``TO`` watches for each entry with a non-null account."""
    direct_parties = entries.filter(col("acct").isNotNull()).withColumn(
        "party", col("acct")
    )
    return _with_side(direct_parties.withColumn("flag", explode(lit([FROM, TO]))))


def build_second_hop_watches(links: DataFrame) -> DataFrame:
    """Build the ``NEXT_LEVEL`` and ``BEFORE_LEVEL`` watches from payee links."""
    flags = when(col("via_listed"), lit([NEXT_LEVEL, BEFORE_LEVEL])).otherwise(
        lit([NEXT_LEVEL])
    )
    return _with_side(
        links.withColumn("flag", explode(flags))
        .withColumnRenamed("via", "party")
        .drop("via_listed")
    )


def build_watch_table(
    transfers: DataFrame,
    entries: DataFrame,
    flags: Sequence[str] = FLAGS,
    date_col: str | None = None,
) -> DataFrame:
    """Build and materialize the watches for every row of ``entries``, preserving its columns."""
    watches = build_direct_watches(entries)
    if {NEXT_LEVEL, BEFORE_LEVEL} & set(flags):
        links = fan_out(
            build_payee_links(transfers, entries, date_col),
            entries,
            ["list_name", "acct"],
        )
        watches = watches.unionByName(
            build_second_hop_watches(links), allowMissingColumns=True
        )
    return materialize(watches.filter(col("flag").isin(*flags)), **COMPACT)


def build_neighbourhoods(
    transfers: DataFrame, entries: DataFrame, flags: Sequence[str] = FLAGS
) -> DataFrame:
    """Return one row per entry, flag and distinct transfer, with entry and transfer columns and the linking ``party``."""
    return join_watches(transfers, build_watch_table(transfers, entries, flags)).drop(
        "side"
    )


def select_export_columns(df: DataFrame) -> DataFrame:
    """Select the ten export columns with upper-case names, keeping duplicates caused by dropping payer and payee."""
    return df.select(*(col(name).alias(name.upper()) for name in EVENT_COLUMNS))


def compute_neighbourhood_sizes(transfers: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the transfers per flag and the resulting export rows for each listed account."""
    watches = build_watch_table(transfers, get_listed_accounts(entries))
    transfer_counts = (
        deduplicate_by_party(transfers, watches, strays=True).groupBy(PARTY_KEY).count()
    )
    flag_by_col = {
        f"n_{flag.lower()}": flag for flag in (FROM, TO, NEXT_LEVEL, BEFORE_LEVEL)
    }
    return (
        lookup(watches, transfer_counts, PARTY_KEY, "left")
        .fillna(0, "count")
        .groupBy("list_name", "acct", "times_listed")
        .agg(
            *(
                F.sum(when(col("flag") == flag, col("count")).otherwise(0)).alias(name)
                for name, flag in flag_by_col.items()
            ),
            (F.sum("count") * col("times_listed")).alias("export_rows"),
        )
    )


def compute_hub_fanout(transfers: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the second-hop export rows generated by each intermediary ``via``, per list."""
    hubs = materialize(
        lookup(
            build_payee_links(transfers, entries),
            get_listed_accounts(entries),
            ["list_name", "acct"],
        )
        .groupBy("list_name", col("via").alias("party"), "via_listed")
        .agg(F.sum("times_listed").alias("n_entries"))
    )
    transfer_counts = (
        deduplicate_by_party(transfers, hubs, strays=True)
        .groupBy("party")
        .agg(
            count_if(col("side") == PAYER).alias("n_out"),
            count_if(col("side") == PAYEE).alias("n_in"),
        )
    )
    rows_per_entry = col("n_out") + when(col("via_listed"), col("n_in")).otherwise(0)
    return hubs.join(transfer_counts, "party").select(
        "list_name",
        col("party").alias("via"),
        "via_listed",
        "n_entries",
        "n_out",
        "n_in",
        (col("n_entries") * rows_per_entry).alias("second_hop_rows"),
    )


def get_upstream_transfers(transfers: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct transfers received by each distinct payer (``via``) of each listed account."""
    payers = (
        _filter_listed_transfers(transfers, entries, "to_acct", "from_acct")
        .distinct()
        .withColumnRenamed("via", "party")
    )
    watches = materialize(payers.withColumn("side", lit(PAYEE)))
    return (
        join_watches(transfers, watches).drop("side").withColumnRenamed("party", "via")
    )
