"""Queries on the alert and candidate lists and their transfer neighbourhoods."""

from pyspark.sql import DataFrame, SparkSession

from acctrisk.operators import flows, lists, neighbourhood
from acctrisk.plans.export import export_neighbourhoods, exported_histories
from acctrisk.queries.tables import Tables
from acctrisk.schema import ALERT, CATEGORY_COLUMNS, TRANSFER_COLUMNS
from acctrisk.workspace import new_scratch_path


def neighbourhood_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transfers within two hops of every listed account, flagged by relationship."""
    tables = Tables(spark, data_dir)
    return export_neighbourhoods(
        tables.transfers,
        tables.alerts,
        tables.roster,
        new_scratch_path(spark, "export"),
    )


def ordered_export_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both exports, and return each account's history as the model job reads it from the files."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "export")
    export_neighbourhoods(tables.transfers, tables.alerts, tables.roster, output_dir)
    key_columns = ["list_name", "acct", "pos", "line_no"]
    return exported_histories(spark, output_dir).select(
        *key_columns, "txn_day", "seconds", "amount", *CATEGORY_COLUMNS
    )


def number_listed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive group numbers to each list's entries, ordered by account."""
    return lists.number_entries(Tables(spark, data_dir).entries).select(
        "list_name", "group_p", "acct"
    )


def listed_account_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transfer rows whose payer or payee is a listed account."""
    tables = Tables(spark, data_dir)
    listed_transfers_df = lists.listed_transfers(tables.transfers, tables.entries)
    return listed_transfers_df.select(
        "list_name", "payer_listed", "payee_listed", *TRANSFER_COLUMNS, "load_day"
    )


def distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers per distinct payer-payee pair involving a listed account."""
    tables = Tables(spark, data_dir)
    return lists.counterparties(tables.transfers, tables.entries)


def list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile listed accounts to identify duplicates, overlap between lists and accounts without usable transfers."""
    tables = Tables(spark, data_dir)
    return lists.compute_list_coverage(tables.transfers, tables.entries)


def neighbourhood_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerted accounts' neighbourhoods with payers, payees and group numbers for investigators."""
    tables = Tables(spark, data_dir)
    numbered_df = lists.number_entries(lists.tag_list_entries(tables.alerts, ALERT))
    return neighbourhood.build_neighbourhoods(tables.transfers, numbered_df).select(
        "group_p", "acct", "flag", *TRANSFER_COLUMNS
    )


def neighbourhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed account's export row count without building the export."""
    tables = Tables(spark, data_dir)
    return neighbourhood.compute_neighbourhood_sizes(tables.transfers, tables.entries)


def hub_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the second-hop fan-out of each intermediary account."""
    tables = Tables(spark, data_dir)
    return neighbourhood.compute_hub_fanout(tables.transfers, tables.entries)


def upstream_second_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming transfers of each listed account's payers."""
    tables = Tables(spark, data_dir)
    upstream_df = neighbourhood.get_upstream_transfers(tables.transfers, tables.entries)
    return upstream_df.select(
        "list_name",
        "acct",
        "via",
        "from_acct",
        "txn_amt",
        "txn_date",
        "txn_time",
        "currency_type",
    )


def onward_transfer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between each transfer into a listed account and that account's next outgoing transfer."""
    tables = Tables(spark, data_dir)
    return flows.match_onward_transfers(tables.transfers, tables.entries)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per currency and channel to expose differences that the global scaler ignores."""
    return flows.estimate_amount_quantiles(Tables(spark, data_dir).transfers)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters among payers and payees in a single scan."""
    return flows.find_heavy_hitters(Tables(spark, data_dir).transfers)
