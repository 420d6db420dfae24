"""Queries on the full payment graph."""

from pyspark.sql import DataFrame, SparkSession

from acctrisk.graph import components, exposure, propagation, reach
from acctrisk.operators.lists import get_distinct_accounts
from acctrisk.queries.tables import Tables


def candidate_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerted accounts one and two hops from each candidate, in each direction."""
    tables = Tables(spark, data_dir)
    return exposure.compute_alert_exposure(
        tables.transfers, tables.alerts, tables.roster
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts lie within two hops of each listed account."""
    tables = Tables(spark, data_dir)
    return exposure.estimate_two_hop_reach(tables.transfers, tables.entries)


def alert_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's hop distance from the nearest upstream alerted account."""
    tables = Tables(spark, data_dir)
    return get_distinct_accounts(tables.roster).join(
        reach.hop_distances(tables.transfers, tables.alerts), "acct", "left"
    )


def time_ordered_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest time at which money from an alerted account could have reached each account."""
    tables = Tables(spark, data_dir)
    return reach.earliest_arrivals(tables.transfers, tables.alerts)


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all accounts into connected components, and count the alerted accounts in each."""
    tables = Tables(spark, data_dir)
    return components.find_connected_components(tables.transfers, tables.alerts)


def alerted_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings (strongly connected components) of alerted accounts."""
    tables = Tables(spark, data_dir)
    return components.find_rings(tables.transfers, tables.alerts)


def alert_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from the alerted accounts along transfer edges."""
    tables = Tables(spark, data_dir)
    return propagation.propagate_risk(tables.transfers, tables.alerts)
