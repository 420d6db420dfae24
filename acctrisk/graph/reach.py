"""Shortest-path distances and earliest arrival times from alerted accounts, over paths of any length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from acctrisk.functions.parsing import to_elapsed_seconds
from acctrisk.graph.links import propagate_min_values
from acctrisk.operators.lists import get_distinct_accounts
from acctrisk.operators.transfers import get_payment_edges


def hop_distances(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each reachable account's ``nearest_alert`` and distance in ``hops``, breaking ties by smallest ID."""
    initial = struct(lit(0).alias("hops"), col("acct").alias("nearest_alert"))
    next_distance = col("value").withField("hops", col("value.hops") + 1)
    edges = get_payment_edges(transfers).select("src", "dst").distinct()
    distances = propagate_min_values(
        edges, get_distinct_accounts(alerts).withColumn("value", initial), next_distance
    )
    return distances.select("acct", "value.*")


def earliest_arrivals(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the earliest arrival time (``reached_at``) for each reachable non-alerted account.

    Paths start at an alerted account and must have strictly increasing transfer times.
    """
    edges = (
        get_payment_edges(transfers)
        .select("src", "dst", to_elapsed_seconds().alias("moment"))
        .dropna()
        .distinct()
    )
    neg_inf = float("-inf")
    arrival = when(col("moment") > col("value"), col("moment"))
    arrivals = propagate_min_values(
        edges, get_distinct_accounts(alerts).withColumn("value", lit(neg_inf)), arrival
    )
    return arrivals.filter(col("value") > neg_inf).withColumnRenamed(
        "value", "reached_at"
    )
