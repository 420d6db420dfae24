"""Personalised PageRank seeded from the alerted accounts, as a graph-based complement to the model score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from acctrisk.functions.columns import coalesce_zero
from acctrisk.graph.links import HOPS_PER_CHECKPOINT, Links
from acctrisk.operators.joins import lookup
from acctrisk.operators.lists import get_distinct_accounts
from acctrisk.operators.transfers import (
    explode_by_party,
    deduplicate_transfers,
    get_payment_edges,
)
from acctrisk.session import create_small_table
from acctrisk.workspace import COMPACT, materialize

# Each iteration shuffles about one row per edge, so accounts are encoded as numeric node IDs.
# Those IDs are never negative, so they cannot collide with this sentinel.
_RESTART_NODE = -1


def propagate_risk(
    transfers: DataFrame, alerts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``risk`` for every account in the transfers or alert list. Risks sum to 1 if there are any alerts.

    Risk starts on the alerted accounts. In each iteration, every account distributes a ``damping`` fraction of its
    risk to its payees, weighted by transfer count. The remainder returns to the alerted accounts.
    """
    spark = transfers.sparkSession
    alerted = materialize(get_distinct_accounts(alerts))
    n_alerted = alerted.count()
    accounts = (
        explode_by_party(transfers)
        .select(col("party").alias("acct"))
        .union(alerted)
        .distinct()
    )
    if not n_alerted:
        return accounts.withColumn("risk", lit(0.0))
    # Materialize before assigning node IDs so that they are stable across task retries.
    nodes = materialize(
        materialize(accounts).withColumn("node", monotonically_increasing_id())
    )
    sources = materialize(lookup(nodes, alerted, "acct", "left_semi").select("node"))
    state = create_small_table(
        spark, [{"acct": _RESTART_NODE, "risk": 1.0}], "acct long, risk double"
    )
    incoming_risk = F.sum(col("risk") * col("share")).alias("risk")
    with Links(
        _build_transition_matrix(
            _build_edge_weights(transfers, nodes), sources, n_alerted, damping
        )
    ) as graph:
        for hop in range(1, iterations + 1):
            state = (
                graph.out_of(state).groupBy(col("dst").alias("acct")).agg(incoming_risk)
            )
            if hop % HOPS_PER_CHECKPOINT == 0 or hop == iterations:
                state = materialize(state)
    restart_risk = state.filter(col("acct") == _RESTART_NODE).first().risk
    contributions = state.toDF("node", "risk").union(
        sources.withColumn("risk", lit(restart_risk / n_alerted))
    )
    risks = contributions.groupBy("node").agg(F.sum("risk").alias("risk"))
    return nodes.join(risks, "node", "left").select(
        "acct", coalesce_zero("risk").alias("risk")
    )


def _build_edge_weights(transfers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Materialize the ``count`` of distinct transfers for each ``src`` and ``dst`` node pair."""
    edges = (
        deduplicate_transfers(get_payment_edges(transfers))
        .groupBy("src", "dst")
        .count()
    )
    for endpoint in ("src", "dst"):
        indexed = lookup(
            materialize(edges, **COMPACT), nodes.toDF(endpoint, "node"), endpoint
        )
        edges = indexed.drop(endpoint).withColumnRenamed("node", endpoint)
    return materialize(edges, **COMPACT)


def _build_transition_matrix(
    weights: DataFrame, alerted: DataFrame, n_alerted: int, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each source node to each of its destinations.

    Restart risk accumulates in a virtual node, which distributes it as the alerted accounts would collectively.
    An iteration therefore needs no global total from the previous one, so several can run in one Spark job.
    """
    totals = materialize(weights.groupBy("src").agg(F.sum("count").alias("total")))
    edges = lookup(weights, totals, "src").withColumn(
        "share", damping * col("count") / col("total")
    )
    restart = (
        lookup(edges, alerted.toDF("src"), "src")
        .groupBy("dst")
        .agg((F.sum("share") / n_alerted).alias("share"))
    )

    restart_id = lit(_RESTART_NODE).cast("long")
    transitions = materialize(
        edges.select("src", "dst", "share").union(
            restart.select(restart_id, "dst", "share")
        )
    )
    nodes = transitions.select("dst").union(
        create_small_table(weights.sparkSession, [{"dst": _RESTART_NODE}], "dst long")
    )
    outflows = transitions.select("src", "share").union(
        nodes.withColumn("share", lit(0.0))
    )
    return transitions.union(
        outflows.groupBy("src").agg(restart_id, 1 - F.sum("share"))
    )
