"""Connected components and rings (strongly connected components) of the payment graph."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from acctrisk.graph.links import add_reverse_edges, propagate_min_values
from acctrisk.operators.joins import lookup
from acctrisk.operators.lists import get_distinct_accounts
from acctrisk.operators.transfers import (
    explode_by_party,
    deduplicate_transfers,
    get_payment_edges,
)
from acctrisk.session import min_task_rows
from acctrisk.workspace import materialize

# Several copies of a small graph cost Spark the same as one, so try up to this many random permutations at once.
_MAX_PERMUTATIONS = 16


def find_connected_components(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each account's connected ``component`` (its smallest account ID), with its size and alerted count."""
    accounts = (
        explode_by_party(transfers).select(F.col("party").alias("acct")).distinct()
    )
    alerted = get_distinct_accounts(alerts).withColumn("alerted", lit(True))
    members = materialize(
        accounts.join(
            _label_connected_components(get_payment_edges(transfers)), "acct", "left"
        )
        .withColumn("group", coalesce("group", "acct"))
        .join(alerted, "acct", "left")
    )
    summary = members.groupBy("group").agg(
        F.min("acct").alias("component"),
        count("*").alias("component_size"),
        count("alerted").alias("n_alerted"),
    )
    return lookup(members, summary, "group").drop("group", "alerted")


def _label_connected_components(edges: DataFrame) -> DataFrame:
    """Label each account in ``edges`` with a representative of its connected component, as ``group``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the lowest-ranked node
    among itself and its neighbours in a new random permutation. Each iteration removes a constant fraction of the
    nodes on average, so even a long chain needs only a logarithmic number of iterations.
    """

    def to_undirected(pairs: DataFrame) -> DataFrame:
        endpoints = pairs.filter(F.col("src") != F.col("dst")).select(
            least("src", "dst"), greatest("src", "dst")
        )
        return materialize(endpoints.toDF("src", "dst").distinct())

    edges, merges = to_undirected(edges), []
    for iteration in itertools.count():
        neighbours = add_reverse_edges(edges).select(
            "src", explode(array("src", "dst")).alias("choice")
        )
        representative = min_by("choice", xxhash64(lit(iteration), "choice"))
        merges.append(
            materialize(
                neighbours.groupBy("src").agg(representative).toDF("acct", "group")
            )
        )
        edges = to_undirected(
            _join_endpoint_groups(edges, merges[-1])
            .select("src_group", "dst_group")
            .toDF("src", "dst")
        )
        if edges.isEmpty():
            break

    groups = merges.pop()
    for merge in reversed(merges):
        resolved = lookup(merge, groups.toDF("group", "final"), "group", "left")
        groups = resolved.select("acct", coalesce("final", "group").alias("group"))
    return groups


def find_rings(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the ``ring`` (its smallest account ID), size and internal transfer count per alerted ring member."""
    edges = get_payment_edges(transfers)
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges, get_distinct_accounts(alerts, endpoint), endpoint, "left_semi"
        )
    edges = materialize(deduplicate_transfers(edges).groupBy("src", "dst").count())
    members = _label_strong_components(edges.drop("count"))
    summary = (
        _join_endpoint_groups(edges, members)
        .filter(F.col("src_group") == F.col("dst_group"))
        .groupBy(F.col("src_group").alias("group"))
        .agg(
            F.min("src").alias("ring"),
            count_distinct("src").alias("ring_size"),
            F.sum("count").alias("ring_transfers"),
        )
    )
    return lookup(members, summary, "group").drop("group")


def _label_strong_components(edges: DataFrame) -> DataFrame:
    """Label strongly connected components as ``group``, covering at least every account on a cycle.

    Each account finds its lowest-ranked ancestor and descendant in a random permutation. If they are the same
    node, it identifies the component. Members of a component always share both labels, so edges between accounts
    with different labels are dropped, and the next iteration runs on the remaining subgraph.
    """
    components = edges.select("src", "dst").toDF("acct", "group").limit(0)
    for iteration in itertools.count():
        edges, n_edges = _trim_sources_and_sinks(edges)
        if not n_edges:
            return materialize(components)
        n_permutations = max(
            1, min(min_task_rows(edges.sparkSession) // n_edges, _MAX_PERMUTATIONS)
        )
        leaders = _propagate_leaders(
            edges,
            seeds=[iteration * _MAX_PERMUTATIONS + i for i in range(n_permutations)],
        )
        components = components.union(leaders.select("acct", "component").dropna())
        unresolved = _join_endpoint_groups(
            edges, leaders.filter(isnull("component")).select("acct", "leaders")
        )
        edges = materialize(
            unresolved.filter(F.col("src_group") == F.col("dst_group")).select(
                "src", "dst"
            )
        )


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop source and sink nodes while each pass at least halves the graph. Return the remaining edges and count."""
    n_edges = edges.count()
    while n_edges:
        by_account = add_reverse_edges(edges).groupBy(F.col("src").alias("acct"))
        internal_nodes = by_account.agg(
            (F.min("forward") < F.max("forward")).alias("group")
        ).filter("group")
        edges = materialize(
            _join_endpoint_groups(edges, internal_nodes).select("src", "dst")
        )
        n_edges, prev_n_edges = edges.count(), n_edges
        if n_edges > prev_n_edges / 2:
            break
    return edges, n_edges


def _propagate_leaders(edges: DataFrame, seeds: list[int]) -> DataFrame:
    """Return each account's upstream and downstream ``leaders`` per seed, and its ``component`` if a pair matches.

    All permutations and both directions propagate at once, on separate copies of the graph. Pointer jumping
    (adopting the leader's leader) traverses long paths in few steps.
    """

    def node_key(col: str) -> Column:
        return struct(
            xxhash64("seed", col).alias("place"),
            F.col(col).alias("name"),
            "seed",
            "forward",
        ).alias(col)

    def jump_pointers(state: DataFrame) -> DataFrame:
        joined = lookup(
            state, state.select("acct", "value").toDF("value", "next"), "value"
        )
        return joined.selectExpr(
            "acct", "next AS value", "fell OR next < value AS fell"
        )

    copies = (
        add_reverse_edges(edges)
        .withColumn("seed", explode(lit(seeds)))
        .select(node_key("src"), node_key("dst"))
    )
    nodes = copies.select(explode(array("src", "dst")).alias("acct")).distinct()
    labels = propagate_min_values(
        copies,
        nodes.withColumn("value", F.col("acct")),
        F.col("value"),
        shortcut=jump_pointers,
    )

    leader = F.col("value.name")
    upstream, downstream = (
        F.max(when(cond, leader))
        for cond in (F.col("acct.forward"), ~F.col("acct.forward"))
    )
    pairs = (
        labels.groupBy("acct.name", "acct.seed")
        .agg(upstream, downstream)
        .toDF("acct", "seed", "up", "down")
    )
    return materialize(
        pairs.groupBy("acct").agg(
            sort_array(collect_list(struct("seed", "up", "down"))).alias("leaders"),
            F.min(when(F.col("up") == F.col("down"), F.col("up"))).alias("component"),
        )
    )


def _join_endpoint_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``groups``, adding ``src_group`` and ``dst_group``."""
    for endpoint in ("src", "dst"):
        edges = lookup(edges, groups.toDF(endpoint, f"{endpoint}_group"), endpoint)
    return edges
