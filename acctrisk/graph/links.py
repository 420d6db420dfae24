"""Shared graph utilities: a cached edge table for iterative joins, and value propagation along edges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from acctrisk.operators.joins import find_hot_key_hashes
from acctrisk.workspace import materialize

# Each hop is one shuffle. Checkpointing the account state costs several times more, so do it only every few hops.
HOPS_PER_CHECKPOINT = 5


class Links:
    """Context manager that caches distinct ``src`` to ``dst`` edges, partitioned by source.

    Traversal shuffles only the accounts, never the edges. A hub's edges are salted into as many buckets as there
    are shuffle partitions. The cache is backed by a materialized table, so a lost executor costs only a re-read.
    """

    def __init__(self, links: DataFrame):
        edges = materialize(links)
        partition_cols = ["src"]
        self._tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._hubs = find_hot_key_hashes(edges, partition_cols)
        if self._hubs:
            edges = edges.withColumn(
                "_lane", pmod(F.hash(*links.columns), self._lanes("src"))
            )
            partition_cols.append("_lane")
        self._by_source = edges.repartition(
            self._tasks, *partition_cols
        ).sortWithinPartitions(partition_cols)

    def __enter__(self) -> "Links":
        self._by_source.persist()
        return self

    def __exit__(self, *_) -> None:
        self._by_source.unpersist()

    def out_of(self, accounts: DataFrame, only_if: Column | None = None) -> DataFrame:
        """Left join ``accounts`` to their outgoing edges on ``acct``, adding ``dst`` and the other edge columns.

        Rows that have no outgoing edges or do not satisfy ``only_if`` are kept with null edge columns.
        """
        join_conditions = [
            col("acct") == col("src"),
            lit(True) if only_if is None else only_if,
        ]
        if self._hubs:
            accounts = accounts.withColumn(
                "_own_lane", explode(sequence(lit(0), self._lanes("acct") - 1))
            )
            join_conditions.append(col("_own_lane") == col("_lane"))
        return accounts.join(self._by_source.hint("merge"), join_conditions, "left")

    def _lanes(self, account_col: str) -> Column:
        return when(xxhash64(account_col).isin(self._hubs), self._tasks).otherwise(1)


def add_reverse_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions, with ``forward`` marking the original."""
    directed = links.withColumn("forward", explode(lit([True, False])))

    def select_endpoint(forward_col: str, reverse_col: str) -> Column:
        return when(col("forward"), col(forward_col)).otherwise(col(reverse_col))

    return directed.withColumns(
        {"src": select_endpoint("src", "dst"), "dst": select_endpoint("dst", "src")}
    )


def propagate_min_values(
    links: DataFrame,
    initial: DataFrame,
    message: Column,
    shortcut: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each ``acct`` with the minimum of its initial ``value`` and all messages it receives.

    An account whose value just decreased (``fell``) sends ``message`` along each outgoing edge, computed from its
    value and the edge's columns. Null messages are dropped. This repeats until no value decreases. The optional
    ``shortcut`` runs once per checkpoint and may lower values further to speed up convergence.
    """
    current = struct("acct", "value", lit(False).alias("fell"))
    sent = struct(
        col("dst").alias("acct"), message.alias("value"), lit(True).alias("fell")
    )
    # False sorts first on ties, so a message replaces the current value only if it is strictly smaller.
    minimum = F.min(struct("value", "fell")).alias("best")

    state = materialize(initial.withColumn("fell", lit(True)))
    with Links(links) as graph:
        while not state.filter("fell").isEmpty():
            state = shortcut(state) if shortcut else state
            for _ in range(HOPS_PER_CHECKPOINT):
                values = (
                    graph.out_of(state, only_if=col("fell"))
                    .select(inline(array(current, sent)))
                    .dropna()
                )
                state = values.groupBy("acct").agg(minimum).select("acct", "best.*")
            state = materialize(state)
    return state.drop("fell")
