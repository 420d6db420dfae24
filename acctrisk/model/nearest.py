"""Exact k-nearest-neighbour search over account vectors, without comparing all pairs.

Targets are partitioned into Voronoi cells around centroids fitted to a bounded sample. Each query first searches its
own cell to get a search radius, then searches only the other cells whose boundary lies within that radius.
Both searches compare blocks of bounded size, so a skewed cell with many duplicate vectors is split across tasks.

In high dimensions few cells can be pruned, so the second search avoids replicating queries to every candidate cell.
Instead, queries and targets are materialized once in bundles, and each task reads one partition of each table.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from acctrisk.operators.joins import fan_out, lookup
from acctrisk.operators.ordering import top_n_per_group
from acctrisk.session import task_count
from acctrisk.workspace import LARGE_ROWS, UNCOMPRESSED, materialize

# These sizes affect performance but not the result. Centroids are fitted to at most 65,536 vectors.
MAX_CELLS = 4096
SAMPLES_PER_CELL = 16
BLOCK_VECTORS = 512
BUNDLE_BLOCKS = 16
_FITTING_ROUNDS = 5
# Tolerance relative to the squared norms. Squared distances from a matrix product have far smaller rounding errors.
_ROUNDING = 1e-9


def nearest_neighbours(queries: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest targets per query ``acct``: rank (``place``), ``neighbour`` and Euclidean ``distance``.

    Both inputs must have one finite ``vector`` per ``acct``. The result is exact, with ties broken by ascending
    account. If there are fewer than ``k`` targets, all of them are returned for each query.
    """
    # Keep only the first k accounts per distinct vector, since further duplicates can never rank in the top k.
    targets = materialize(
        top_n_per_group(targets, ["vector"], ["acct"], k, "copy").select(
            "acct", "vector"
        )
    )
    centroids = _fit_centroids(targets, k)
    index = _group_into_blocks(_assign_cells(targets, centroids)).withColumnRenamed(
        "members", "targets"
    )
    index = materialize(index, **LARGE_ROWS | UNCOMPRESSED)
    schema = queries.select(
        "acct", col("acct").alias("neighbour"), lit(0.0).alias("distance")
    ).schema.toNullable()

    assigned_queries = _assign_cells(queries.select("acct", "vector"), centroids)
    tiles = fan_out(_group_into_blocks(assigned_queries), index, ["cell"])
    same_cell = materialize(
        _top_k_neighbours(
            tiles.mapInArrow(lambda batches: _nearest_in_tiles(batches, k), schema), k
        )
    )

    radius = (
        when(count("*") == k, F.max("distance")).otherwise(math.inf).alias("radius")
    )
    with_radius = assigned_queries.join(same_cell.groupBy("acct").agg(radius), "acct")
    query_bundles = _bundle_blocks(
        with_radius, ["acct"], assigned_queries.count() / BLOCK_VECTORS, "members"
    )
    target_bundles = _bundle_blocks(
        index, ["cell", "targets.acct"], index.count(), "blocks"
    )
    bundle_pairs = query_bundles.crossJoin(target_bundles.hint("shuffle_replicate_nl"))
    other_cells = bundle_pairs.mapInArrow(
        lambda batches: _search_other_cells(batches, centroids, k), schema
    )
    return _top_k_neighbours(
        same_cell.drop("place").unionByName(other_cells), k
    ).select("acct", "place", "neighbour", "distance")


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(candidates, ["acct"], ["distance", "neighbour"], k, "place")


def _fit_centroids(targets: DataFrame, k: int) -> np.ndarray:
    """Fit centroids to a sample with Lloyd's algorithm, dropping clusters too small to supply ``k`` neighbours."""
    n_cells = min(math.isqrt(targets.count()), MAX_CELLS)
    sample_rows = (
        targets.orderBy(xxhash64("acct")).limit(SAMPLES_PER_CELL * n_cells).toArrow()
    )
    sample = _to_matrix(sample_rows["vector"].combine_chunks())
    centroids = sample[:n_cells]
    for _ in range(_FITTING_ROUNDS if n_cells else 0):
        blocks = np.split(sample, range(BLOCK_VECTORS, len(sample), BLOCK_VECTORS))
        assignments = np.concatenate(
            [_squared_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, sample)
        large_enough = sizes >= min(k, sizes.max())
        centroids = sums[large_enough] / sizes[large_enough, None]
    return centroids


def _assign_cells(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each vector to the ``cell`` of its nearest centroid."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch) if len(centroids) else 0, BLOCK_VECTORS):
                block = batch[start : start + BLOCK_VECTORS]
                cell = _squared_distances(
                    _to_matrix(block["vector"]), centroids
                ).argmin(axis=1)
                yield block.select(["acct", "vector"]).append_column(
                    "cell", pa.array(cell)
                )

    return materialize(
        rows.mapInArrow(
            assign_partition,
            rows.select("acct", "vector").schema.toNullable().add("cell", "long"),
        )
    )


def _group_into_blocks(df: DataFrame) -> DataFrame:
    """Group each cell's vectors into rows of about ``BLOCK_VECTORS`` ``members``, sorted by account."""
    block_counts = df.groupBy("cell").agg(
        ceil(count("*") / BLOCK_VECTORS).alias("lanes")
    )
    blocks = lookup(df, block_counts, "cell").groupBy(
        "cell", pmod(xxhash64("acct"), "lanes")
    )
    members = sort_array(collect_list(struct("acct", "vector"))).alias("members")
    return blocks.agg(members).select("cell", "members")


def _bundle_blocks(
    rows: DataFrame, key: list[str], n_blocks: float, name: str
) -> DataFrame:
    """Hash ``rows`` by ``key`` into arrays of about ``BUNDLE_BLOCKS`` blocks each, and materialize the result."""
    n_bundles = max(1, math.ceil(n_blocks / BUNDLE_BLOCKS))
    n_tasks = max(
        min(n_bundles, task_count(rows.sparkSession)), n_bundles // BUNDLE_BLOCKS
    )
    bucketed = rows.withColumn(
        "bundle", pmod(xxhash64(*key), lit(n_bundles))
    ).repartition(n_tasks, "bundle")
    bundles = bucketed.groupBy("bundle").agg(
        collect_list(struct(*rows.columns)).alias(name)
    )
    return materialize(bundles.select(name), **LARGE_ROWS | UNCOMPRESSED)


def _nearest_in_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in zip(batch["members"], batch["targets"]):
            queries, targets = (block.values for block in tile)
            query_idx, target_idx, distance = _brute_force_knn(
                _to_matrix(queries.field("vector")),
                _to_matrix(targets.field("vector")),
                k,
            )
            yield _to_pair_batch(queries, targets, query_idx, target_idx, distance)


def _search_other_cells(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """For each bundle pair, yield each query's ``k`` nearest targets in other cells within its ``radius``."""
    for batch in batches:
        for members, blocks in zip(batch["members"], batch["blocks"]):
            queries, candidates = members.values, []
            left = _to_matrix(queries.field("vector"))
            query_cells = queries.field("cell").to_numpy()
            radius = queries.field("radius").to_numpy()
            sq_norms = (left**2).sum(axis=1)
            centroid_sq_dist = ((left - centroids[query_cells]) ** 2).sum(axis=1)
            tolerance = _ROUNDING * (sq_norms + centroid_sq_dist + radius**2)
            cells = blocks.values.field("cell").to_numpy()
            margins = (
                _squared_distances(centroids[cells], left)
                - centroid_sq_dist
                - tolerance
            )
            for cell, margin, block in zip(
                cells, margins, blocks.values.field("targets")
            ):
                # The boundary between two cells is the hyperplane halfway between their centroids.
                separation = np.linalg.norm(centroids - centroids[cell], axis=1)
                active = np.flatnonzero(query_cells != cell)
                active = active[
                    margin[active] / 2
                    <= radius[active] * separation[query_cells[active]]
                ]
                right = _to_matrix(block.values.field("vector"))
                products = left[active] @ right.T
                products -= (right**2).sum(axis=1) / 2
                active = active[
                    sq_norms[active] - 2 * products.max(axis=1)
                    <= radius[active] ** 2 + tolerance[active]
                ]
                query_idx, target_idx, distance = _brute_force_knn(
                    left[active], right, k
                )
                in_radius = distance <= radius[active[query_idx]]
                candidates.append(
                    _to_pair_batch(
                        queries,
                        block.values,
                        active[query_idx[in_radius]],
                        target_idx[in_radius],
                        distance[in_radius],
                    )
                )
            yield _top_k_pairs(pa.concat_batches(candidates), k)


def _brute_force_knn(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ``k`` nearest rows of ``right`` for each row of ``left``. Return both row indices and the distances."""
    nearest = np.argsort(_squared_distances(left, right), axis=1, kind="stable")[:, :k]
    query_idx = np.repeat(np.arange(len(left)), nearest.shape[1])
    target_idx = nearest.ravel()
    return (
        query_idx,
        target_idx,
        np.linalg.norm(left[query_idx] - right[target_idx], axis=1),
    )


def _to_pair_batch(
    queries: pa.StructArray,
    targets: pa.StructArray,
    query_idx: np.ndarray,
    target_idx: np.ndarray,
    distance: np.ndarray,
) -> pa.RecordBatch:
    id_columns = {
        "acct": queries.field("acct").take(query_idx),
        "neighbour": targets.field("acct").take(target_idx),
    }
    return pa.record_batch(id_columns | {"distance": distance})


def _top_k_pairs(pairs: pa.RecordBatch, k: int) -> pa.RecordBatch:
    pairs = pairs.sort_by(
        [(name, "ascending") for name in ("acct", "distance", "neighbour")]
    )
    query_idx = pairs["acct"].dictionary_encode().indices.to_numpy()
    return pairs.filter(
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )
