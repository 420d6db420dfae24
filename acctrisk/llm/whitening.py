"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

The covariance matrix is never formed, because squaring the data would lose half the significant digits of the
low-variance components. Instead, this uses tall-skinny QR (TSQR; Demmel, Grigori, Hoemmen and Langou, 2012): each task
reduces its centred rows to an upper-triangular R factor by blockwise QR, and Spark merges the factors in a tree
reduction. The final R factor has the same singular values and right singular vectors as the full matrix. Only R
factors are shuffled, and only the final one is collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    forall,
    posexplode,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from acctrisk.errors import InputError
from acctrisk.llm import bidiagonal
from acctrisk.llm.arrays import to_list_array, unpack_binary
from acctrisk.llm.corpus import staged
from acctrisk.workspace import LARGE_ROWS

# An R factor with this many dimensions takes 134 MB.
MAX_DIMENSIONS = 4096
# Approximate number of matrix elements per QR step, whether from input rows or stacked R factors.
BLOCK_NUMBERS = 1 << 20

_PACKED = "<f8"


class VectorStats(NamedTuple):
    """The count ``n``, ``mean`` and R factor (``triangle``) of a set of vectors with covariance ``R.T @ R / n``."""

    n: int
    mean: np.ndarray
    triangle: np.ndarray


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A whitening transform fitted to ``n`` vectors.

    Column ``k`` of ``directions`` is a principal component with standard deviation ``deviations[k]``. ``explained`` is
    each component's explained variance ratio, relative to the total variance across all dimensions.
    """

    n: int
    mean: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def apply(self, rows: DataFrame, column: str = "embedding") -> DataFrame:
        """Whiten ``column``, keeping only rows with a finite vector of the fitted size. Other columns are unchanged."""
        mean = self.mean
        col_index = rows.columns.index(column)
        projection = self.directions / self.deviations

        def whiten_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whitened = (_to_matrix(batch.column(col_index)) - mean) @ projection
                vectors = to_list_array(
                    np.full(len(batch), projection.shape[1]), whitened.ravel()
                )
                yield batch.set_column(
                    col_index, batch.schema.names[col_index], vectors
                )

        # Arrow UDFs only support plain column names, so rename the columns temporarily.
        valid_df = _filter_valid_vectors(rows, column, len(mean)).toDF(
            *(f"c{index}" for index in range(len(rows.columns)))
        )
        fields = list(valid_df.schema)
        fields[col_index] = StructField(fields[col_index].name, ArrayType(DoubleType()))
        return valid_df.mapInArrow(whiten_partition, StructType(fields)).toDF(
            *rows.columns
        )


def fit_whitening(
    rows: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit up to ``components`` principal components to the valid vectors in ``column``, in descending variance order.

    A vector is valid if it is non-empty, contains only finite values and has the most common length among such
    vectors (ties go to the greater length). Duplicate rows are all counted, and other columns are ignored.

    Zero-variance components cannot be whitened and are dropped, so fewer than two distinct vectors yield no components.
    Components with equal variance form an arbitrary orthonormal basis of their subspace. Signs are normalised so that
    each component's largest-magnitude entry is positive.
    """
    if components is not None and components < 1:
        raise InputError("a whitening needs at least one component")
    n, mean, r_factor = compute_vector_stats(rows, column)
    if not r_factor.any():
        return WhiteningModel(
            n, mean, np.zeros((len(mean), 0)), np.zeros(0), np.zeros(0)
        )
    diagonal, superdiagonal, basis = bidiagonal.bidiagonalise(r_factor)
    singular_values = bidiagonal.singular_values(diagonal, superdiagonal)
    top_values = singular_values[
        singular_values > _rounding_tolerance(n, len(mean)) * singular_values[0]
    ][:components]
    directions = basis @ bidiagonal.right_singular_vectors(
        diagonal, superdiagonal, top_values
    )
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(top_values))]
    )
    relative_var = (singular_values / singular_values[0]) ** 2
    return WhiteningModel(
        n,
        mean,
        directions,
        top_values / n**0.5,
        relative_var[: len(top_values)] / relative_var.sum(),
    )


def identity_error(rows: DataFrame, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the valid vectors' covariance and the identity, or 0 if empty."""
    n, mean, r_factor = compute_vector_stats(rows, column)
    return (
        float(np.abs(r_factor.T @ r_factor / n - np.eye(len(mean))).max()) if n else 0.0
    )


def compute_vector_stats(rows: DataFrame, column: str) -> VectorStats:
    """Compute statistics of the valid vectors (see ``fit_whitening``): one pass for the mean, one for the R factor."""
    vectors = rows.select(col(column).alias("vector"))
    exploded = vectors.filter(is_finite("vector")).select(
        size("vector").alias("length"), posexplode("vector")
    )
    dim_stats = staged(
        exploded.groupBy("length", "pos").agg(
            count("*").alias("n"), avg("col").alias("mean")
        )
    )
    n, length = dim_stats.agg(F.max(struct("n", "length"))).first()[0] or (0, 0)
    if not n:
        return VectorStats(0, np.zeros(0), np.zeros((0, 0)))
    if length > MAX_DIMENSIONS:
        raise InputError(
            f"vectors of {length} dimensions are too long to whiten; the limit is {MAX_DIMENSIONS}"
        )
    mean = (
        dim_stats.filter(col("length") == length)
        .toArrow()
        .sort_by("pos")["mean"]
        .to_numpy()
    )
    # The leading column of ones absorbs the residual offset left in the centred rows by rounding error in the mean.
    augmented_r = _compute_r_factor(
        _filter_valid_vectors(vectors, "vector", length), mean
    )
    offsets = augmented_r[0, 1:]
    r_factor = augmented_r[1:, 1:]
    has_variance = np.abs(r_factor).max(axis=0) > _rounding_tolerance(
        n, length
    ) * np.abs(offsets)
    return VectorStats(n, mean + offsets / augmented_r[0, 0], r_factor * has_variance)


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and contains only finite values."""
    return forall(
        vector, lambda x: (F.abs(x.cast("double")) < float("inf")).eqNullSafe(True)
    )


def _rounding_tolerance(n: int, length: int) -> float:
    """Return the relative tolerance below which a QR result is treated as rounding error."""
    return 8 * bidiagonal.EPSILON * (length + n**0.5)


def _filter_valid_vectors(rows: DataFrame, column: str, length: int) -> DataFrame:
    return rows.filter(
        (size(column) == length) & (size(column) > 0) & is_finite(column)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _compute_r_factor(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Compute R in the QR decomposition of the centred vectors, augmented with a leading column of ones."""
    n_cols = len(mean) + 1
    block_rows = max(BLOCK_NUMBERS // n_cols, n_cols)
    fan_in = max(BLOCK_NUMBERS // n_cols**2, 2)

    def to_row(node: int, r_factor: np.ndarray) -> dict:
        return {"node": [node], "triangle": [r_factor.astype(_PACKED).tobytes()]}

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((n_cols, n_cols))
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                centred = _to_matrix(batch["vector"][start : start + block_rows]) - mean
                r_factor = np.linalg.qr(
                    np.vstack([r_factor, np.insert(centred, 0, 1, axis=1)]), mode="r"
                )
        yield pa.record_batch(to_row(TaskContext.get().partitionId(), r_factor))

    def merge_r_factors(children: pa.Table) -> pa.Table:
        _, stacked = unpack_binary(children.sort_by("node")["triangle"], _PACKED)
        return pa.table(
            to_row(
                children["parent"][0].as_py(),
                np.linalg.qr(stacked.reshape(-1, n_cols), mode="r"),
            )
        )

    r_factors = staged(
        vectors.mapInArrow(factorise_partition, "node long, triangle binary"),
        **LARGE_ROWS,
    )
    max_node = r_factors.agg(F.max("node")).first()[0]
    while max_node:
        siblings = r_factors.withColumn("parent", floor(col("node") / fan_in)).groupBy(
            "parent"
        )
        r_factors = siblings.applyInArrow(merge_r_factors, r_factors.schema)
        max_node = max_node // fan_in
    return np.frombuffer(r_factors.first().triangle, _PACKED).reshape(n_cols, n_cols)
