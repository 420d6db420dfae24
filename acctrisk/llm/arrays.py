"""Helpers for running NumPy code over a DataFrame in bounded-size chunks, plus shared array utilities."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acctrisk.llm.workers import map_partitions

# The increment of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 1 << 9


def map_arrow_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must yield each output batch as a list of columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return map_partitions(df, process_partition, schema)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Map each chunk of about 1 MB of ``text_col`` to output columns with ``func``. Rows are never split."""
    return map_arrow_batches(
        df, lambda batch: map(func, split_batch(batch, text_col)), schema
    )


def split_batch(
    batch: pa.RecordBatch, text_col: str, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into consecutive chunks with about ``chunk_bytes`` bytes of ``text_col`` each."""
    lengths = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
    return (
        batch[row_slice]
        for row_slice in slice_by_weight(lengths + _ROW_BYTES, chunk_bytes)
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding each slice's last element, is below ``limit``."""
    offsets = counts_to_offsets(weights)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(offsets // limit).tolist(), len(weights)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group id and its index within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)


def run_ends(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the exclusive end index of each run, given the run ``starts`` and the ``total`` element count."""
    return np.append(starts, total)[1:]


def to_list_array(counts: np.ndarray, values) -> pa.ListArray:
    """Group ``values`` into consecutive lists whose lengths are given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return each element's row index and the flattened elements. Null lists are treated as empty."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def pack_binary(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack ``values`` into byte strings of ``counts`` numbers each. Spark copies these in bulk, unlike lists."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into per-row counts and flat values. Inverse of ``pack_binary``."""
    values = np.frombuffer(b"".join(packed.to_pylist()), dtype)
    return pc.binary_length(packed).to_numpy() // values.itemsize, values


def to_string_array(encoded: Iterable[bytes | None]) -> pa.StringArray:
    """Build a string array from UTF-8 bytes. Like Spark, this does not validate the encoding."""
    return pa.array(encoded, pa.binary()).view(pa.string())


def decode_strings(texts: pa.Array) -> Iterator[str]:
    """Decode a string column, mapping nulls to empty strings and invalid bytes to the replacement character."""
    return (
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
