"""Read and write token IDs as flat binary files that a trainer can memory-map.

A directory contains shards and a Parquet ``manifest`` with one row per shard. All integers are little-endian.

    NAME.tokens    concatenated token IDs of the shard's documents: uint16 if the vocabulary fits, otherwise uint32
    NAME.offsets   uint64: start offset of each document within the shard, plus the end offset of the last one
    NAME.docs      int64: each document's ``doc_id``

A shard's ``token_base`` and ``doc_base`` in the manifest are cumulative counts over all preceding shards. Each task
attempt writes to a unique file name, and only successful attempts are recorded in the manifest. A lost executor can
therefore leave orphaned files, but cannot corrupt the output.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from acctrisk.errors import InputError
from acctrisk.llm.arrays import split_batch, slice_by_weight, map_arrow_batches
from acctrisk.llm.corpus import to_arrow_uri, staged
from acctrisk.llm.tokenizing import Encoder
from acctrisk.llm.workers import Batches, map_partitions, get_worker_budget
from acctrisk.operators.ordering import with_running_totals
from acctrisk.sources import filesystem
from acctrisk.workspace import write_table

_FILE_KINDS = ("tokens", "offsets", "docs")
_SHARD_SCHEMA = "shard long, name string, token_bytes long, n_docs long, n_tokens long"
_READ_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    sort: bool = True,
    match_special_tokens: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the shards and return the manifest.

    ``output_dir`` must be a new directory on shared storage. Documents are written in ascending ``doc_id`` order.
    With ``sort=False``, the input order and partitioning are preserved and there is no shuffle. Special token strings
    are treated as plain text unless ``match_special_tokens`` is set. ``tokenizer_file`` is only read on the driver.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped. Rows with a duplicate ``doc_id`` are all
    written, ordered by a hash of their text. Other columns are ignored. Texts are never truncated, and empty input
    produces an empty manifest and no shards.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**32:
        raise InputError("end_id must be an unsigned 32-bit integer")
    if filesystem.exists(spark, f"{output_dir}/manifest"):
        raise InputError(f"{output_dir} already holds token files")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else 4
    )
    base_uri = to_arrow_uri(spark, output_dir)
    budget = get_worker_budget(spark)

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json, match_special_tokens, budget.cache)
        chunks = chain.from_iterable(
            split_batch(batch, "text", budget.chunk)
            for batch in chain([first_batch], batches)
        )
        yield pa.RecordBatch.from_pylist(
            [_write_shard(chunks, encoder, end_id, token_bytes, base_uri)]
        )

    valid_docs = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    if sort:
        valid_docs = valid_docs.orderBy("doc_id", xxhash64("text"))
    shards = staged(map_partitions(valid_docs, write_partition, _SHARD_SCHEMA))
    count_cols = {"doc_base": "n_docs", "token_base": "n_tokens"}
    totals = with_running_totals(shards, [], ["shard"], sums=count_cols)
    manifest = totals.withColumns(
        {base: col(base) - col(count) for base, count in count_cols.items()}
    )
    return write_table(manifest, f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Token IDs are packed as little-endian uint32, regardless of their width on disk.
    """
    base_uri = to_arrow_uri(spark, input_dir)
    manifest = spark.read.parquet(f"{input_dir}/manifest")

    def read_shards(shards: pa.RecordBatch) -> Iterator[tuple]:
        return chain.from_iterable(
            _read_shard(shard, base_uri) for shard in shards.to_pylist()
        )

    repartitioned = manifest.repartition(max(1, manifest.count()))
    return map_arrow_batches(
        repartitioned, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    chunks: Batches, encoder: Encoder, end_id: int, token_bytes: int, base_uri: str
) -> dict:
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    n_docs = 0
    n_tokens = 0
    fs, base_path = FileSystem.from_uri(base_uri)
    fs.create_dir(base_path)
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(fs.open_output_stream(f"{base_path}/{name}.{kind}"))
            for kind in _FILE_KINDS
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chunks:
            ids, counts = encoder.encode(chunk["text"])
            tokens_file.write(
                np.insert(ids.astype(f"<u{token_bytes}"), np.cumsum(counts), end_id)
            )
            offsets_file.write((n_tokens + np.cumsum(counts + 1)).astype("<u8"))
            docs_file.write(chunk["doc_id"].to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(chunk), n_tokens + len(ids) + len(chunk)
    return {
        "shard": shard_id,
        "name": name,
        "token_bytes": token_bytes,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _read_shard(shard: dict, base_uri: str) -> Iterator[tuple]:
    """Yield a shard's documents in batches, memory-mapping locally mounted files and using range reads otherwise."""
    fs, base_path = FileSystem.from_uri(base_uri)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    stem = f"{base_path}/{shard['name']}"
    width = shard["token_bytes"]
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(open_file(f"{stem}.{kind}")) for kind in _FILE_KINDS
        )
        offsets, doc_ids = (
            np.frombuffer(file.read_buffer(), "<i8")
            for file in (offsets_file, docs_file)
        )
        if (len(doc_ids), len(offsets) - 1, tokens_file.size()) != (
            shard["n_docs"],
        ) * 2 + (shard["n_tokens"] * width,):
            raise OSError(f"the files of {stem} do not match the manifest")
        counts = np.diff(offsets)
        for doc_slice in slice_by_weight(counts, _READ_TOKENS):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            tokens_file.seek(bounds[0] * width)
            ids = np.frombuffer(
                tokens_file.read_buffer((bounds[-1] - bounds[0]) * width), f"<u{width}"
            ).astype("<u4")
            buffers = [None, pa.py_buffer(4 * (bounds - bounds[0])), pa.py_buffer(ids)]
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(bounds) - 1, buffers
            )
            yield doc_ids[doc_slice], shard["token_base"] + bounds[:-1], counts[
                doc_slice
            ], packed_ids
