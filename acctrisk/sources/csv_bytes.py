"""Split raw CSV bytes into blocks of decoded text. Runs inside Spark tasks.

This is the only step that processes a whole file in one task, so it only decodes and finds record boundaries.
"""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

RECORDS_PER_BLOCK = 2000

# CSV grammar, in regex syntax valid in both Python and Spark. A field is quoted only if it starts with a quote.
QUOTED = r'"((?:[^"]++|"")*+)"'
FIELD = rf'(?:{QUOTED}|(?!"))[^,\n]*+'
RECORD = rf'(?:\r?\n)*+([^"\n]++|{FIELD}(?:,{FIELD})*+)\n'

# Multibyte UTF-8 and Big5 characters never contain a quote, comma or newline byte, so splitting can precede decoding.
_HEADER = re.compile(RECORD.encode())
_RECORDS = re.compile(f"(?:{RECORD}){{1,{RECORDS_PER_BLOCK}}}+".encode())
_CHUNK_BYTES = 1 << 20

_BLOCK = pa.schema(
    {
        "file_id": pa.int64(),
        "file_kind": pa.string(),
        "arrived": pa.bool_(),
        "encoding": pa.string(),
        "header": pa.string(),
        "records_before": pa.int64(),
        "records": pa.string(),
        "unclosed": pa.bool_(),
    }
)
BLOCK_SCHEMA = from_arrow_schema(_BLOCK)


def cut_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each file into one or more blocks of complete records, each with the file's header."""
    buffer, buffer_size = [], 0
    for batch in batches:
        for file in batch.to_pylist():
            content = file.pop("file_bytes")
            for block in _iter_blocks(content):
                buffer.append(file | block | {"arrived": content is not None})
                buffer_size += len(block["records"])
                if buffer_size >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _BLOCK)
                    buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _BLOCK)


def _can_decode(content: bytes, encoding: str) -> bool:
    chunks = (
        content[start : start + _CHUNK_BYTES]
        for start in range(0, len(content), _CHUNK_BYTES)
    )
    try:
        return all(codecs.iterdecode(chunks, encoding))
    except UnicodeDecodeError:
        return False


def _iter_blocks(content: bytes | None) -> Iterator[dict]:
    encoding = next(
        (
            name
            for name in ("utf-8", "big5")
            if content is not None and _can_decode(content, name)
        ),
        None,
    )
    if encoding is None:
        yield {"records": ""}
        return
    body = (
        content.removeprefix(codecs.BOM_UTF8) if encoding == "utf-8" else content
    ) + b"\n"
    header = _HEADER.match(body)
    file_metadata = {
        "encoding": encoding,
        "header": header and header[1].decode(encoding),
    }
    byte_offset = header.end() if header else 0
    record_offset = 0
    while block := _RECORDS.match(body, byte_offset):
        yield file_metadata | {
            "records_before": record_offset,
            "records": block[0].decode(encoding),
        }
        byte_offset = block.end()
        record_offset = record_offset + RECORDS_PER_BLOCK
    # Unmatched trailing content can only be caused by an unclosed quote.
    has_unclosed_quote = bool(body[byte_offset:].strip())
    if has_unclosed_quote or not record_offset:
        yield file_metadata | {"records": "", "unclosed": has_unclosed_quote}
