import os
import zlib
from contextlib import suppress
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from acctrisk import InputError
from acctrisk.llm.arrays import map_text_chunks
from acctrisk.llm.queries import default_tokenizer, read_table, token_index
from acctrisk.llm.token_files import read_token_files, write_token_files
from acctrisk.llm.tokenizing import Encoder
from tests.llm.support import documents, generate_text
from tests.support import assert_rows_equal, data_dir, collect_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "a",
    "the",
    "'s",
    "'",
]
TEXT_FRAGMENTS += ["7", ".", ",", ")", "é", "я", "字", "😀", "<|endoftext|>", "<"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=4,
)

load = cache(Tokenizer.from_file)


def compute_expected_token_ids(
    texts, tokenizer_path=None, match_special_tokens=False
) -> list[list[int]]:
    tokenizer = load(tokenizer_path or default_tokenizer())
    tokenizer.encode_special_tokens = not match_special_tokens
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def read_token_ids(spark, token_dir) -> list[tuple]:
    rows = read_token_files(spark, str(token_dir)).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize(
    "name, match",
    [("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def test_word_cache_does_not_change_token_ids(name, match):
    tokenizer_path = Path(default_tokenizer()).with_stem(name)
    encoder = Encoder(tokenizer_path.read_text(), match, memory_bytes=5000)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = compute_expected_token_ids(texts, str(tokenizer_path), match)
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_reference()


def test_invalid_bytes_encode_as_replacement_characters():
    # Synthetic bytes that are deliberately invalid UTF-8.
    raw = b"one \xff two \xf0\x9f\x98 three \xe5"
    ids, _ = Encoder(Path(default_tokenizer()).read_text(), False, 0).encode(
        pa.array([raw])
    )
    assert [ids.tolist()] == compute_expected_token_ids([raw.decode(errors="replace")])


@pytest.mark.skipif(
    not Path("/proc/self/status").exists(), reason="needs the proc file system"
)
def test_workers_release_memory_after_encoding(spark, tmp_path):
    def get_worker_rss_mb() -> dict[str, int]:
        rss_by_pid = {}
        for status_path in Path("/proc").glob("[0-9]*/status"):
            with suppress(OSError):
                fields = dict(
                    line.split(":", 1) for line in status_path.read_text().splitlines()
                )
                if int(fields["PPid"]) == daemon_pid:
                    rss_by_pid[status_path.parent.name] = (
                        int(fields.get("RssAnon", "0").split()[0]) >> 10
                    )
        return rss_by_pid

    docs = read_table(spark, data_dir("sf0.1"), "documents").repartition(4)
    daemon_pid = max(
        map_text_chunks(docs, lambda _: [[os.getppid()]], "pid long").collect()
    ).pid
    rss_before = get_worker_rss_mb()
    write_token_files(docs, str(tmp_path), default_tokenizer(), 2, sort=False)
    rss_growth = [
        rss - rss_before[pid]
        for pid, rss in get_worker_rss_mb().items()
        if pid in rss_before
    ]
    assert max(rss_growth) < 40


def test_token_index_matches_reference_on_sample_documents(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            collect_rows(
                read_table(spark, sample_dir, "documents").select("doc_id", "text")
            )
        )
    )
    encoded = [np.array([*ids, 2], "<u4") for ids in compute_expected_token_ids(texts)]
    starts = [0, *accumulate(map(len, encoded))]
    assert_rows_equal(
        token_index(spark, sample_dir),
        list(zip(doc_ids, starts, map(len, encoded), map(zlib.crc32, encoded))),
    )


def test_token_index_matches_special_tokens_in_text(spark, tmp_path):
    text = "before<|endoftext|>after"
    documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    [matched_ids], [literal_ids] = compute_expected_token_ids(
        [text], match_special_tokens=True
    ), compute_expected_token_ids([text])
    assert len(matched_ids) < len(literal_ids)
    ids = np.array([*matched_ids, 2], "<u4")
    assert_rows_equal(
        token_index(spark, str(tmp_path)), [(0, 0, len(ids), zlib.crc32(ids))]
    )


@pytest.mark.parametrize("end_id, dtype", [(2, "<u2"), (70_000, "<u4")])
def test_shards_are_memory_mappable_and_contiguous(spark, tmp_path, end_id, dtype):
    session = spark.newSession()
    output_dir = tmp_path / "with space é"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (-3, None),
        (-2, ""),
        (-1, generate_text(1, 100_000)),
        *((i, generate_text(i, i)) for i in range(40)),
        (39, generate_text(39, 39)),
    ]
    docs = documents(session, [*rows, (None, "no id")])
    shards = (
        write_token_files(docs, str(output_dir), default_tokenizer(), end_id)
        .orderBy("shard")
        .collect()
    )
    expected = [
        (doc_id, [*ids, end_id])
        for (doc_id, _), ids in zip(
            rows, compute_expected_token_ids(text for _, text in rows)
        )
    ]

    mapped_docs = []
    for shard in shards:
        tokens, offsets, doc_ids = (
            np.memmap(output_dir / f"{shard.name}.{extension}", file_dtype, "r")
            for extension, file_dtype in (
                ("tokens", dtype),
                ("offsets", "<u8"),
                ("docs", "<i8"),
            )
        )
        assert (shard.doc_base, shard.token_base) == (
            len(mapped_docs),
            sum(len(ids) for _, ids in mapped_docs),
        )
        mapped_docs += [
            (doc_id, tokens[start:end].tolist())
            for doc_id, start, end in zip(doc_ids, offsets, offsets[1:])
        ]
    # Simulate an orphan file left by a task attempt on a lost executor.
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"\1\2\3")
    assert len(shards) > 1 and mapped_docs == expected == read_token_ids(
        spark, output_dir
    )


def test_unsorted_output_preserves_order_and_is_never_overwritten(spark, tmp_path):
    docs = documents(spark, [(5, "a"), (1, "b"), (5, "a")], partitions=1)
    (shard,) = write_token_files(
        docs, str(tmp_path), default_tokenizer(), 2, sort=False
    ).collect()
    assert [doc_id for doc_id, _ in read_token_ids(spark, tmp_path)] == [5, 1, 5]
    with pytest.raises(InputError, match="already holds"):
        write_token_files(docs, str(tmp_path), default_tokenizer(), 2)
    (tmp_path / f"{shard.name}.tokens").write_bytes(b"")
    with pytest.raises(Exception, match="do not match the manifest"):
        read_token_ids(spark, tmp_path)


def test_trailing_whitespace_is_encoded_separately_from_next_text():
    texts = ["", "\n\n", "a", "b\n\n", "", "c"]
    ids, counts = Encoder(
        Path(default_tokenizer()).read_text(), True, memory_bytes=5000
    ).encode(pa.array(texts))
    expected = compute_expected_token_ids(texts, str(default_tokenizer()), True)
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
