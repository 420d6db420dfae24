"""Test WARC reading, writing and indexing. All pages and URLs are synthetic; some deliberately mimic WARC syntax."""

import gzip
import hashlib
import random
import re
from base64 import b32encode
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_seconds

from acctrisk import InputError
from acctrisk.llm import capture_index, loser_tree
from acctrisk.llm.capture_index import (
    INDEX_ORDER,
    get_capture_history,
    index_archives,
    url_key,
)
from acctrisk.llm.warc import fetch_records, read_archives, write_archives
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table

FORGED_WARC_RECORD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def make_pages_df(spark, rows):
    pages = table(spark, "page_id long, url string, html string, second long", rows)
    return with_conflicting_columns(pages.repartition(3))


def digest(html: str) -> str:
    return b32encode(hashlib.sha1(html.encode()).digest()).decode()


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree.merge(runs)) == sorted(item for run in runs for item in run)


def test_loser_tree_merge_is_stable():
    assert [type(item) for item in loser_tree.merge([[1.0], [], [True], [1]])] == [
        float,
        bool,
        int,
    ]


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.com:443/a/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://me@blog.example.com:8080", "com,example,blog:8080)/"),
        ("http://192.0.2.1/?", "192.0.2.1)/"),
        ("http://[2001:db8::1]:80/x", "[2001:db8::1])/x"),
        ("About:Blank", "about:blank"),
        ("http://[", "[)/"),
    ],
)
def test_url_key_canonicalises_urls(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(either, tmp_path):
    long_html = "é😀<p>" * 1_000_000
    rows = [
        (1, "http://a.test/é x\r\nWARC-Type: no", FORGED_WARC_RECORD),
        (2, None, None),
        (0, "", ""),
        (4, "u", long_html),
    ]
    rows += [
        (5, "u", "twice"),
        (5, "u", "twice"),
        (None, "u", "twice"),
        (None, "v", "no id"),
        (-7, "w", long_html),
    ]
    write_archives(make_pages_df(either, rows), str(tmp_path))
    expected_pages = [
        (1, "http://a.test/%C3%A9%20x%0D%0AWARC-Type:%20no", FORGED_WARC_RECORD, None),
        (2, "about:blank", "", None),
        (0, "about:blank", "", 2),
        (4, "u", long_html, None),
        *[(5, "u", "twice", None)] * 2,
        (None, "u", "twice", 5),
        (None, "v", "no id", None),
        (-7, "w", long_html, 4),
    ]
    expected_records = []
    for page_id, url, html, refers_to in expected_pages:
        record_type, payload = (
            ("revisit", None) if refers_to else ("response", html.encode())
        )
        expected_records.append(
            (
                page_id,
                url,
                record_type,
                len(html.encode()),
                digest(html),
                refers_to,
                payload,
            )
        )
    assert_rows_equal(
        read_archives(either, str(tmp_path)).drop(
            "archive", "offset", "length", "date"
        ),
        expected_records,
    )


def test_archives_are_valid_gzip_and_revisits_reference_responses(spark, tmp_path):
    rows = [
        (1, "a", "long enough", 0),
        (2, "b", "long enough", 86_400),
        (3, "c", "short", 0),
        (4, "d", "short", 0),
    ]
    write_archives(
        make_pages_df(spark, rows),
        str(tmp_path),
        timestamp_seconds("second"),
        min_revisit_bytes=6,
    )
    text = "".join(
        gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.glob("*.warc.gz")
    )
    records = [
        dict(re.findall(r"(WARC-[\w-]+): (.*)\r", record))
        for record in text.split("WARC/1.1\r\n")[1:]
    ]
    pages = {
        int(record["WARC-Page-ID"]): record
        for record in records
        if record["WARC-Type"] != "warcinfo"
    }
    assert [pages[page_id]["WARC-Type"] for page_id in (1, 2, 3, 4)] == ["revisit"] + [
        "response"
    ] * 3
    assert pages[1]["WARC-Refers-To"] == pages[2]["WARC-Record-ID"]
    assert (
        pages[1]["WARC-Refers-To-Date"]
        == pages[2]["WARC-Date"]
        == "1970-01-02T00:00:00Z"
    )
    assert text.count("long enough") == 1 and len(
        {record["WARC-Record-ID"] for record in records}
    ) == len(records)


def test_index_is_sorted_when_hot_url_spans_multiple_ranges(
    either, tmp_path, monkeypatch
):
    monkeypatch.setattr(capture_index, "RANGE_CAPTURES", 60)
    rng, archive_dir = random.Random(0), str(tmp_path)
    urls = [
        "http://hot.test/",
        "https://www.HOT.test#a",
        *(f"http://site{n % 7}.test/{n}" for n in range(40)),
    ]
    sampled_urls = rng.choices(urls, [20, 20] + [1] * 40, k=600)
    rows = [
        (i, url, f"version {rng.choice([0, 0, i])}", rng.randrange(100))
        for i, url in enumerate(sampled_urls)
    ]
    manifest = write_archives(
        make_pages_df(either, rows),
        archive_dir,
        timestamp_seconds("second"),
        archive_bytes=20_000,
    )
    index = index_archives(either, archive_dir)
    assert manifest.count() > 9

    part_files = sorted((tmp_path / "index" / "captures").glob("*.parquet"))
    stored_rows = [
        row for path in part_files for row in pq.read_table(path).to_pylist()
    ]
    assert stored_rows == sorted(
        stored_rows, key=lambda row: [row[name] for name in INDEX_ORDER]
    )
    assert sorted((row["page_id"], row["url_key"]) for row in stored_rows) == list(
        enumerate(map(url_key, sampled_urls))
    )
    visit_counts, expected = Counter(), []
    for position, row in enumerate(stored_rows, 1):
        visit_counts[row["url_key"]] += 1
        expected.append((row["page_id"], position, visit_counts[row["url_key"]]))
    assert_rows_equal(index.select("page_id", "position", "visit"), expected)

    history = collect_rows(
        get_capture_history(either, archive_dir, "http://hot.test:80").select("page_id")
    )
    assert [rows[page_id][3] for (page_id,) in history] == sorted(
        row[3] for row in rows if row[1] in urls[:2]
    )
    fetched = fetch_records(index.filter("record_type = 'response'"), archive_dir)
    assert_rows_equal(
        fetched.select("payload", "page_id"),
        list({html.encode(): i for i, _, html, _ in rows}.items()),
    )


@pytest.mark.parametrize("damage", ["cut short", "last record gone", "payload changed"])
def test_read_fails_on_corrupt_archive(spark, tmp_path, damage):
    write_archives(make_pages_df(spark, [(1, "a", "payload")]), str(tmp_path))
    offset, [path] = read_archives(spark, str(tmp_path)).first().offset, tmp_path.glob(
        "*.warc.gz"
    )
    warcinfo = path.read_bytes()[:offset]
    record = path.read_bytes()[offset:]
    altered = gzip.compress(gzip.decompress(record).replace(b"payload", b"PAYLOAD"))
    path.write_bytes(
        warcinfo
        + {
            "cut short": record[:-5],
            "last record gone": b"",
            "payload changed": altered,
        }[damage]
    )
    with pytest.raises(Exception, match="ends within the record|does not match"):
        read_archives(spark, str(tmp_path), payloads=False).collect()


def test_ignores_orphan_archive_and_rejects_overwrite(spark, tmp_path):
    pages = make_pages_df(spark, [(1, "a", "payload")])
    archive_name = write_archives(pages, str(tmp_path)).first().archive
    (tmp_path / "of-a-lost-executor.warc.gz").write_bytes(
        (tmp_path / archive_name).read_bytes()
    )
    assert index_archives(spark, str(tmp_path)).count() == 1
    with pytest.raises(InputError, match="already holds"):
        write_archives(pages, str(tmp_path))
