import pyarrow.parquet as pq
import pytest

from acctrisk.llm import queries, queries_sql
from tests.support import assert_matches_sql, data_dir

QUERIES_WITH_SQL = [
    (queries.document_quality, queries_sql.QUALITY_COUNTS, ["kept", "failed_rules"]),
    (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, []),
    (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS, []),
    (queries.repeated_substrings, queries_sql.REPEATED_SUBSTRINGS, []),
    (queries.repeated_passages, queries_sql.REPEATED_PASSAGE_COUNTS, ["spans", "text"]),
    (queries.page_captures, queries_sql.PAGE_RECORDS, ["url_key", "position", "visit"]),
    (queries.language_collocations, queries_sql.LANGUAGE_COLLOCATIONS, []),
    (
        queries.whitened_embeddings,
        queries_sql.EMBEDDING_DEVIATIONS,
        ["whitened", "explained", "identity_error"],
    ),
]
QUERIES_WITHOUT_SQL = [
    queries.document_languages,
    queries.page_texts,
    queries.token_index,
    queries.source_mixture,
]


@pytest.mark.parametrize(
    "query, statement, unstated",
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(spark, query, statement, unstated):
    assert_matches_sql(
        query(spark, data_dir("sf0.01")).drop(*unstated), statement, data_dir("sf0.01")
    )


@pytest.mark.parametrize(
    "query", [query for query, _, _ in QUERIES_WITH_SQL] + QUERIES_WITHOUT_SQL
)
def test_query_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, query):
    for name in (
        "documents.parquet",
        "benchmark.parquet",
        "pages.parquet",
        "embeddings.parquet",
    ):
        pq.write_table(pq.read_table(f"{sample_dir}/{name}")[:0], tmp_path / name)
    assert query(spark, str(tmp_path)).collect() == []
