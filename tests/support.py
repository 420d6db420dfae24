"""Test helpers for comparing results and building small DataFrames."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acctrisk.schema import EVENT_COLUMNS, TRANSFER_COLUMNS
from acctrisk.sources.store import TableStore

_COLUMN_DEFAULTS = {
    "flag": "FROM",
    "acct": "A",
    "from_acct_type": "01",
    "to_acct_type": "01",
    "is_self_txn": "N",
    "txn_amt": "1",
    "txn_date": "1",
    "txn_time": "10:00:00",
    "currency_type": "TWD",
    "channel_type": "03",
    "load_day": 1,
}


def data_dir(name: str) -> str:
    """Return the path of the named sample data directory."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and row tuples."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def accounts(spark: SparkSession, *account_ids: str | None) -> DataFrame:
    """Build an ordered account list, which can also be used as a roster."""
    return table(spark, "ord long, acct string", list(enumerate(account_ids, 1)))


def make_transfers_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build raw transfers, filling omitted columns with defaults."""
    schema_ddl = (
        ", ".join(f"{name} string" for name in TRANSFER_COLUMNS) + ", load_day int"
    )
    return table(
        spark,
        schema_ddl,
        [
            tuple(
                (_COLUMN_DEFAULTS | row)[name]
                for name in (*TRANSFER_COLUMNS, "load_day")
            )
            for row in rows
        ],
    )


def make_payments_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build raw transfers from tuples of payer, payee and optionally amount, transaction day and load day."""
    return make_transfers_df(
        spark,
        [
            dict(zip(("from_acct", "to_acct", "txn_amt", "txn_date", "load_day"), row))
            for row in rows
        ],
    )


def make_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build raw labelled events in file order, filling omitted columns with defaults."""
    schema_ddl = (
        ", ".join(f"{name} string" for name in EVENT_COLUMNS)
        + ", label int, line_no long"
    )
    filled_rows = [
        _COLUMN_DEFAULTS | {"label": 0, "line_no": line_no} | row
        for line_no, row in enumerate(rows, 1)
    ]
    return table(
        spark,
        schema_ddl,
        [
            tuple(row[name] for name in (*EVENT_COLUMNS, "label", "line_no"))
            for row in filled_rows
        ],
    )


@contextmanager
def stop_at_commit(when: Callable[[dict], bool]) -> Iterator[None]:
    """Simulate a job failure after tables are written but before the commit that matches ``when``."""
    original_commit = TableStore.commit

    def commit_or_fail(store: TableStore, **progress) -> None:
        if when(progress):
            raise RuntimeError("stopped on purpose")
        original_commit(store, **progress)

    with patch.object(TableStore, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def finishes_epoch(epoch: int) -> Callable[[dict], bool]:
    """Return a ``stop_at_commit`` predicate matching a commit that completes the given epoch of any model."""
    return lambda progress: epoch in map(len, progress.get("epochs", {}).values())


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Collect the block's Spark job metrics on exit: ``shuffled`` rows, ``written`` rows and their total ``bytes``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            totals.update(
                shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
            )
            totals.update(bytes=stage.shuffleWriteBytes() + stage.outputBytes())


def pairwise_auc(rows: list[tuple]) -> float | None:
    """Compute the AUC of (label, score) rows by comparing every positive-negative pair."""
    pair_scores = [
        (pos > neg) + (pos == neg) / 2
        for label_a, pos in rows
        if label_a
        for label_b, neg in rows
        if not label_b
    ]
    return sum(pair_scores) / len(pair_scores) if pair_scores else None


def read_csv_parts(output_dir: Path) -> list[bytes]:
    """Read the part files of a CSV output as bytes, sorted by file name."""
    return [part.read_bytes() for part in sorted(output_dir.glob("part-*"))]


def run_sql(query: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``input_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in result.columns)))


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``, relative or absolute."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, input_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, input_dir)
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)}, expected {_normalize_schema(expected)}"
    has_single_precision = any(
        "float" in type_name for _, type_name in _normalize_schema(actual)
    )
    assert_rows_equal(actual, expected, 1e-6 if has_single_precision else 1e-9)


def _normalize_schema(arrow_table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {format_type(data_type.value_type)}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in arrow_table.schema]


def _sort_key(row: tuple):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    is_float_comparison = isinstance(actual, float) and isinstance(
        expected, (int, float)
    )
    return is_float_comparison and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
