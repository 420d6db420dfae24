"""Read job inputs from Parquet or CSV with headers. Missing inputs and columns raise ``InputError``."""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from acctrisk.errors import InputError
from acctrisk.schema import CATEGORY_COLUMNS, EVENT_COLUMNS, FEATURE_GROUPS
from acctrisk.sources import filesystem, layouts
from acctrisk.sources.csv_files import every_column, read_csv
from acctrisk.sources.inbox import INBOX_COLUMNS, LINEAGE_COLUMNS
from acctrisk.sources.layouts import Layout


def read_parquet(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet file or directory and check that it contains ``required_columns``."""
    _require_path(spark, path)
    df = spark.read.parquet(path)
    _raise_on_missing_columns(
        [name for name in required_columns if name not in df.columns], path
    )
    return df


def read_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Read raw transfers. Extra columns are kept as ``extra_<name>`` because they help distinguish transfers."""
    transfers = _read(spark, path, layouts.TRANSFERS, keep_extras=True)
    if "load_day" in transfers.columns:
        return transfers.withColumn("load_day", col("load_day").try_cast("int"))
    return transfers


def read_events(
    spark: SparkSession, path: str, groups: Sequence[str] = FEATURE_GROUPS
) -> DataFrame:
    """Read a neighbourhood export with lowercase column names and its row order as ``line_no``.

    Categorical columns outside the feature ``groups`` are not read and may be absent.
    """
    required_columns = [
        name for name in EVENT_COLUMNS if name in groups or name not in CATEGORY_COLUMNS
    ]
    return _read(
        spark,
        path,
        replace(
            layouts.EVENTS,
            spellings={name: (name.upper(), name) for name in required_columns},
        ),
    )


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read an account list as a single ``acct`` column."""
    return _read(spark, path, layouts.ACCOUNT_LIST)


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read the candidate list with its row order as ``ord``. Falls back to the first column if ``acct`` is missing."""
    return _read(spark, path, layouts.ROSTER)


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of raw CSV files."""
    return read_parquet(spark, path, INBOX_COLUMNS)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of account reviews."""
    return read_parquet(spark, path, ("review_id", "acct", "review_day", "outcome"))


def file_fingerprint(spark: SparkSession, path: str) -> list:
    """Return an input's file count and a checksum of paths, sizes and modification times. No content is read."""
    _require_path(spark, path)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return list(
        files.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def _require_path(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise InputError(f"input not found: {path}")


def _raise_on_missing_columns(missing_columns: list[str], source: str) -> None:
    if missing_columns:
        raise InputError(f"{source}: missing column(s) {', '.join(missing_columns)}")


def _read(
    spark: SparkSession, path: str, layout: Layout, keep_extras: bool = False
) -> DataFrame:
    def pick_columns(header: Sequence[str], source: str) -> dict[str, int]:
        positions = {name: layout.position(name, header) for name in layout.spellings}
        _raise_on_missing_columns(
            [name for name, position in positions.items() if position is None], source
        )
        for name, position in every_column(header, source).items():
            if name == layout.order_column or (keep_extras and name == "load_day"):
                positions[name] = position
            elif keep_extras and name not in (
                *layout.spellings,
                *LINEAGE_COLUMNS.values(),
            ):
                positions["extra_" + re.sub(r"\W", "_", name)] = position
        return positions

    _require_path(spark, path)
    if not _is_parquet(spark, path):
        return read_csv(spark, path, pick_columns, layout.order_column)
    order_columns = [layout.order_column] if layout.order_column else []
    df = read_parquet(spark, path, order_columns)
    positions = pick_columns(df.columns, path)
    return df.select(
        *order_columns,
        *(
            df[index].alias(name)
            for name, index in positions.items()
            if name not in order_columns
        ),
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(
        name.endswith(".parquet")
        for name in spark.read.format("binaryFile").load(path).inputFiles()
    )
