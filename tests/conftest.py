from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from acctrisk.session import MIN_TASK_ROWS_KEY, SESSION_OPTIONS
from tests import awkward
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=SESSION_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Return a session that forces large-scale code paths on small tables: no broadcast joins, and hot keys are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_TASK_ROWS_KEY, "10")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def either(request) -> SparkSession:
    """Parametrize a test over the ``spark`` and ``at_scale`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a directory of synthetic tables with nulls, ties, duplicates and hot keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(awkward_dir, tmp_path_factory) -> str:
    """Create a directory with a saved model and empty input tables."""
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table if path.name.startswith("saved_") else table[:0],
            output_dir / path.name,
        )
    return str(output_dir)
