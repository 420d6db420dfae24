from itertools import count
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from acctrisk import workspace
from acctrisk.errors import InputError
from acctrisk.operators.lists import union_list_entries
from acctrisk.operators.neighbourhood import build_neighbourhoods
from acctrisk.plans.latest_scores import merge_runs
from acctrisk.queries.rankings_sql import UPSERT_LATEST_SCORES
from acctrisk.queries.tables import Tables
from acctrisk.sources import store as store_module
from acctrisk.sources.seeking import MAX_PUSHDOWN_KEYS
from acctrisk.sources.store import TableStore
from tests.support import accounts, assert_matches_sql, assert_rows_equal, table


def list_files(folder):
    return sorted(Path(folder).rglob("*"))


def get_input_folders(df):
    """Return the sorted names of the folders that ``df`` reads. Each starts with its ten-digit commit number."""
    return sorted({Path(file).parent.name for file in df.inputFiles()})


def test_only_committed_writes_are_visible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("numbers", spark.range(2))
    store.commit(step=1)
    store.replace("numbers", spark.range(5))
    store.append("more", spark.range(5))
    reopened = TableStore(spark, str(tmp_path))
    assert (
        reopened.progress,
        reopened.read("numbers").count(),
        "more" in reopened,
    ) == ({"step": 1}, 2, False)


def test_upserts_match_null_keys_and_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AT", 3)
    expected = {}
    for value, keys in enumerate([["a", None], [None, "b"], ["b"], ["c", "b"], [None]]):
        store = TableStore(spark, str(tmp_path))
        store.upsert(
            "values",
            table(spark, "key string, value int", [(key, value) for key in keys]),
            ["key"],
        )
        store.commit()
        expected |= dict.fromkeys(keys, value)
        assert_rows_equal(store.read("values"), list(expected.items()))
    first_write, compacted_upserts, last_upsert = get_input_folders(
        store.read("values")
    )
    assert [name[9] for name in (first_write, compacted_upserts, last_upsert)] == [
        "1",
        "4",
        "5",
    ]


def test_appends_are_compacted_without_rewriting_older_folders(
    spark, at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACT_AT", 3)
    store = TableStore(at_scale, str(tmp_path), {"numbers": "id"})
    for i in range(7):
        store.append("numbers", spark.range(i, i + 1))
        store.commit()
    assert [name[9] for name in get_input_folders(store.read("numbers"))] == [
        "3",
        "6",
        "7",
    ]
    assert_rows_equal(store.read("numbers"), spark.range(7))
    assert_rows_equal(store.read("numbers", near=spark.range(4, 5)), [(4,)])
    assert store.read("numbers", near=spark.range(0)).isEmpty()


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        file = Path(
            workspace.materialize(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists() and unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(cluster_session, "table")


def test_read_pushes_down_keys_or_falls_back_to_full_scan(at_scale, tmp_path):
    names = at_scale.range(5000).select("id", F.hex(xxhash64("id")).alias("name"))
    # Add a synthetic key that is deliberately invalid UTF-8.
    names = names.union(at_scale.sql("SELECT -1, CAST(X'FF' AS STRING)"))
    store = TableStore(at_scale, str(tmp_path), {"names": "name"})
    store.append("names", names)
    store.commit()
    keys_at_limit = names.filter(col("id").between(1, MAX_PUSHDOWN_KEYS))
    assert_rows_equal(store.read("names", near=keys_at_limit), keys_at_limit)
    for fallback_filter in (f"id BETWEEN 0 AND {MAX_PUSHDOWN_KEYS}", "id = -1"):
        assert store.read("names", near=names.filter(fallback_filter)).count() == 5001


def test_merge_runs_is_order_independent(spark, awkward_dir, tmp_path):
    scores = Tables(spark, awkward_dir).run_scores
    for run_id in (4, 3, 4):
        merge_runs(scores.filter(col("run_id") == run_id), str(tmp_path))
    assert_matches_sql(
        merge_runs(scores, str(tmp_path)), UPSERT_LATEST_SCORES, awkward_dir
    )
