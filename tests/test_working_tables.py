"""Test which intermediate tables the jobs materialize."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from acctrisk import workspace
from acctrisk.operators import features
from acctrisk.operators.features import FeatureState
from acctrisk.operators.lists import (
    counterparties,
    union_list_entries,
    listed_transfers,
)
from acctrisk.operators.neighbourhood import build_neighbourhoods
from acctrisk.queries.tables import Tables
from tests.support import accounts, make_payments_df


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every intermediate table written during the test."""
    tables, original_write = [], workspace.write_table

    def write_table_spy(*args, **kwargs):
        tables.append(original_write(*args, **kwargs))
        return tables[-1]

    monkeypatch.setattr(workspace, "write_table", write_table_spy)
    return tables


@pytest.mark.parametrize(
    "job",
    [
        lambda *inputs: build_neighbourhoods(*inputs, ["FROM"]),
        listed_transfers,
        counterparties,
    ],
)
def test_unrelated_transfers_are_not_materialized_with_broadcast_disabled(
    at_scale, written, job: Callable
):
    unrelated = [("stranger", f"shop{i}") for i in range(200)]
    transfers = make_payments_df(
        at_scale, ("A", "X"), ("Y", "B"), ("A", "B"), *unrelated
    )
    assert job(
        transfers, union_list_entries(accounts(at_scale, "A"), accounts(at_scale, "B"))
    ).collect()
    assert written and not any(
        "stranger" in row for table in written for row in table.collect()
    )


def test_encoding_with_large_vocabulary_does_not_materialize_events(
    spark, awkward_dir, written, monkeypatch
):
    monkeypatch.setattr(features, "INLINE_FEATURES", 3)
    assert (
        FeatureState.load(spark, awkward_dir)
        .encode(Tables(spark, awkward_dir).events)
        .collect()
    )
    assert not any("acct" in table.columns for table in written)
