"""Tests for the intermediate files passed between jobs."""

from itertools import groupby

import pytest
from acctrisk.plans.datasets import events_to_sequences, transfers_to_sequences
from acctrisk.queries import neighbourhoods
from acctrisk.queries.tables_sql import FILLED_CATEGORIES_SQL, HOP_CTES, SECONDS
from acctrisk.schema import FLAGS, LIST_NAMES, MISSING_TOKENS
from acctrisk.sources.inputs import read_events
from tests.support import read_csv_parts, collect_rows, run_sql


def read_exported_lines(output_dir) -> list[list[bytes]]:
    parts_per_list = (
        read_csv_parts(output_dir / f"{name}_events") for name in LIST_NAMES
    )
    return [
        [line for part in parts for line in part.splitlines()[1:]]
        for parts in parts_per_list
    ]


def test_exported_histories_are_sorted_by_time_then_content(spark, awkward_dir):
    query = f"""
    WITH {HOP_CTES} SELECT list_name, acct, txn_day, {SECONDS}, coalesce(txn_amt, 0), {FILLED_CATEGORIES_SQL}
    FROM hops WHERE moment IS NOT NULL AND acct NOT IN {MISSING_TOKENS}"""
    events = sorted(
        collect_rows(run_sql(query, awkward_dir)),
        key=lambda row: (row[:4], FLAGS.index(row[-2]), row),
    )
    histories = groupby(events, lambda row: row[:2])
    expected = [
        (*key, pos, *row[2:])
        for key, history in histories
        for pos, row in enumerate(history, 1)
    ]
    result_df = neighbourhoods.ordered_export_handover(spark, awkward_dir)
    assert (
        collect_rows(result_df.orderBy("list_name", "line_no").drop("line_no"))
        == expected
    )
