"""Check that each query with a reference SQL statement returns exactly the same result as that statement.

The sample and empty datasets use a regular session. The edge-case ("awkward") dataset exercises the large-table code paths.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from acctrisk.queries.catalogue import QUERIES
from tests.support import assert_matches_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, at_scale, sample_dir, awkward_dir, empty_dir):
    """Submit the selected comparisons up front to run concurrently, since small jobs mostly wait for the scheduler."""
    datasets = {
        "sample": (spark, sample_dir),
        "awkward": (at_scale, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name: str, data: str) -> None:
        session, input_dir = datasets[data]
        assert_matches_sql(
            QUERIES[name](session, input_dir), SQL_STATEMENTS[name], input_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_sql(comparisons, name, data):
    comparisons[name, data].result()
