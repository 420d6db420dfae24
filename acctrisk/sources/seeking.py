"""Point lookups on Parquet files sorted by the lookup key, using predicate pushdown.

Parquet stores min/max statistics for every page. With small pages, a filter on specific keys reads about
one page per key and column, regardless of table size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, isnull, lit

# Reading any page of a column loads its entire dictionary, so keep dictionaries small.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 200,
    "parquet.dictionary.page.size": 4096,
}

# Above this many keys, the filter costs more to compile than it saves.
MAX_PUSHDOWN_KEYS = 1000
# Spark pushes a longer IN list down to Parquet as a single range, which skips no pages within its bounds.
_MAX_IN_LIST_SIZE = 10


def build_key_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate matching the ``column`` values in ``keys_df``. Matches all rows if there are too many keys."""
    # Check the approximate count first to avoid shuffling a key set that is far over the limit.
    if keys_df.agg(approx_count_distinct(column)).first()[0] > 2 * MAX_PUSHDOWN_KEYS:
        return lit(True)
    keys = [
        key for (key,) in keys_df.select(column).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    # Keys that are not valid UTF-8 do not round-trip through the driver.
    if len(keys) > MAX_PUSHDOWN_KEYS or any(
        "\N{REPLACEMENT CHARACTER}" in str(key) for key in keys
    ):
        return lit(True)
    predicate = _build_binary_search_predicate(
        col(column), sorted(key for key in keys if key is not None)
    )
    return predicate | isnull(column) if None in keys else predicate


def _build_binary_search_predicate(value: Column, keys: list) -> Column:
    """Build a binary search over sorted keys from comparisons that can be pushed down to Parquet."""
    if len(keys) <= _MAX_IN_LIST_SIZE:
        return value.isin(keys)
    lower = keys[: len(keys) // 2]
    upper = keys[len(keys) // 2 :]
    return ((value < upper[0]) & _build_binary_search_predicate(value, lower)) | (
        (value >= upper[0]) & _build_binary_search_predicate(value, upper)
    )
