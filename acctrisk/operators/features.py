"""Encode events as feature vectors: a standardized amount followed by one-hot encoded categories."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
)

from acctrisk.errors import InputError
from acctrisk.functions.columns import to_column, json_literal
from acctrisk.operators.joins import lookup
from acctrisk.operators.ordering import with_row_numbers
from acctrisk.schema import AMOUNT_GROUP, CATEGORY_COLUMNS, FEATURE_GROUPS
from acctrisk.sources.inputs import read_parquet
from acctrisk.workspace import materialize, write_table

STATE_COLUMNS = (
    "feature_index",
    "source_column",
    "category",
    "amount_mean",
    "amount_std",
)
_FILE = "saved_features.parquet"

# Maximum number of features to inline as literals in the query plan. Larger vocabularies are joined as a table.
INLINE_FEATURES = 512


class FeatureState:
    """A fitted scaler and vocabulary. ``table`` has one row per index of the feature vector."""

    def __init__(self, table: DataFrame):
        self.table = table.select(*STATE_COLUMNS)

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        groups: Sequence[str] = FEATURE_GROUPS,
        copies: str | None = None,
    ) -> "FeatureState":
        """Fit the selected feature groups on cleaned events. ``copies`` names a column of frequency weights.

        Uses the population standard deviation, or 1 if all amounts are equal. Categories are sorted by code point.
        Columns of unselected groups are not required.
        """
        mean, stddev = _amount_stats(events, copies)
        scaler = events.filter(lit(AMOUNT_GROUP in groups)).groupBy(
            lit(AMOUNT_GROUP).alias("source_column")
        )
        features = scaler.agg(mean.alias("amount_mean"), stddev.alias("amount_std"))
        features = features.withColumn("category", lit(None).cast("string"))
        if columns := [name for name in CATEGORY_COLUMNS if name in groups]:
            vocabulary = events.unpivot(
                [], columns, "source_column", "category"
            ).distinct()
            features = features.unionByName(vocabulary, allowMissingColumns=True)
        group_order = array_position(lit(list(FEATURE_GROUPS)), col("source_column"))
        return cls._numbered(materialize(features), [group_order, "category"])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureState":
        """Load the state saved in ``folder``."""
        return cls(read_parquet(spark, f"{folder}/{_FILE}", STATE_COLUMNS))

    def save(self, folder: str, replace: bool = False) -> None:
        """Write the state as a Parquet table in ``folder``."""
        write_table(self.table, f"{folder}/{_FILE}", replace)

    def only(self, groups: Sequence[str]) -> "FeatureState":
        """Return a reindexed state containing only the given feature groups."""
        return self._numbered(
            self.table.filter(col("source_column").isin(*groups)), ["feature_index"]
        )

    @cached_property
    def width(self) -> int:
        """The number of features."""
        return (
            self.table.count() if self._inline_rows is None else len(self._inline_rows)
        )

    @cached_property
    def groups(self) -> tuple[str, ...]:
        """The feature groups present in the state."""
        present = self.table.agg(
            *(bool_or(col("source_column") == name) for name in FEATURE_GROUPS)
        ).first()
        return tuple(
            name for name, is_present in zip(FEATURE_GROUPS, present) if is_present
        )

    def encode(self, events: DataFrame) -> DataFrame:
        """Add a sparse feature vector to each cleaned event.

        ``amount_z`` is the scaled amount at index 0, or null if the state has no amount feature. ``ones`` lists
        the active one-hot indices in ascending order. Unseen categories are ignored.
        """
        if self._vocabulary is None:
            return self._encode_by_joins(events)
        return events.withColumns(self._sparse_vector(col))

    def encode_each(self, events: str) -> Column | None:
        """Encode each event in an array as ``amount_z`` and ``ones``. Return None if the vocabulary needs a join."""

        def encode_event(event: Column) -> Column:
            return struct(
                *(
                    value.alias(name)
                    for name, value in self._sparse_vector(event.getField).items()
                )
            )

        return None if self._vocabulary is None else transform(events, encode_event)

    def scaled_amount(self, amount: Column | str = "amount") -> Column:
        """Return the z-score of ``amount``."""
        rows = self._inline_rows
        if rows is None:
            rows = self.table.filter(col("source_column") == AMOUNT_GROUP).take(1)
        scaler = next((row for row in rows if row.source_column == AMOUNT_GROUP), None)
        if scaler is None:
            return lit(None).cast("double")
        if (
            scaler.feature_index != 0
            or scaler.amount_mean is None
            or not (scaler.amount_std or 0) > 0
        ):
            raise InputError(
                f"the amount must be feature 0, with a mean and a positive deviation: {scaler}"
            )
        return (to_column(amount) - scaler.amount_mean) / scaler.amount_std

    @classmethod
    def _numbered(cls, features: DataFrame, order: list) -> "FeatureState":
        return cls(
            with_row_numbers(features, [], order, "place").withColumn(
                "feature_index", col("place") - 1
            )
        )

    @cached_property
    def _inline_rows(self) -> list[Row] | None:
        rows = self.table.take(INLINE_FEATURES + 1)
        return rows if len(rows) <= INLINE_FEATURES else None

    @cached_property
    def _vocabulary(self) -> dict[str, dict[str, int]] | None:
        """The category-to-index map per column, or None if it is too large to inline or has duplicate categories."""
        if self._inline_rows is None:
            return None
        rows = [
            row
            for row in self._inline_rows
            if row.source_column in CATEGORY_COLUMNS and row.category is not None
        ]
        vocabulary = defaultdict(dict)
        for row in rows:
            vocabulary[row.source_column][row.category] = row.feature_index
        return vocabulary if sum(map(len, vocabulary.values())) == len(rows) else None

    def _sparse_vector(self, get_field: Callable[[str], Column]) -> dict[str, Column]:
        indices = [
            coalesce(
                json_literal(category_to_index, "map<string, int>")[get_field(name)],
                lit(-1),
            )
            for name, category_to_index in self._vocabulary.items()
        ]
        ones = sort_array(array_remove(array(lit(-1), *indices), -1))
        return {"amount_z": self.scaled_amount(get_field("amount")), "ones": ones}

    def _encode_by_joins(self, events: DataFrame) -> DataFrame:
        table, joined = materialize(self.table), events
        columns = [name for name in CATEGORY_COLUMNS if name in self.groups]
        for name in columns:
            vocab = (
                table.filter(col("source_column") == name)
                .groupBy("category")
                .agg(collect_list("feature_index"))
            )
            joined = lookup(joined, vocab.toDF(name, f"_{name}"), name, "left")
        indices = concat(
            array(), *(coalesce(f"_{name}", array()) for name in columns)
        ).cast("array<int>")
        return joined.select(
            *events.columns,
            self.scaled_amount().alias("amount_z"),
            sort_array(indices).alias("ones"),
        )


def _amount_stats(events: DataFrame, copies: str | None) -> tuple[Column, Column]:
    """Return aggregate expressions for the mean and standard deviation of ``amount``."""
    amount = col("amount")
    if copies is None:
        mean, stddev = avg(amount), stddev_pop(amount)
    else:
        mean = lit(
            events.agg(F.sum(amount * col(copies)) / F.sum(copies)).first()[0]
        ).cast("double")
        stddev = sqrt(F.sum((amount - mean) ** 2 * col(copies)) / F.sum(copies))
    is_constant = F.min(amount) == F.max(amount)
    return when(is_constant, F.min(amount)).otherwise(mean), when(
        is_constant, 1.0
    ).otherwise(stddev)
