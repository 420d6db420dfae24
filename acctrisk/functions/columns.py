"""Small helpers for building column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, from_json, lit


def to_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def json_literal(value, data_type: str) -> Column:
    """Build a nested-type constant from JSON, which the optimizer constant-folds to a literal."""
    return from_json(lit(json.dumps(value)), data_type)


def coalesce_zero(col: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(col, lit(0))


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator to avoid re-evaluation. Use in ``select`` or ``withColumn``.

    The optimizer inlines a regular column's expression into every filter and join that references it, but
    cannot inline through a generator.
    """
    return explode(array(expr))
