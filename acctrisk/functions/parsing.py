"""Parsers for amounts, days and times. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, substring_index, when

from acctrisk.functions.columns import to_column
from acctrisk.schema import MISSING_TOKENS, UNKNOWN

SECONDS_PER_DAY = 86_400

# Spark's built-in casts are more permissive: they accept "8d" and "NaN" as numbers.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5]?[0-9]:[0-5]?[0-9](?:\.[0-9]{1,6})?\z"


def to_number(text: Column | str) -> Column:
    """Parse a finite decimal number as a double, allowing an optional sign, exponent and surrounding spaces."""
    text = to_column(text).cast("string")
    value = text.try_cast("double")
    return when((F.abs(value) < float("inf")) & text.rlike(_NUMBER_PATTERN), value)


def to_seconds(text: Column | str) -> Column:
    """Parse ``H:M:S`` with optional fractional seconds into seconds since midnight. The hour may exceed 23."""
    text = to_column(text)
    hours = hour_text(text).try_cast("int")
    minutes = substring_index(substring_index(text, ":", 2), ":", -1).try_cast("int")
    seconds = substring_index(text, ":", -1).try_cast("double")
    return when(text.rlike(_TIME_PATTERN), hours * 3600 + minutes * 60 + seconds)


def to_elapsed_seconds(
    day: Column | str = "txn_date", time: Column | str = "txn_time"
) -> Column:
    """Return seconds since the start of day 0, or null if the day or time cannot be parsed."""
    return to_number(day) * SECONDS_PER_DAY + to_seconds(time)


def hour_text(time: Column | str) -> Column:
    """Extract the hour as a raw string, so "9" and "09" are different categories."""
    return substring_index(time, ":", 1)


def whole_day(day: Column | str) -> Column:
    """Round the day down. The result stays a double because a mistyped day can overflow any integer type."""
    day = to_column(day)
    return when(F.abs(day) < 2.0**53, floor(day).cast("double")).otherwise(day)


def coalesce_unknown(category: Column | str) -> Column:
    """Cast the category to a string, replacing nulls with the "unknown" code."""
    return coalesce(to_column(category).cast("string"), lit(UNKNOWN))


def null_if_missing(field: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens in a CSV field with null."""
    return when(~field.isin(*tokens), field)
