import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from acctrisk.functions import parsing, scores
from tests.support import assert_rows_equal, table

# Synthetic inputs, most of them deliberately malformed.
VALID_NUMBERS = {
    "12": 12.0,
    " 12 ": 12.0,
    "+1.5": 1.5,
    "-.5": -0.5,
    "5.": 5.0,
    "1.2e+03": 1200.0,
    "1E-2": 0.01,
    "007": 7.0,
}
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "-",
    "1,250",
    "8d",
    "45f",
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "１２",
    "0x10",
    "1 2",
    "12\n",
    "\t1",
    None,
]
VALID_TIMES = {
    "21:05:00": 75_900.0,
    "9:05:00": 32_700.0,
    "9:5:7": 32_707.0,
    "25:00:00": 90_000.0,
    "00:00:01.250": 1.25,
}
INVALID_TIMES = [
    "",
    "noon",
    "21:05",
    "10:60:00",
    "10:00:60",
    "100:00:00",
    " 1:00:00",
    "1:00:00.",
    "1:00:00.1234567",
    "1:0:0\n",
    None,
]


def apply(spark, function, values, data_type="string"):
    return table(spark, f"value {data_type}", [(value,) for value in values]).select(
        "value", function("value")
    )


def test_to_number_parses_valid_input_and_nulls_invalid(spark):
    expected = VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)
    assert_rows_equal(apply(spark, parsing.to_number, expected), list(expected.items()))


def test_to_seconds_parses_valid_input_and_nulls_invalid(spark):
    expected = VALID_TIMES | dict.fromkeys(INVALID_TIMES)
    assert_rows_equal(
        apply(spark, parsing.to_seconds, expected), list(expected.items())
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eE d", max_size=6), min_size=100, max_size=200))
def test_to_number_matches_python_float(spark, texts):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert_rows_equal(
        apply(spark, parsing.to_number, texts),
        [(text, parse_finite_float(text)) for text in texts],
    )


def test_hour_text_preserves_original_format(spark):
    assert_rows_equal(
        apply(spark, parsing.hour_text, VALID_TIMES),
        [(time, re.match(r"\d+", time)[0]) for time in VALID_TIMES],
    )


def test_whole_day_floors_without_overflow(spark):
    expected = {3.5: 3.0, -0.5: -1.0, 1e30: 1e30, None: None}
    assert_rows_equal(
        apply(spark, parsing.whole_day, expected, "double"), list(expected.items())
    )


def test_sigmoid_and_log_loss_are_stable_for_extreme_logits(spark):
    logits = apply(spark, scores.sigmoid, [-900.0, 0.0, 900.0], "double")
    losses = logits.select(
        "*",
        scores.log_loss("value", lit(1), 2.0),
        scores.log_loss("value", lit(0), 2.0),
    )
    assert_rows_equal(
        losses,
        [
            (-900.0, 0.0, 1800.0, 0.0),
            (0.0, 0.5, 2 * math.log(2), math.log(2)),
            (900.0, 1.0, 0.0, 900.0),
        ],
    )
