"""Merge CSV lines into multiline records without processing a whole file in one task.

Whether a given line ends inside a quoted field depends only on whether it started inside one. Each block of a file
computes its quote state transitions for both cases. Composing the blocks in order then gives each its true entry state.

``lines`` has the source ``_file``, the ``_block`` within it, an ``_id`` that increases within the block, and the ``raw``
text. Multibyte UTF-8 and Big5 characters never contain a quote, comma or newline byte, so no decoding is needed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from acctrisk.errors import InputError
from acctrisk.operators.joins import lookup
from acctrisk.sources.csv_bytes import FIELD
from acctrisk.workspace import materialize

_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{FIELD},)*+"(?:[^"]++|"")*+\z'


def ends_inside_quotes(line: Column, starts_inside_quotes: bool = False) -> Column:
    """Return whether a line ends inside a quoted field."""
    text = concat(lit('"'), line) if starts_inside_quotes else line
    return when(line.contains('"'), text.rlike(_UNCLOSED_QUOTE_PATTERN)).otherwise(
        starts_inside_quotes
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """``lines`` with one row per record, in block 0 of its file. An unclosed quote raises ``InputError``."""
    block_keys = ["_file", "_block"]
    raw = col("raw")
    block_window = Window.partitionBy(block_keys).orderBy("_id")
    file_window = Window.partitionBy("_file").orderBy("_block")
    lines = materialize(
        _accumulate_quote_state(
            lines,
            array(ends_inside_quotes(raw), ends_inside_quotes(raw, True)).cast(
                "array<int>"
            ),
            block_window,
        )
    )

    record_counts = array(
        *(count_if(col("after")[entry_state] == 0) for entry_state in (0, 1))
    )
    blocks = lines.groupBy(block_keys).agg(
        max_by("after", "_id").alias("effect"), record_counts.alias("finished")
    )
    blocks = _accumulate_quote_state(blocks, col("effect"), file_window).withColumn(
        "exit", col("after")[0]
    )
    block_record_count = col("finished")[col("entry")]
    blocks = blocks.withColumn("entry", lag("exit", default=0).over(file_window))
    blocks = materialize(
        blocks.select(
            *block_keys,
            "entry",
            "exit",
            (F.sum(block_record_count).over(file_window) - block_record_count).alias(
                "earlier"
            ),
        )
    )
    final_states = blocks.groupBy("_file").agg(max_by("exit", "_block").alias("exit"))
    if (
        malformed_file := final_states.filter(col("exit") == 1)
        .agg(F.min("_file"))
        .first()[0]
    ):
        raise InputError(f"{malformed_file} has an unclosed quote")

    ends_record = 1 - col("after")[col("entry")]
    record_index = col("earlier") + F.sum(ends_record).over(block_window) - ends_record
    merged_text = array_join(
        sort_array(collect_list(struct("_block", "_id", "raw")))["raw"], "\n"
    )
    records = (
        lookup(lines, blocks, block_keys)
        .withColumn("record", record_index)
        .groupBy("_file", "record")
        .agg(merged_text)
    )
    return records.toDF("_file", "_id", "raw").withColumn("_block", lit(0).cast("long"))


def _accumulate_quote_state(
    df: DataFrame, transition: Column, window: WindowSpec
) -> DataFrame:
    """Add ``after``, the cumulative state ``transition`` up to and including each row.

    A transition maps each entry state to an exit state (1 inside a quoted field, 0 outside). It preserves, toggles or
    resets the state, so the result depends only on the last reset and the number of toggles since.
    """
    exit_if_outside = col("_effect")[0]
    exit_if_inside = col("_effect")[1]
    toggle_count = col("_flips")
    df = df.withColumn("_effect", transition).withColumn(
        "_flips", count_if(exit_if_outside > exit_if_inside).over(window)
    )
    reset = when(exit_if_outside == exit_if_inside, exit_if_outside + toggle_count)
    df = df.withColumn("_reset", last(reset, ignorenulls=True).over(window))
    exit_states = array(
        *(
            (coalesce("_reset", lit(entry_state)) + toggle_count) % 2
            for entry_state in (0, 1)
        )
    ).cast("array<int>")
    return df.withColumn("after", exit_states).drop("_effect", "_flips", "_reset")
