"""Exact, skew-resistant ranks and running totals.

A plain window sends each group to a single task. Here a large group is range-partitioned into slices of
roughly equal size, using boundaries sampled from its sort keys. Windows run within each slice, and the totals
of preceding slices are added as offsets. Sampling only affects load balancing, never the result.

Sort keys are plain columns, sorted ascending with nulls first. Rows with equal keys share a slice, so
pre-aggregate by key if one value can be very common.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    from_json,
    get,
    lag,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from acctrisk.functions.columns import to_column, evaluate_once, coalesce_zero
from acctrisk.session import split_count
from acctrisk.workspace import NUMBERED, materialize, materialize_if_shuffled

Keys = Sequence[Column | str]

_SAMPLES_PER_SLICE = 32
# Maximum total number of sorted runs, excluding each group's first. Capped because their offsets are broadcast.
_MAX_CONTINUATIONS = 500_000


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Keys,
    sums: Mapping[str, Column | str] | None = None,
    minima: Mapping[str, Column | str] | None = None,
    descending: bool = False,
    at_most: int | None = None,
) -> DataFrame:
    """Add the named running sums and minima per group, up to and including the current row.

    ``at_most`` is a known upper bound on the row count, which lets small inputs skip sampling.
    """
    aggregates = {name: F.sum(value) for name, value in (sums or {}).items()}
    aggregates |= {name: F.min(value) for name, value in (minima or {}).items()}
    sliced = None
    if at_most is None or split_count(rows.sparkSession, at_most) > 1:
        rows = materialize_if_shuffled(rows)
        sliced = _with_slice(rows, by, order)

    running_window = _window(["_slice", *by], order, descending).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_running_totals = {
        name: agg.over(running_window) for name, agg in aggregates.items()
    }
    if sliced is None:
        return (
            rows.withColumn("_slice", evaluate_once(lit(0)))
            .withColumns(slice_running_totals)
            .drop("_slice")
        )

    preceding_window = _window(["_group"], ["_slice"], descending).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs, combined_totals = [], {}
    for name in aggregates:
        offset_col = f"_earlier_{name}"
        is_sum = name in (sums or {})
        offset_exprs.append(
            (F.sum if is_sum else F.min)(name).over(preceding_window).alias(offset_col)
        )
        combined_totals[name] = (
            col(name) + coalesce_zero(offset_col) if is_sum else least(name, offset_col)
        )
    # Small enough to broadcast: one row per slice, and at most twice as many slices as boundaries.
    offsets = (
        sliced.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .select("_group", "_slice", *offset_exprs)
    )
    return (
        sliced.withColumns(slice_running_totals)
        .withColumn("_group", _group(by))
        .join(broadcast(offsets), ["_group", "_slice"], "left")
        .withColumns(combined_totals)
        .select(*dict.fromkeys([*rows.columns, *aggregates]))
    )


def with_row_numbers(
    rows: DataFrame, by: Sequence[str], order: Keys, output_col: str, **options
) -> DataFrame:
    """Add a 1-based bigint row number within each group. ``options`` are passed to ``with_running_totals``."""
    return with_running_totals(rows, by, order, sums={output_col: lit(1)}, **options)


def with_presorted_row_numbers(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers without shuffling the rows if each group is already contiguous and sorted, as in sorted files.

    Each task numbers the rows in its sorted runs, and each run is offset by the sizes of its group's preceding runs.
    Falls back to ``with_row_numbers`` if runs overlap (the input was not sorted) or there are too many to broadcast.
    """
    numbered = materialize(_number_sorted_runs(rows, by, order, output_col), **NUMBERED)
    sort_key = struct(*order)
    run_key = ["_part", "_stretch"]
    run_aggregates = (
        F.max(output_col).alias("_size"),
        F.min(sort_key).alias("_low"),
        F.max(sort_key).alias("_high"),
    )
    sorted_runs = materialize(
        numbered.filter("_is_edge").groupBy(*by, *run_key).agg(*run_aggregates)
    )
    if (
        sorted_runs.count() - sorted_runs.select(*by).distinct().count()
        <= _MAX_CONTINUATIONS
    ):
        run_window = Window.partitionBy(*by).orderBy("_low", "_high")
        offset_expr = (
            F.sum("_size")
            .over(run_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_earlier")
        )
        overlaps = (lag("_high").over(run_window) > col("_low")).alias("_overlaps")
        offsets = materialize(
            sorted_runs.select(*run_key, offset_expr, overlaps).dropna(
                subset="_earlier"
            )
        )
        if offsets.filter("_overlaps").isEmpty():
            joined = numbered.join(broadcast(offsets), run_key, "left")
            return joined.select(
                *rows.columns,
                (col(output_col) + coalesce_zero("_earlier")).alias(output_col),
            )
    return with_row_numbers(numbered.select(rows.columns), by, order, output_col)


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Keys,
    limit: int,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Up to ``windowGroupLimitThreshold``, Spark also applies the limit before the shuffle, which already mitigates skew.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = rows.withColumn(
            output_col, F.row_number().over(_window(by, order, descending))
        )
    else:
        numbered = with_row_numbers(rows, by, order, output_col, descending=descending)
    return numbered.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("int")
    )


def search_sorted(
    rows: DataFrame, sorted_array: Column, value: Column, max_size: int, output_col: str
) -> DataFrame:
    """Add the count of elements <= ``value``, by binary search of an ascending array of up to ``max_size`` elements."""
    rows = rows.withColumn(output_col, lit(0))
    position = col(output_col)
    for power in reversed(range(max_size.bit_length())):
        probe = position + 2**power
        rows = rows.withColumn(
            output_col,
            when(get(sorted_array, probe - 1) <= value, probe).otherwise(position),
        )
    return rows.withColumn(output_col, evaluate_once(position))


def _window(by: Sequence[str], order: Keys, descending: bool):
    return Window.partitionBy(*by).orderBy(
        *(desc(key) if descending else key for key in order)
    )


def _group(by: Sequence[str]) -> Column:
    return struct(*by) if by else lit(0)


def _number_sorted_runs(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows from 1 within each sorted run (``_stretch``) of a partition (``_part``).

    ``_is_edge`` marks the first and last row of each run, as well as the last row of each Arrow batch.
    """

    def number_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = None
        last_run_id = 0
        last_row_number = 0
        for batch in filter(len, batches):
            keys = batch.select([*by, *order])
            index = np.arange(len(batch))
            prev_keys = pa.concat_batches([last_key or keys[:1], keys[:-1]])
            continues_run = pa.scalar(False)
            for column in reversed(order):
                continues_on_tie = pc.and_(
                    pc.equal(keys[column], prev_keys[column]), continues_run
                )
                continues_run = pc.or_(
                    pc.greater(keys[column], prev_keys[column]), continues_on_tie
                )
            for column in by:
                continues_run = pc.and_(
                    pc.equal(keys[column], prev_keys[column]), continues_run
                )
            is_run_start = ~continues_run.fill_null(False).to_numpy(
                zero_copy_only=False
            )
            row_numbers = (
                index
                + 1
                - np.maximum.accumulate(np.where(is_run_start, index, -last_row_number))
            )
            run_ids = last_run_id + np.cumsum(is_run_start)
            is_edge = is_run_start | np.append(is_run_start[1:], True)
            for column, values in {
                output_col: row_numbers,
                "_stretch": run_ids,
                "_is_edge": is_edge,
            }.items():
                batch = batch.append_column(column, pa.array(values))
            yield batch
            last_key = keys[-1:]
            last_run_id = run_ids[-1]
            last_row_number = row_numbers[-1]

    schema = (
        StructType([*rows.schema])
        .add(output_col, "long")
        .add("_stretch", "long")
        .add("_is_edge", "boolean")
    )
    return rows.mapInArrow(number_batches, schema).withColumn(
        "_part", spark_partition_id()
    )


def _with_slice(rows: DataFrame, by: Sequence[str], order: Keys) -> DataFrame | None:
    """Add ``_group``, ``_slice`` and ``_is_cut`` (whether the group is split). Return None if no group needs splitting."""
    row_count = rows.count()
    num_slices = split_count(rows.sparkSession, row_count)
    if num_slices == 1:
        return None
    sort_key = struct(
        _group(by).alias("group"),
        *(to_column(key).alias(f"key{i}") for i, key in enumerate(order)),
    )
    sample = rows.select(sort_key.alias("key")).sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    sample = sample.withColumn("hash", xxhash64("key.group"))
    # Take one boundary per _SAMPLES_PER_SLICE sampled keys of a group, so groups smaller than a slice are not split.
    row_number = F.row_number().over(Window.partitionBy("hash").orderBy("key"))
    boundary_rows = sample.withColumn("place", row_number).filter(
        col("place") % _SAMPLES_PER_SLICE == 0
    )
    json_expr = to_json(sort_array(collect_list("key")))
    num_boundaries, group_hashes, boundaries_json = boundary_rows.agg(
        count("*"), collect_set("hash"), json_expr
    ).first()
    if not num_boundaries:
        return None
    # Embed the boundaries as a literal so they are identical across tasks and retries.
    boundaries = from_json(
        lit(boundaries_json), ArrayType(sample.schema["key"].dataType)
    )
    is_split = xxhash64(_group(by)).isin(group_hashes)
    keyed = rows.withColumns(
        {"_group": _group(by), "_is_cut": is_split, "_key": when(is_split, sort_key)}
    )
    return search_sorted(keyed, boundaries, col("_key"), num_boundaries, "_slice").drop(
        "_key"
    )
