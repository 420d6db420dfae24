"""Skew-resistant equi-joins.

``lookup`` and ``fan_out`` broadcast the right side only if it passes a size check, and return the same rows either
way. Use their sparse variants when many left rows have no match: a Bloom filter keeps those out of the shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sqrt,
    xxhash64,
)

from acctrisk.session import partition_count, split_count
from acctrisk.workspace import (
    is_broadcastable,
    is_materialized,
    materialize,
    estimate_size_bytes,
    materialize_if_shuffled,
)

MAX_BROADCAST_ROWS = 1_000_000

_SAMPLES_PER_SHARE = 100
# Number of bits set per key, all within a single 64-bit word of the Bloom filter.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 2


def can_broadcast(table: DataFrame, repetitive: bool = False) -> bool:
    """Return whether the table's file size and row count are both within the broadcast limits.

    Tiny files skip the row count unless the table is ``repetitive``, since distinct keys cannot compress that well.
    """
    if not is_broadcastable(table):
        return False
    return (
        estimate_size_bytes(table) <= MAX_BROADCAST_ROWS and not repetitive
    ) or table.count() <= MAX_BROADCAST_ROWS


def materialise_unless_small(table: DataFrame) -> DataFrame:
    """Materialize ``table`` unless it is already materialized or small enough to broadcast."""
    return (
        table if is_materialized(table) or can_broadcast(table) else materialize(table)
    )


def find_hot_key_hashes(
    rows: DataFrame, key: Sequence[str], total: int | None = None
) -> list[int]:
    """Return the ``xxhash64`` of each key that exceeds one split's share of the ``total`` rows, based on a sample."""
    total = rows.count() if total is None else total
    n_splits = split_count(rows.sparkSession, total)
    if n_splits == 1:
        return []
    fraction = min(1.0, n_splits * _SAMPLES_PER_SHARE / total)
    counts = (
        rows.select(xxhash64(*key).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    return [
        row.hash
        for row in counts.filter(col("count") > fraction * total / n_splits).collect()
    ]


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows for most keys.

    If the whole table is too large to broadcast, only its hot-key rows are broadcast. Hot keys then join without
    a shuffle, and the rest use a shuffle join. ``how`` is "inner", "left", "left_semi" or "left_anti".
    """
    on = [on] if isinstance(on, str) else list(on)
    table = materialise_unless_small(table)
    if can_broadcast(table):
        return rows.join(broadcast(table), on, how)
    rows = materialize_if_shuffled(rows)
    if not (hot_hashes := find_hot_key_hashes(rows, on)):
        return rows.join(table, on, how)
    is_hot = xxhash64(*on).isin(hot_hashes)
    shuffle_joined = rows.filter(~is_hot).join(table.filter(~is_hot), on, how)
    return shuffle_joined.unionByName(
        _join_hot_keys(rows.filter(is_hot), table.filter(is_hot), on, how)
    )


def fan_out(
    left: DataFrame, right: DataFrame, on: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    Adaptive query execution only sees a join's input size, but a key with modest input can still produce most of
    the output. Each key whose *output* exceeds one split's share is therefore salted on both sides.
    If ``right`` is broadcast instead, the work follows the partitioning of ``left``, so do not cluster it by key.
    With ``distinct``, ``left`` is deduplicated without any shuffle beyond the join's own.
    """
    on = list(on)
    right = materialise_unless_small(right)
    if can_broadcast(right, repetitive=True):
        return (left.distinct() if distinct else left).join(broadcast(right), on)
    left = materialize_if_shuffled(left)
    right = materialize_if_shuffled(right)
    salt_counts = _compute_salt_counts(left, right, on)
    salt_cols = ["_left_lane", "_right_lane"]
    left = _salt_rows(left, on, salt_counts, "left", "right", by_content=distinct)
    if distinct:
        left = left.repartition(
            partition_count(left.sparkSession, left.count()), *on, *salt_cols
        ).distinct()
    return left.join(
        _salt_rows(right, on, salt_counts, "right", "left").hint("merge"),
        on + salt_cols,
    ).drop(*salt_cols)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup``, but shuffle only the rows that are likely to match."""
    on = [on] if isinstance(on, str) else list(on)
    table = materialise_unless_small(table)
    if can_broadcast(table):
        return lookup(rows, table, on, how)
    candidates, unmatched = _split_by_bloom_filter(rows, table, on)
    joined = lookup(candidates, table, on, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def sparse_fan_out(
    left: DataFrame, right: DataFrame, on: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Like ``fan_out``, but shuffle only the rows of ``left`` that are likely to match."""
    right = materialize_if_shuffled(right)
    if not can_broadcast(right, repetitive=True):
        left, _ = _split_by_bloom_filter(left, right, on)
    elif distinct:
        left = left.join(broadcast(right.select(*on)), list(on), "left_semi")
    return fan_out(left, right, on, distinct)


def anti_join(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` to a materialized ``table`` on ``key``, null-safely. Only likely matches are shuffled."""

    def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            right,
            [col(name).eqNullSafe(col(f"_other_{name}")) for name in key],
            "left_anti",
        )

    table_keys = table.select(*(col(name).alias(f"_other_{name}") for name in key))
    if can_broadcast(table):
        return null_safe_anti_join(rows, broadcast(table_keys))
    candidates, unmatched = _split_by_bloom_filter(rows, table, key)
    return unmatched.unionByName(null_safe_anti_join(candidates, table_keys))


def semi_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is in ``table``. Suited to wide rows, since only the join keys are shuffled."""
    on = list(on)
    table = materialise_unless_small(table)
    if can_broadcast(table):
        return lookup(rows, table, on, "left_semi")
    candidates = prefilter_by_keys(rows, table, on)
    return sparse_lookup(
        candidates, candidates.select(on).join(table, on, "left_anti"), on, "left_anti"
    )


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all ``rows`` whose key is in ``table``, plus a few false positives, without shuffling them."""
    return _split_by_bloom_filter(rows, table, on)[0]


def split_possible_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    at_most: int,
    other_rows: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates by ``key`` and rows whose key is guaranteed to be unique.

    ``at_most`` is an upper bound on the row count. Only hashes are shuffled, so when duplicates are rare, few full
    rows remain to be grouped. A key also counts as a duplicate if it appears in ``other_rows``, whose key columns
    must have the same types.
    """
    spark = rows.sparkSession
    if split_count(spark, at_most) == 1:
        return rows, rows.limit(0)
    # Adding zero normalizes -0.0 to 0.0, matching groupBy semantics.
    normalized_cols = {
        name: col(name) + 0.0
        for name, dtype in rows.select(*key).dtypes
        if dtype == "double"
    }
    hashed = (
        materialize_if_shuffled(rows)
        .withColumns(normalized_cols)
        .withColumn("_hash", xxhash64(*key))
    )
    hashes = hashed.select("_hash")
    if other_rows is not None:
        hashes = hashes.union(other_rows.select(xxhash64(*key)))
    counts = (
        hashes.repartition(partition_count(spark, at_most), "_hash")
        .groupBy("_hash")
        .count()
    )
    candidates, unique = _split_by_bloom_filter(
        hashed, materialize(counts.filter(col("count") > 1).select("_hash")), ["_hash"]
    )
    return candidates.drop("_hash"), unique.drop("_hash")


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``table`` and those whose key definitely is not.

    The filter is capped at ``MAX_BROADCAST_ROWS`` words. Saturating it only raises the false positive rate.
    """
    rows = materialize_if_shuffled(rows)
    # Equal values of different types hash differently.
    if rows.select(*on).dtypes != table.select(*on).dtypes:
        return rows, rows.limit(0)
    key_hash = xxhash64(*on)
    n_words = min(table.count() // _KEYS_PER_WORD + 1, MAX_BROADCAST_ROWS)
    word_idx = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(n_words))
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )
    bloom_filter = broadcast(
        materialize(
            table.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
    )
    might_contain = (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def _join_hot_keys(
    rows: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join on a bounded set of hot keys, falling back to salting if ``table`` is still too large to broadcast."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), on, how)
    table_keys = broadcast(table.select(*on).distinct())
    if how in ("left_semi", "left_anti"):
        return rows.join(table_keys, on, how)
    matched = fan_out(rows, table, on)
    return (
        matched
        if how == "inner"
        else matched.unionByName(
            rows.join(table_keys, on, "left_anti"), allowMissingColumns=True
        )
    )


def _compute_salt_counts(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Return the salt count per side for keys exceeding one split's share of the output (at most one row per split)."""
    key_hash = xxhash64(*on).alias("_hash")
    keys = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )

    def count_at_least_one(condition: Column) -> Column:
        return greatest(count_if(condition), lit(1)).cast("double")

    n_left = count_at_least_one(col("is_left"))
    n_right = count_at_least_one(~col("is_left"))
    sizes = materialize(
        keys.groupBy("_hash").agg(
            (n_left * n_right).alias("work"), (n_left / n_right).alias("ratio")
        )
    )
    total = sizes.agg(F.sum("work")).first()[0] or 1.0
    n_buckets = ceil(col("work") * split_count(left.sparkSession, total) / total)
    n_left_salts = least(n_buckets, ceil(sqrt(n_buckets * col("ratio"))))
    return sizes.filter(n_buckets > 1).select(
        "_hash",
        n_left_salts.alias("_left_lanes"),
        ceil(n_buckets / n_left_salts).alias("_right_lanes"),
    )


def _salt_rows(
    rows: DataFrame,
    on: list[str],
    salt_counts: DataFrame,
    own: str,
    other: str,
    by_content: bool = False,
) -> DataFrame:
    """Assign each row one salt for its own side and replicate it for every salt of the other side.

    The salt derives from the row's scan position, so duplicates are spread out too and retries get the same salts.
    With ``by_content``, it derives from the row's values instead, so duplicates share a salt.
    """
    salt_source = (
        xxhash64(*rows.columns) if by_content else monotonically_increasing_id()
    )
    n_own_salts, n_other_salts = (
        coalesce(f"_{side}_lanes", lit(1)) for side in (own, other)
    )
    return (
        rows.withColumns({"_hash": xxhash64(*on), "_place": salt_source})
        .join(broadcast(salt_counts), "_hash", "left")
        .withColumn(f"_{own}_lane", pmod(xxhash64("_place"), n_own_salts))
        .withColumn(f"_{other}_lane", explode(sequence(lit(0), n_other_salts - 1)))
        .select(*rows.columns, "_left_lane", "_right_lane")
    )
