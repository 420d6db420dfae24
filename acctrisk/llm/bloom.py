"""Bounded-size Bloom filters that prune non-matching rows before a shuffle. They never change a result.

The low bits of a 64-bit hash select a slot, and higher bits select four bits within that slot.
"""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# A filter has at most 2**22 slots of 64 bits (32 MB). Beyond about 30 million keys, the false positive rate climbs.
_SLOT_BITS = 22
_SHIFTS = range(_SLOT_BITS, _SLOT_BITS + 24, 6)


class BloomFilter:
    """Bloom filter over a column of hashes, for membership tests inside tasks."""

    def __init__(self, rows: DataFrame, hash_col: str):
        n_slots, slots_df = _slots(rows, col(hash_col))
        slots, masks = slots_df.toArrow().columns
        self._slots = np.zeros(n_slots, np.uint64)
        self._slots[slots.to_numpy()] = masks.to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test unsigned hashes for membership. False positives are possible; false negatives are not."""
        mask = reduce(
            operator.or_, (1 << ((hashes >> shift) & 63) for shift in _SHIFTS)
        )
        return (
            self._slots[(hashes & (len(self._slots) - 1)).view(np.int64)] & mask == mask
        )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``keys`` on ``join_key``.

    Neither output is shuffled.
    """
    n_slots, slots = _slots(keys, xxhash64(join_key))
    slots = broadcast(slots)
    key = xxhash64(rows[join_key])
    hit = (key.bitwiseAND(n_slots - 1) == slots["slot"]) & (
        _bit_mask(key).bitwiseOR(slots["mask"]) == slots["mask"]
    )
    return rows.join(slots, hit, "left_semi"), rows.join(slots, hit, "left_anti")


def _slots(rows: DataFrame, key: Column) -> tuple[int, DataFrame]:
    """Return the slot count and a DataFrame with the ``mask`` of each non-empty ``slot``."""
    n_slots = 1 << min((rows.count() // 2).bit_length(), _SLOT_BITS)
    return n_slots, rows.groupBy(key.bitwiseAND(n_slots - 1).alias("slot")).agg(
        bit_or(_bit_mask(key)).alias("mask")
    )


def _bit_mask(key: Column) -> Column:
    positions = (shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _SHIFTS)
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
