"""Column expressions for event vectors and event sequences.

A *step* is a sparse event vector, stored as a struct of ``amount_z`` and ``ones``. Jobs shuffle and store
steps, and convert them to dense float vectors only in the final stage.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    coalesce,
    concat,
    lit,
    size,
    struct,
    transform,
)

from acctrisk.errors import InputError
from acctrisk.functions.columns import to_column

# The side of a sequence to truncate or pad.
PRE, POST = "pre", "post"


def validate_side(side: str) -> str:
    """Return ``side`` if it is ``PRE`` or ``POST``; otherwise raise ``InputError``."""
    if side not in (PRE, POST):
        raise InputError(f"expected {PRE!r} or {POST!r}, not {side!r}")
    return side


def padding_step() -> Column:
    """Return the all-zero step used to pad sequences."""
    return struct(lit(0.0).alias("amount_z"), array().cast("array<int>").alias("ones"))


def pad(
    sequence: Column | str, length: int, pad_value: Column, padding: str = PRE
) -> Column:
    """Pad the start or end of an array with ``pad_value`` up to ``length`` elements."""
    sequence = to_column(sequence)
    pad_array = array_repeat(pad_value, length - size(sequence))
    return (
        concat(pad_array, sequence)
        if validate_side(padding) == PRE
        else concat(sequence, pad_array)
    )


def dense_vector(amount_z: Column | str, ones: Column | str, width: int) -> Column:
    """Convert a sparse step to a dense vector of ``width`` 32-bit floats."""
    first = coalesce(
        to_column(amount_z).cast("float"), array_contains(ones, 0).cast("float")
    )
    # Pass "ones" as a lambda argument: the optimizer would inline a captured column and recompute it per element.
    rest = transform(
        array_repeat(ones, width - 1),
        lambda idxs, i: array_contains(idxs, i + 1).cast("float"),
    )
    return concat(array(first), rest)


def dense_matrix(
    steps: Column | str,
    length: int,
    width: int,
    padding: str = PRE,
    pad_value: float = 0.0,
) -> Column:
    """Convert sparse steps to a ``length`` x ``width`` matrix of 32-bit floats, padded with ``pad_value``."""
    vectors = transform(
        steps, lambda step: dense_vector(step["amount_z"], step["ones"], width)
    )
    pad_rows = array_repeat(
        array_repeat(lit(pad_value).cast("float"), width), length - size(steps)
    )
    return (
        concat(pad_rows, vectors)
        if validate_side(padding) == PRE
        else concat(vectors, pad_rows)
    )
