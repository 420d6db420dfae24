"""Mix sources to target weights by Poisson replication, with built-in functions only.

A source's rate is its target size divided by its actual size. Each document is repeated a Poisson-distributed
number of times with that mean. The draw comes from a hash of the document, so it needs no coordination, and a
retried task or another partitioning gives the same mixture.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    exp,
    explode,
    least,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from acctrisk.errors import InputError
from acctrisk.functions.columns import json_literal, coalesce_zero
from acctrisk.llm.corpus import let, coalesce_empty, staged
from acctrisk.operators.joins import lookup
from acctrisk.session import task_count

# The most copies that one row is turned into at once. A source with a higher rate is dealt out in such bundles.
_COPIES_PER_BATCH = 64


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Per ``source``: its ``size``, its ``target_share`` of the mixture and the ``rate`` of repetition that gives it.

    A document's size is its characters plus one for its end. The mixture is ``epochs`` times as large as the input.
    ``weights`` are relative, and a source that they do not name gets none. Without them, a source weighs its size
    to the power ``1 / temperature``, which lifts small sources. A null source is a source of its own.
    """
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
    ):
        raise InputError(
            "the temperature must be positive; epochs and weights must be finite and not negative"
        )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight = coalesce_zero(
            try_element_at(
                json_literal(dict(weights), "map<string, double>"), col("source")
            )
        )
    sizes = docs.groupBy("source").agg(
        F.sum(length(coalesce_empty("text")) + 1).alias("size")
    )
    sizes = staged(sizes.withColumn("weight", weight))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    if total_weight == 0:
        raise InputError("no source of the documents has a positive weight")
    share = col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_size or 0) / col("size")
    return sizes.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = False,
) -> DataFrame:
    """The rows of ``docs``, each repeated at the rate that ``source_rates`` gives, in one global random order.

    The columns stay as they are. ``annotate`` adds ``rate``, ``copy`` (from 1) and the ``shuffle_key`` that orders
    the rows, replacing columns of these names. Nulls are drawn like any other value, and a null text counts as
    empty. Rows that are equal in ``doc_id`` and ``text`` all count and draw alike: their copies share a
    ``shuffle_key`` and come out next to each other, in either order. A text of any length is copied whole, and no
    documents give no rows.
    """
    # In an array, a null source equals itself.
    rates = compute_source_rates(docs, weights, temperature, epochs).select(
        array("source").alias("source"), "rate"
    )
    draw = xxhash64(lit(seed), "doc_id", "text")
    rows = docs.select(
        struct("*").alias("row"), array("source").alias("source"), draw.alias("draw")
    )
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2**52
    counted = lookup(rows, rates, "source").withColumn(
        "count", poisson_quantile(uniform, col("rate"))
    )
    copies = replicate(
        counted.drop("source"), highest_rate=rates.agg(F.max("rate")).first()[0] or 0
    )
    added = (
        {"rate": col("rate"), "copy": col("pos") + 1, "shuffle_key": col("shuffle_key")}
        if annotate
        else {}
    )
    own = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added
    )
    shuffled = copies.withColumn("shuffle_key", xxhash64("draw", "pos")).orderBy(
        "shuffle_key"
    )
    return shuffled.select(*own, *(value.alias(name) for name, value in added.items()))


def replicate(rows: DataFrame, highest_rate: float) -> DataFrame:
    """Each row ``count`` times, numbered from 0 as ``pos``.

    A small source with a large weight lies in few partitions and yet makes much of the mixture. So the rows of a high
    ``rate`` are cut into bundles of copies, which their ``draw`` spreads over all tasks before they are unpacked.
    """
    count = col("count")
    first = col("first")
    is_heavy = col("rate") > _COPIES_PER_BATCH
    bundles = rows.withColumn(
        "first",
        explode(when(count > 0, sequence(lit(0), count - 1, lit(_COPIES_PER_BATCH)))),
    )
    if highest_rate > _COPIES_PER_BATCH:
        spread = bundles.filter(is_heavy).repartition(
            task_count(rows.sparkSession), "draw", "first"
        )
        bundles = bundles.filter(~is_heavy).union(spread)
    return bundles.withColumn(
        "pos", explode(sequence(first, least(first + _COPIES_PER_BATCH, count) - 1))
    ).drop("first")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """The smallest count at which the Poisson distribution function reaches ``probability``.

    The terms are kept as logarithms, because the first ones underflow once the mean is above some 700.
    """
    counts = sequence(lit(0), ceil(mean + 9 * sqrt(mean) + 12).cast("int"))

    def state(log_term: Column, total: Column, below: Column) -> Column:
        return struct(
            log_term.alias("log_term"), total.alias("total"), below.alias("below")
        )

    def invert(target: Column) -> Column:
        def add_term(so_far: Column, count: Column) -> Column:
            total = so_far["total"] + exp(so_far["log_term"])
            log_term = so_far["log_term"] + log(mean / (count + 1))
            return state(
                log_term, total, so_far["below"] + (total < target).cast("int")
            )

        return aggregate(counts, state(-mean, lit(0.0), lit(0)), add_term)["below"]

    return when(mean > 0, let(probability, invert)).otherwise(0)
