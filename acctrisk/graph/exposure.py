"""Count accounts within two hops without enumerating every pair of accounts connected through a hub."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
    xxhash64,
)

from acctrisk.functions.columns import coalesce_zero
from acctrisk.graph.links import add_reverse_edges
from acctrisk.operators.joins import fan_out, lookup
from acctrisk.operators.lists import get_distinct_accounts
from acctrisk.operators.ordering import with_row_numbers
from acctrisk.operators.transfers import get_payment_edges
from acctrisk.session import task_count
from acctrisk.workspace import UNCOMPRESSED, materialize

# An intermediary that connects more account pairs than this threshold is treated as a hub.
HUB_PAIRS = 10_000

_SKETCH_PRECISION = 13


def compute_alert_exposure(
    transfers: DataFrame,
    alerts: DataFrame,
    roster: DataFrame,
    hub_pairs: int = HUB_PAIRS,
) -> DataFrame:
    """Return each candidate's exact count of other alerted accounts one and two hops away in each direction.

    Paths through non-hub intermediaries are enumerated. Paths through hubs are only counted: each hub has a bitmap
    of its alerted neighbours, and the bitmaps are merged once per distinct set of hubs adjacent to a candidate.
    """
    candidates = get_distinct_accounts(roster)
    alerted = get_distinct_accounts(alerts)
    edges = add_reverse_edges(get_payment_edges(transfers).select("src", "dst"))
    # The first hop goes from a candidate to "via", and the second from "via" to an alerted account.
    first_hops = materialize(
        lookup(
            edges.toDF("acct", "via", "forward"), candidates, "acct", "left_semi"
        ).distinct()
    )
    second_hops = materialize(
        lookup(
            edges.toDF("via", "acct", "forward"), alerted, "acct", "left_semi"
        ).distinct()
    )

    direct = lookup(first_hops, alerted.toDF("via"), "via", "left_semi").select(
        "acct", "forward", lit(1).alias("n")
    )
    indirect = _two_hop_counts(first_hops, second_hops, hub_pairs)
    conditions = {
        "alerted_payees": col("forward") & col("direct"),
        "alerted_payers": ~col("forward") & col("direct"),
        "alerted_downstream": col("forward") & ~col("direct"),
        "alerted_upstream": ~col("forward") & ~col("direct"),
    }
    counts = (
        direct.withColumn("direct", lit(True))
        .unionByName(indirect.withColumn("direct", lit(False)))
        .groupBy("acct")
        .agg(
            *(
                F.sum(when(condition, col("n"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return candidates.join(counts, "acct", "left").fillna(0)


def _two_hop_counts(
    first_hops: DataFrame, second_hops: DataFrame, hub_pairs: int
) -> DataFrame:
    """Return partial counts ``n`` of distinct other accounts two hops away, to sum by ``acct`` and ``forward``."""
    via_key = ["forward", "via"]
    account_key = ["forward", "acct"]
    n_pairs = col("starts").cast("double") * col("ends")
    hubs = materialize(
        first_hops.groupBy(via_key)
        .agg(count("*").alias("starts"))
        .join(second_hops.groupBy(via_key).agg(count("*").alias("ends")), via_key)
        .filter(n_pairs > hub_pairs)
        .select(*via_key, monotonically_increasing_id().alias("hub"))
    )

    def build_hub_sets(hops: DataFrame, output_col: str) -> DataFrame:
        hub_ids = sort_array(collect_list("hub")).alias(output_col)
        return materialize(
            lookup(hops, hubs, via_key).groupBy(account_key).agg(hub_ids)
        )

    candidate_hubs = build_hub_sets(first_hops, "near")
    target_hubs = build_hub_sets(second_hops, "far")
    has_shared_hub = coalesce(arrays_overlap("near", "far"), lit(False))

    counts_by_hub_set = _union_sizes(
        candidate_hubs.select("near").distinct(), target_hubs
    )
    hub_counts = lookup(candidate_hubs, counts_by_hub_set, "near").select(
        *account_key, "n"
    )
    self_offsets = (
        candidate_hubs.join(target_hubs, account_key)
        .filter(has_shared_hub)
        .select(*account_key, lit(-1))
    )

    non_hub_hops = lookup(second_hops, hubs, via_key, "left_anti").withColumnRenamed(
        "acct", "end"
    )
    targets_with_hubs = lookup(
        non_hub_hops,
        target_hubs.withColumnRenamed("acct", "end"),
        ["forward", "end"],
        "left",
    )
    non_hub_counts = (
        fan_out(
            lookup(first_hops, candidate_hubs, account_key, "left"),
            targets_with_hubs,
            via_key,
        )
        .filter((col("acct") != col("end")) & ~has_shared_hub)
        .select(*account_key, "end")
        .distinct()
        .select(*account_key, lit(1))
    )
    return hub_counts.union(self_offsets).union(non_hub_counts)


def _union_sizes(hub_sets: DataFrame, targets: DataFrame) -> DataFrame:
    """For each hub set ``near``, return the number ``n`` of ``targets`` whose hub set ``far`` overlaps it.

    Targets are numbered in hub-set order, so each hub's targets occupy few bitmaps. A set costs one row per hub
    and bucket of 32,768 row numbers, regardless of how much the targets' hub sets differ.
    """
    numbered = with_row_numbers(targets, [], ["far", "acct"], "number").select(
        "number", explode("far").alias("hub")
    )
    bitmap = bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap")
    bitmaps = numbered.groupBy(
        "hub", bitmap_bucket_number("number").alias("bucket")
    ).agg(bitmap)
    # Sparse bitmaps compress about 100x, which would let too many of them fit under the broadcast threshold.
    bitmaps = materialize(bitmaps, **UNCOMPRESSED)
    members = hub_sets.repartition(task_count(targets.sparkSession), "near").withColumn(
        "hub", explode("near")
    )
    merged = (
        fan_out(members, bitmaps, ["hub"])
        .groupBy("near", "bucket")
        .agg(bitmap_or_agg("bitmap").alias("bitmap"))
    )
    return merged.groupBy("near").agg(F.sum(bitmap_count("bitmap")).alias("n"))


def estimate_two_hop_reach(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate the number of accounts within two undirected hops of each account, including itself.

    Each neighbour's own neighbours are summarised once in a HyperLogLog sketch of at most 8 kB, and the sketches
    are merged, so a hub costs no more than any other neighbour. The standard error is about 1.2%.
    """
    accounts = get_distinct_accounts(accounts)
    edges = add_reverse_edges(get_payment_edges(transfers).select("src", "dst")).drop(
        "forward"
    )
    neighbours = materialize(
        lookup(edges.toDF("acct", "via"), accounts, "acct", "left_semi").distinct()
    )
    sketches = (
        lookup(
            edges.toDF("via", "other"),
            neighbours.select("via").distinct(),
            "via",
            "left_semi",
        )
        .select(
            "via", explode(array(xxhash64("via"), xxhash64("other"))).alias("member")
        )
        .groupBy("via")
        .agg(hll_sketch_agg("member", _SKETCH_PRECISION).alias("sketch"))
    )
    merged = (
        lookup(neighbours, sketches, "via")
        .groupBy("acct")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    estimates = merged.select("acct", hll_sketch_estimate("sketch").alias("reach"))
    return accounts.join(estimates, "acct", "left").withColumn(
        "reach", greatest(coalesce_zero("reach"), lit(1))
    )
