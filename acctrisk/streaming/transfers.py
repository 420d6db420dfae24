"""Streaming jobs over raw transfers. Account lists are static, and duplicates are dropped however late they arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, pmod, when

from acctrisk.functions.columns import coalesce_zero
from acctrisk.functions.parsing import coalesce_unknown, whole_day
from acctrisk.operators.events import drop_malformed_time
from acctrisk.operators.joins import (
    fan_out,
    can_broadcast,
    lookup,
    materialise_unless_small,
)
from acctrisk.operators.lists import get_distinct_accounts, get_listed_accounts
from acctrisk.operators.neighbourhood import (
    build_direct_watches,
    build_second_hop_watches,
    build_payee_links,
)
from acctrisk.operators.transfers import (
    PARTY_KEY,
    explode_by_party,
    parse_amounts,
    transfer_digest,
)
from acctrisk.schema import PAYEE, PAYER, TRANSFER_COLUMNS
from acctrisk.sources.store import TableStore
from acctrisk.streaming.runner import StreamJob

# Number of salt buckets that spread a hot account's transfers when the account list is too large to broadcast.
_NUM_BUCKETS = 16


def direct_transfers(transfers: DataFrame, list_entries: DataFrame) -> StreamJob:
    """Build a job that appends each transfer a listed account sends (``FROM``) or receives (``TO``), once per list."""
    watches = materialise_unless_small(
        build_direct_watches(get_listed_accounts(list_entries))
    )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        matched = lookup(batch, watches, PARTY_KEY)
        store.append(
            "direct_transfers",
            matched.select("list_name", "flag", "acct", *TRANSFER_COLUMNS),
        )

    return StreamJob(
        _deduplicate_by_party(transfers, list_entries),
        process_batch,
        "direct_transfers",
    )


def daily_activity(transfers: DataFrame, list_entries: DataFrame) -> StreamJob:
    """Build a job that maintains listed accounts' inflow and outflow totals by day and currency, including late data."""
    aggregations = []
    for side, suffix in ((PAYEE, "in"), (PAYER, "out")):
        amount = when(col("side") == side, coalesce_zero("txn_amt"))
        aggregations += [
            count(amount).alias(f"n_{suffix}"),
            coalesce_zero(F.sum(amount)).alias(f"amount_{suffix}"),
        ]
    daily_totals = (
        _deduplicate_by_party(drop_malformed_time(transfers), list_entries)
        .groupBy(
            "party",
            whole_day("txn_day").alias("txn_day"),
            coalesce_unknown("currency_type").alias("currency_type"),
        )
        .agg(*aggregations)
    )

    def process_batch(store: TableStore, updates: DataFrame) -> None:
        store.upsert(
            "daily_activity",
            updates.withColumnRenamed("party", "acct"),
            ["acct", "txn_day", "currency_type"],
        )

    return StreamJob(
        daily_totals, process_batch, "daily_activity", output_mode="update"
    )


def second_hops(transfers: DataFrame, list_entries: DataFrame) -> StreamJob:
    """Build a job that maintains second-hop transfer counts per listed account, intermediary ``via`` and flag.

    The job stores each party's transfer count and the accounts watching it. A result row is updated when either changes,
    so a link and its transfers can arrive in any order, and individual transfers are never joined to links.
    Both kinds of change affect only the parties in the batch, so only those keys are looked up.
    """
    watch_key = ["list_name", "acct", "flag", *PARTY_KEY]

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        batch_volumes = (
            explode_by_party(batch)
            .groupBy(PARTY_KEY)
            .agg(count("*").alias("n_transfers"))
        )
        existing_volumes = store.read(
            "volumes", like=batch_volumes, near=explode_by_party(batch)
        )
        total_volumes = batch_volumes.unionByName(
            existing_volumes.join(
                batch_volumes.select(PARTY_KEY), PARTY_KEY, "left_semi"
            )
        )
        total_volumes = total_volumes.groupBy(PARTY_KEY).agg(
            F.sum("n_transfers").alias("n_transfers")
        )
        updated_volumes = store.upsert("volumes", total_volumes, PARTY_KEY)

        batch_watches = build_second_hop_watches(
            build_payee_links(batch, list_entries)
        ).select(watch_key)
        existing_watches = store.read(
            "watches", like=batch_watches, near=updated_volumes
        )
        new_watches = store.append(
            "watches", batch_watches.join(existing_watches, watch_key, "left_anti")
        )

        # Counts increase monotonically, so the maximum of the old and new values is the current one.
        updates = (
            lookup(
                existing_watches.unionByName(new_watches), updated_volumes, PARTY_KEY
            )
            .unionByName(fan_out(existing_volumes, new_watches, PARTY_KEY))
            .groupBy("list_name", "acct", col("party").alias("via"), "flag")
            .agg(F.max("n_transfers").alias("n_transfers"))
        )
        store.upsert("second_hops", updates, ["list_name", "acct", "via", "flag"])

    links = _deduplicate_transfer_stream(transfers).select("from_acct", "to_acct")
    return StreamJob(
        links,
        process_batch,
        "second_hops",
        sorted_by={"volumes": "party", "watches": "party"},
    )


def _deduplicate_by_party(transfers: DataFrame, list_entries: DataFrame) -> DataFrame:
    """Return each distinct transfer once per listed party. Other parties never enter the state, whatever the list size."""
    party_transfers = explode_by_party(transfers)
    parties = materialise_unless_small(get_distinct_accounts(list_entries, "party"))
    if can_broadcast(parties):
        matched = party_transfers.join(broadcast(parties), "party", "left_semi")
    else:
        salted_parties = parties.withColumn(
            "lane", explode(lit(list(range(_NUM_BUCKETS))))
        )
        salted_transfers = party_transfers.withColumn(
            "lane", pmod(F.hash(*party_transfers.columns), lit(_NUM_BUCKETS))
        )
        matched = salted_transfers.join(
            salted_parties.hint("merge"), ["party", "lane"], "left_semi"
        )
    return _deduplicate_transfer_stream(matched.select(party_transfers.columns))


def _deduplicate_transfer_stream(transfers: DataFrame) -> DataFrame:
    """Streaming version of ``deduplicate_transfers``. The state holds a digest of each transfer, not the full row."""

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    # Streaming dropDuplicates shuffles all duplicates of a row to one task, so deduplicate map-side first to limit skew.
    parsed = parse_amounts(transfers).drop("load_day")
    locally_deduplicated = parsed.mapInArrow(deduplicate_within_batches, parsed.schema)
    return (
        locally_deduplicated.withColumn("digest", transfer_digest(parsed.columns))
        .dropDuplicates(["digest"])
        .drop("digest")
    )
