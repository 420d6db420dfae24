"""Money flow analytics: onward transfer delays, counterparties, amount quantiles and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    inline,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from acctrisk.functions.columns import coalesce_zero
from acctrisk.functions.parsing import coalesce_unknown, to_elapsed_seconds
from acctrisk.operators.joins import lookup
from acctrisk.operators.lists import get_distinct_accounts
from acctrisk.operators.ordering import with_running_totals
from acctrisk.operators.transfers import (
    explode_by_party,
    deduplicate_by_party,
    deduplicate_transfers,
)
from acctrisk.schema import FROM, PAYEE, PAYER, TO
from acctrisk.workspace import materialize

_SKETCH_MERGE_BATCH_SIZE = 256


def match_onward_transfers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match each timestamped payment into ``accounts`` to the account's next, strictly later outgoing payment.

    This as-of join is computed as a running minimum in reverse time order, so it generates no candidate pairs
    and a high-volume account is split like any other large group.
    """
    parties = get_distinct_accounts(accounts, "party")
    non_self_transfers = transfers.filter(col("from_acct") != col("to_acct"))
    payments = materialize(
        deduplicate_by_party(non_self_transfers, parties)
        .select(
            "party",
            "side",
            to_elapsed_seconds().alias("moment"),
            "from_acct",
            "to_acct",
            "txn_amt",
        )
        .filter(col("moment").isNotNull())
    )
    outgoing = when(
        col("side") == PAYER, struct("moment", "to_acct", isnull("txn_amt"), "txn_amt")
    )
    # In descending order, incoming payments sort before outgoing ones with the same timestamp, so they never match.
    sort_keys = [
        "moment",
        col("side") == PAYEE,
        xxhash64("from_acct", "to_acct", "txn_amt"),
    ]
    return (
        with_running_totals(
            payments, ["party"], sort_keys, minima={"next": outgoing}, descending=True
        )
        .filter(col("side") == PAYEE)
        .select(
            col("party").alias("acct"),
            "from_acct",
            "moment",
            "txn_amt",
            col("next.to_acct").alias("next_to_acct"),
            col("next.txn_amt").alias("next_amt"),
            (col("next.moment") - col("moment")).alias("delay_seconds"),
        )
    )


def summarise_account_flows(
    transfers: DataFrame, accounts: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Aggregate transfers by direction and currency for each row of ``accounts``.

    Reports the transfer count, total amount, and the numbers of counterparties and alerted counterparties.
    """
    parties = materialize(accounts.withColumn("party", col("acct")))
    is_payer = col("side") == PAYER
    group_keys = [*accounts.columns, "flag", "currency_type"]
    per_counterparty = (
        lookup(deduplicate_by_party(transfers, parties), parties, "party")
        .withColumns(
            {
                "flag": when(is_payer, FROM).otherwise(TO),
                "currency_type": coalesce_unknown("currency_type"),
            }
        )
        .groupBy(
            *group_keys,
            when(is_payer, col("to_acct")).otherwise(col("from_acct")).alias("other"),
        )
        .agg(
            count("*").alias("transfers"),
            F.sum(coalesce_zero("txn_amt")).alias("amount"),
        )
    )
    alerted = get_distinct_accounts(alerts, "other").withColumn("alerted", lit(True))
    return (
        lookup(per_counterparty, alerted, "other", "left")
        .groupBy(group_keys)
        .agg(
            F.sum("transfers").alias("n_transfers"),
            F.sum("amount").alias("total_amount"),
            count("other").alias("n_counterparties"),
            count("alerted").alias("n_alerted"),
        )
    )


def estimate_amount_quantiles(
    transfers: DataFrame, percentiles=(50, 90, 99), rank_error: float = 0.0002
) -> DataFrame:
    """Estimate amount quantiles per currency and channel, with a relative rank error of at most ``rank_error``."""
    quantiles = percentile_approx(
        "txn_amt", [percent / 100 for percent in percentiles], math.ceil(1 / rank_error)
    )
    return (
        deduplicate_transfers(transfers)
        .filter(col("txn_amt").isNotNull())
        .groupBy(
            *(
                coalesce_unknown(name).alias(name)
                for name in ("currency_type", "channel_type")
            )
        )
        .agg(
            count("*").alias("n_transfers"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(transfers: DataFrame, min_fraction: float = 0.001) -> DataFrame:
    """Find the payers and payees that account for roughly ``min_fraction`` or more of their side's raw rows.

    Runs in one scan and shuffles only sketches. Every account at or above the threshold is reported, none below
    half of it is, and the error in ``n_rows`` is at most a quarter of it. A frequent-items sketch with k counters
    overestimates by less than 3.5 / k of the total row count.
    """
    n_counters = math.ceil(14 / min_fraction)
    top_k = math.ceil(2 / min_fraction)
    sketches = (
        explode_by_party(transfers.select("from_acct", "to_acct"))
        .withColumn("merge", floor(spark_partition_id() / _SKETCH_MERGE_BATCH_SIZE))
        .groupBy("side", "merge")
        .agg(
            expr(f"approx_top_k_accumulate(party, {n_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy("side")
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    return (
        sketches.select(
            "side", "rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(col("count") >= 0.75 * min_fraction * col("rows"))
        .select("side", col("item").alias("acct"), col("count").alias("n_rows"))
    )
