"""Transfer parsing, deduplication and filtering by party, plus data quality checks on deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from acctrisk.errors import InputError
from acctrisk.functions.columns import coalesce_zero
from acctrisk.functions.parsing import to_elapsed_seconds, to_number, whole_day
from acctrisk.operators.joins import (
    can_broadcast,
    prefilter_by_keys,
    sparse_fan_out,
    sparse_lookup,
    split_possible_duplicates,
    anti_join,
)
from acctrisk.schema import PAYEE, PAYER
from acctrisk.session import partition_count

PARTY_KEY = ["side", "party"]


def has_bad_amount() -> Column:
    """Return whether ``txn_amt`` is non-null but not numeric."""
    return col("txn_amt").isNotNull() & to_number("txn_amt").isNull()


def validate_amounts(transfers: DataFrame) -> None:
    """Raise ``InputError`` if any amount is non-numeric, even on a transfer unrelated to the listed accounts."""
    count, example = (
        transfers.filter(has_bad_amount()).agg(F.count("*"), F.min("txn_amt")).first()
    )
    if count:
        raise InputError(
            f"txn_amt is no number in {count} transfer row(s), for example {example!r}"
        )


def parse_amounts(transfers: DataFrame) -> DataFrame:
    """Parse ``txn_amt`` as a double. Non-numeric text moves to ``bad_amount`` so those transfers stay distinct."""
    return transfers.withColumns(
        {
            "bad_amount": when(has_bad_amount(), col("txn_amt").cast("string")),
            "txn_amt": to_number("txn_amt"),
        }
    )


def identity_columns(transfers: DataFrame) -> list[str]:
    """Return the columns that identify a raw transfer after parsing, since there is no transfer id."""
    return [name for name in transfers.columns if name != "load_day"] + ["bad_amount"]


def transfer_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of a parsed transfer's ``columns``, to identify it without storing its contents."""
    # Adding zero normalises -0.0 to 0.0.
    identity = struct(
        *(col(name) + 0.0 if name == "txn_amt" else name for name in columns)
    )
    return unhex(sha2(to_json(identity), 256))


def effective_day(delivery_day_column: str) -> Column:
    """Return the transaction day, falling back to the delivery day if ``txn_date`` is not numeric."""
    return coalesce(whole_day(to_number("txn_date")), delivery_day_column)


def deduplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Deduplicate transfers across deliveries, ignoring differences in amount formatting."""
    return parse_amounts(transfers).drop("load_day").dropDuplicates()


def build_delivery_history(parsed: DataFrame) -> DataFrame:
    """Return one row per parsed transfer, with its first and last load day and its occurrence count."""
    return parsed.groupBy(parsed.drop("load_day").columns).agg(
        F.min("load_day").alias("first_load_day"),
        F.max("load_day").alias("last_load_day"),
        F.count("*").alias("times_seen"),
    )


def build_sorted_delivery_history(
    parsed: DataFrame, n_rows: int, existing: DataFrame | None = None
) -> DataFrame:
    """Build the delivery history of transfers not in ``existing``, sorted by date within each partition.

    ``n_rows`` is an upper bound on the input row count. Transfers with a unique hash are not shuffled.
    """
    key = parsed.drop("load_day").columns
    load_day = col("load_day")
    possible_duplicates, unique = split_possible_duplicates(
        parsed, key, n_rows, existing
    )
    history = build_delivery_history(
        possible_duplicates
        if existing is None
        else anti_join(possible_duplicates, existing, key)
    )
    unique_history = unique.withColumns(
        {"first_load_day": load_day, "last_load_day": load_day, "times_seen": lit(1)}
    ).drop("load_day")
    sort_columns = ["txn_date", *parsed.drop("txn_date", "txn_amt", "load_day").columns]
    return history.unionByName(unique_history).sortWithinPartitions(sort_columns)


def explode_by_party(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a payer row and a payee row, keyed by ``side`` and ``party``. Drop null parties."""
    sides = transfers.withColumn("side", explode(lit([PAYER, PAYEE])))
    party = when(col("side") == PAYER, col("from_acct")).otherwise(col("to_acct"))
    return sides.withColumn("party", party).filter(col("party").isNotNull())


def filter_by_parties(
    sides: DataFrame, parties: DataFrame, strays: bool = False
) -> DataFrame:
    """Filter the output of ``explode_by_party`` to ``parties``, matching on ``party`` and, if present, ``side``.

    Set ``strays`` if a join with the parties follows: it avoids a shuffle but may let a few false positives through.
    """
    join_key = _party_key(parties)
    if can_broadcast(parties, repetitive=True):
        return sides.join(broadcast(parties.select(join_key)), join_key, "left_semi")
    if strays:
        return prefilter_by_keys(sides, parties, join_key)
    return sparse_lookup(
        sides, parties.select(join_key).distinct(), join_key, "left_semi"
    )


def deduplicate_by_party(
    transfers: DataFrame, parties: DataFrame, strays: bool = False
) -> DataFrame:
    """Return the distinct transfers of ``parties``, filtering before deduplicating.

    With ``strays`` (see ``filter_by_parties``), only transfers that share a hash with another are shuffled.
    """
    if strays:
        sides = parse_amounts(
            filter_by_parties(explode_by_party(transfers), parties, strays=True)
        ).drop("load_day")
        possible_duplicates, unique = split_possible_duplicates(
            sides, sides.columns, 2 * transfers.count()
        )
        return unique.unionByName(possible_duplicates.distinct())
    if can_broadcast(parties, repetitive=True):
        return deduplicate_transfers(
            filter_by_parties(explode_by_party(transfers), parties)
        )
    return join_watches(transfers, parties.select(_party_key(parties)).distinct())


def join_watches(transfers: DataFrame, watches: DataFrame) -> DataFrame:
    """Join each distinct transfer to the ``watches`` on its payer or payee, shuffling it once per side."""
    sides = parse_amounts(explode_by_party(transfers)).drop("load_day")
    return sparse_fan_out(sides, watches, _party_key(watches), distinct=True)


def get_payment_edges(transfers: DataFrame) -> DataFrame:
    """Return transfers between two different accounts as edges from payer (``src``) to payee (``dst``)."""
    edges = transfers.filter(col("from_acct") != col("to_acct"))
    return edges.withColumnsRenamed({"from_acct": "src", "to_acct": "dst"})


def build_delivery_report(transfers: DataFrame) -> DataFrame:
    """Count rows, new transfers, missing values, invalid amounts and late-arriving rows per ``load_day``.

    Only an invalid amount marks a day as failed.
    """
    checks = {
        "n_no_account": col("from_acct").isNull() | col("to_acct").isNull(),
        "n_no_amount": col("txn_amt").isNull(),
        "n_bad_amount": has_bad_amount(),
        "n_untimed": to_elapsed_seconds().isNull(),
        "n_late": whole_day("day") < col("load_day"),
    }
    daily_counts = (
        transfers.withColumn("day", to_number("txn_date"))
        .select("load_day", *(check.alias(name) for name, check in checks.items()))
        .groupBy("load_day")
        .agg(
            F.count("*").alias("n_rows"),
            *(count_if(name).alias(name) for name in checks),
        )
    )
    # Repartition first: nearly all rows are unique, so map-side aggregation would only buffer a whole input partition.
    n_partitions = partition_count(transfers.sparkSession, transfers.count())
    repartitioned = parse_amounts(transfers).repartition(
        n_partitions, *transfers.drop("txn_amt", "load_day").columns
    )
    new_counts = (
        build_delivery_history(repartitioned)
        .groupBy(col("first_load_day").alias("load_day"))
        .count()
    )
    return daily_counts.join(new_counts, "load_day", "left").select(
        "load_day",
        "n_rows",
        coalesce_zero("count").alias("n_new"),
        *checks,
        (col("n_bad_amount") == 0).alias("passed"),
    )


def _party_key(parties: DataFrame) -> list[str]:
    return [name for name in PARTY_KEY if name in parties.columns]
