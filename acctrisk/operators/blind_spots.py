"""Diagnostics for classifier blind spots: unscored accounts, truncated payment histories and duplicate windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnull,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from acctrisk.operators.events import account_labels, clean_events, drop_missing_account
from acctrisk.operators.joins import lookup
from acctrisk.operators.sequences import truncate
from acctrisk.schema import CATEGORY_COLUMNS, FROM, TO
from acctrisk.workspace import materialize


def find_unscored_entries(roster: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Return the unscored roster rows, each with a ``reason``. They default to probability 0 and so appear safe."""
    account_stats = (
        drop_missing_account(raw_events)
        .groupBy("acct")
        .count()
        .join(account_labels(clean_events(raw_events)), "acct", "left")
    )
    reason = (
        when(isnull("acct"), "no_account")
        .when(isnull("count"), "no_events")
        .when(isnull("label"), "no_timed_event")
        .when(col("label") == 1, "labelled_alerted")
    )
    return (
        lookup(roster, account_stats, "acct", "left")
        .select("ord", "acct", reason.alias("reason"))
        .dropna(subset="reason")
    )


def window_truncation_report(events: DataFrame, length: int) -> DataFrame:
    """Count each account's own payments: in total, retained in its window, and displaced by second-hop events."""
    is_own = col("flag").isin(FROM, TO)
    total_counts = (
        drop_missing_account(events)
        .groupBy("acct")
        .agg(count_if(is_own).alias("n_own"))
    )
    window_counts = (
        truncate(events, length)
        .groupBy("acct")
        .agg(count_if(is_own).alias("n_own_kept"))
    )
    n_displaced = least("n_own", lit(length)) - col("n_own_kept")
    return total_counts.join(window_counts, "acct").withColumn(
        "n_crowded_out", n_displaced
    )


def find_duplicate_windows(labels: DataFrame, windows: DataFrame) -> DataFrame:
    """Group accounts with identical windows, which occur when one hub's events fill several windows.

    No model can distinguish these accounts, and a group that spans a split leaks into validation. ``twin_of`` is
    the group's smallest account ID, ``n_twins`` its size and ``n_alerted`` the number of members with label 1.
    """
    # Adding zero normalizes -0.0 to 0.0.
    content = sort_array(
        collect_list(struct("slot", col("amount") + 0.0, *CATEGORY_COLUMNS))
    )
    digests = windows.groupBy("acct").agg(sha2(to_json(content), 256).alias("digest"))
    accounts = materialize(labels.join(digests, "acct"))
    groups = accounts.groupBy("digest").agg(
        F.min("acct").alias("twin_of"),
        count("*").alias("n_twins"),
        F.sum("label").alias("n_alerted"),
    )
    return lookup(accounts, groups, "digest").drop("digest")
