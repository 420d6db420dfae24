"""Batch operators over recorded runs: flagged accounts, submissions, agreement and settings.

``runs`` has one row of settings per ``run_id``. ``scores`` has one non-null ``logit`` per run and account.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    get,
    inline,
    isnull,
    lit,
    max_by,
    median,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from acctrisk.functions.columns import coalesce_zero
from acctrisk.functions.scores import sigmoid
from acctrisk.operators.features import FeatureState
from acctrisk.operators.joins import fan_out, lookup
from acctrisk.operators.ordering import (
    top_n_per_group,
    with_row_numbers,
    with_running_totals,
)
from acctrisk.operators.ranking import align_to_roster, flag_top
from acctrisk.operators.sequences import truncate
from acctrisk.schema import AMOUNT_GROUP, CATEGORY_COLUMNS, FEATURE_GROUPS
from acctrisk.workspace import materialize


def build_run_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Materialize the scores of known runs with each run's timestamp and top-N size, and add ``probability``."""
    matched_scores = lookup(
        scores,
        runs.select("run_id", "run_timestamp", "n_to_predict_positive"),
        "run_id",
    )
    return materialize(matched_scores).withColumn("probability", sigmoid("logit"))


def _risk_order() -> list[Column]:
    return [-col("logit"), col("acct")]


def _is_in_top_n() -> Column:
    return col("risk_rank") <= col("n_to_predict_positive")


def ranked(run_scores: DataFrame) -> DataFrame:
    """Add every account's ``risk_rank`` in its run, and ``label`` 1 for the run's top N."""
    numbered = with_row_numbers(run_scores, ["run_id"], _risk_order(), "risk_rank")
    return numbered.withColumn("label", _is_in_top_n().cast("int"))


def get_top_accounts(run_scores: DataFrame) -> DataFrame:
    """Return each run's top N accounts with their ``risk_rank``. Cheaper than ranking all accounts."""
    max_n = run_scores.agg(F.max("n_to_predict_positive")).first()[0] or 0
    return top_n_per_group(
        run_scores, ["run_id"], _risk_order(), max_n, "risk_rank"
    ).filter(_is_in_top_n())


def flag_top_accounts(run_scores: DataFrame) -> DataFrame:
    """Add ``label`` 1 for each run's top N and 0 for the rest."""
    top_accounts = materialize(
        get_top_accounts(run_scores).select("run_id", "acct", lit(1).alias("label"))
    )
    return run_scores.join(top_accounts, ["run_id", "acct"], "left").fillna(0, "label")


def get_run_timestamps(run_scores: DataFrame) -> dict[int, str]:
    """Return the timestamp of each run that has scores, keyed by ``run_id``."""
    return dict(
        sorted(run_scores.select("run_id", "run_timestamp").distinct().collect())
    )


def get_latest_run_scores(run_scores: DataFrame) -> DataFrame:
    """Return the scores of the latest run, breaking timestamp ties by highest ``run_id``."""
    run_id = run_scores.agg(
        max_by("run_id", struct("run_timestamp", "run_id"))
    ).first()[0]
    return run_scores.filter(col("run_id") == run_id)


def build_submissions(run_scores: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per run and roster row, with ``logit``, ``probability`` and ``label``."""
    run_ids = lit(list(get_run_timestamps(run_scores))).cast("array<bigint>")
    roster_per_run = roster.select(explode(run_ids).alias("run_id"), "ord", "acct")
    predictions = flag_top_accounts(run_scores).select(
        "run_id", "acct", "logit", "probability", "label"
    )
    return align_to_roster(roster_per_run, predictions, ["run_id", "acct"])


def build_previews(submissions: DataFrame, num_rows: int = 5) -> DataFrame:
    """Each run's first rows ("head") and riskiest rows ("top"), numbered by ``place``."""
    exploded = submissions.withColumn("preview", explode(lit(["head", "top"])))
    risk_sort_keys = [isnull("logit"), -col("logit"), isnull("acct"), col("acct")]
    sort_keys = [*(when(col("preview") == "top", key) for key in risk_sort_keys), "ord"]
    return top_n_per_group(
        exploded, ["run_id", "preview"], sort_keys, num_rows, "place"
    )


def compute_label_distribution(run_scores: DataFrame, roster: DataFrame) -> DataFrame:
    """Count scored accounts, roster rows and scored accounts missing from the roster, per run and label."""
    entry_counts = roster.groupBy("acct").agg(count("*").alias("entries"))
    is_flagged = col("label") == 1
    is_off_roster = isnull("entries")
    flagged_rows = coalesce_zero(F.sum(when(is_flagged, col("entries"))))

    def build_counts(label: int, has_label: Column, roster_rows: Column) -> Column:
        return struct(
            lit(label).alias("label"),
            count_if(has_label).alias("n_scored"),
            roster_rows.alias("n_roster_rows"),
            count_if(has_label & is_off_roster).alias("n_off_roster"),
        )

    label_counts = array(
        build_counts(0, ~is_flagged, roster.count() - flagged_rows),
        build_counts(1, is_flagged, flagged_rows),
    )
    counts_per_run = (
        flag_top_accounts(run_scores)
        .join(entry_counts, "acct", "left")
        .groupBy("run_id")
        .agg(label_counts.alias("labels"))
    )
    return counts_per_run.select("run_id", inline("labels"))


def build_ensemble_submission(
    scores: DataFrame, roster: DataFrame, top_n: int
) -> DataFrame:
    """Build a submission from each account's median logit across runs, which is robust to an outlier run."""
    median_scores = scores.groupBy("acct").agg(
        median("logit").alias("logit"), count("*").alias("n_runs")
    )
    predictions = flag_top(materialize(median_scores), top_n, "logit").withColumn(
        "probability", sigmoid("logit")
    )
    return align_to_roster(roster, predictions).fillna(0, "n_runs")


def compute_run_agreement(run_scores: DataFrame) -> DataFrame:
    """Compute each run pair's Jaccard similarity of flagged accounts and Spearman correlation over shared accounts."""
    pair_key = ["run_a", "run_b"]
    predictions = materialize(
        flag_top_accounts(run_scores).select("acct", "run_id", "logit", "label")
    )
    paired_scores = materialize(
        predictions.toDF("acct", "run_a", "logit_a", "label_a")
        .join(predictions.toDF("acct", "run_b", "logit_b", "label_b"), "acct")
        .filter(col("run_a") < col("run_b"))
        .drop("acct")
    )
    unpivoted = paired_scores.unpivot(pair_key, ["logit_a", "logit_b"], "side", "logit")
    tie_counts = unpivoted.groupBy(unpivoted.columns).count()
    mean_ranks = materialize(
        with_running_totals(
            tie_counts, [*pair_key, "side"], ["logit"], sums={"last": "count"}
        ).select(
            *pair_key,
            "side",
            "logit",
            (col("last") - (col("count") - 1) / 2).alias("rank"),
        )
    )
    for side in "ab":
        ranks = mean_ranks.filter(col("side") == f"logit_{side}").drop("side")
        ranks = ranks.toDF(*pair_key, f"logit_{side}", f"rank_{side}")
        paired_scores = lookup(paired_scores, ranks, [*pair_key, f"logit_{side}"])
    stddev_product = stddev_pop("rank_a") * stddev_pop("rank_b")
    overlap_stats = paired_scores.groupBy(pair_key).agg(
        count("*").alias("n_both_scored"),
        F.sum(col("label_a") * col("label_b")).alias("n_both_flagged"),
        try_divide(covar_pop("rank_a", "rank_b"), stddev_product).alias(
            "rank_correlation"
        ),
    )

    flag_counts = predictions.groupBy("run_id").agg(F.sum("label"))
    higher_run_ids = F.filter(
        lit(list(get_run_timestamps(run_scores))).cast("array<bigint>"),
        lambda run_id: run_id > col("run_a"),
    )
    run_pairs = flag_counts.toDF("run_a", "flags_a").withColumn(
        "run_b", explode(higher_run_ids)
    )
    run_pairs = run_pairs.join(flag_counts.toDF("run_b", "flags_b"), "run_b")
    union_size = col("flags_a") + col("flags_b") - col("n_both_flagged")
    return (
        run_pairs.join(overlap_stats, pair_key, "left")
        .fillna(0, ["n_both_scored", "n_both_flagged"])
        .select(
            *pair_key,
            "n_both_scored",
            "n_both_flagged",
            try_divide("n_both_flagged", union_size).alias("flag_jaccard"),
            "rank_correlation",
        )
    )


def build_sequences_per_run(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Build each run's encoded windows using its enabled feature groups and sequence length.

    Fitting, truncation and encoding happen once, at the maximum sequence length. Disabling a group only lowers
    the indices of later groups, so a run's feature indices are the shared indices minus a per-group offset.
    """
    features = FeatureState.fit(events)
    group_sizes = dict(features.table.groupBy("source_column").count().collect())
    max_length = runs.agg(F.max("max_sequence_length")).first()[0] or 0
    age = (max_length - col("slot")).alias("age")
    windows = features.encode(truncate(events, max_length)).select(
        "acct", age, "amount_z", "ones"
    )

    offsets, num_disabled_features = {}, lit(0)
    for group in FEATURE_GROUPS:
        is_enabled = array_position("feature_groups", group) > 0
        offsets[group] = when(is_enabled, num_disabled_features)
        num_disabled_features += when(is_enabled, 0).otherwise(
            group_sizes.get(group, 0)
        )
    run_slots = runs.select(
        "run_id",
        "max_sequence_length",
        (sum(group_sizes.values()) - num_disabled_features).alias("n_features"),
        *(offset.alias(group) for group, offset in offsets.items()),
        explode(sequence(lit(0), col("max_sequence_length") - 1)).alias("age"),
    )
    shifted_indices = array(
        *(
            get("ones", index) - col(group)
            for index, group in enumerate(CATEGORY_COLUMNS)
        )
    )
    return fan_out(windows, run_slots, ["age"]).select(
        "run_id",
        "acct",
        (col("max_sequence_length") - col("age")).alias("slot"),
        "n_features",
        when(col(AMOUNT_GROUP).isNotNull(), col("amount_z")).alias("amount_z"),
        array_compact(shifted_indices).alias("ones"),
    )
