"""Individual steps of the export, feature and submission jobs, exposed as queries for debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from acctrisk.functions import parsing, scores, vectors
from acctrisk.model.dataset import Dataset
from acctrisk.operators import (
    events,
    lists,
    neighbourhood,
    ranking,
    runs,
    sequences,
    transfers,
)
from acctrisk.operators.features import FeatureState
from acctrisk.operators.joins import lookup
from acctrisk.plans.submissions import new_run_timestamp, write_submission_file
from acctrisk.queries.tables import Tables
from acctrisk.schema import (
    ALERT,
    AMOUNT_GROUP,
    BEFORE_LEVEL,
    CANDIDATE,
    CATEGORY_COLUMNS,
    FLAGS,
    FROM,
    NEXT_LEVEL,
    TO,
    TRANSFER_COLUMNS,
)
from acctrisk.settings import DEFAULTS
from acctrisk.sources.csv_files import read_csv, write_csv
from acctrisk.workspace import materialize, new_scratch_path

LENGTH = DEFAULTS.max_sequence_length
_EVENT_KEY = ("label", "line_no")


def number_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a group number to each roster entry."""
    return lists.number_entries(
        lists.tag_list_entries(Tables(spark, data_dir).roster, CANDIDATE)
    ).drop("list_name")


def seed_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transfers of alerted accounts, with one row per alerted party."""
    tables = Tables(spark, data_dir)
    alerted_df = lists.get_distinct_accounts(tables.alerts, "party")
    return lookup(
        transfers.explode_by_party(tables.transfers), alerted_df, "party", "left_semi"
    ).select("side", *TRANSFER_COLUMNS)


def hop_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing transfers of each list entry."""
    return _hops(Tables(spark, data_dir), FROM)


def hop_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming transfers of each list entry."""
    return _hops(Tables(spark, data_dir), TO)


def hop_next_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing transfers of each list entry's payees."""
    return _hops(Tables(spark, data_dir), NEXT_LEVEL)


def hop_before_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming transfers of each list entry's listed payees."""
    return _hops(Tables(spark, data_dir), BEFORE_LEVEL)


def union_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers for all four relationship flags, retaining the payer and payee columns."""
    return _hops(Tables(spark, data_dir), *FLAGS)


def attach_seed_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates' neighbourhoods with each entry's group number and account."""
    tables = Tables(spark, data_dir)
    numbered_df = lists.number_entries(lists.tag_list_entries(tables.roster, CANDIDATE))
    return neighbourhood.build_neighbourhoods(tables.transfers, numbered_df).select(
        "group_p", "acct", "flag", *TRANSFER_COLUMNS
    )


def export_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert export in its output schema: ten columns with upper-case names."""
    tables = Tables(spark, data_dir)
    neighbourhoods_df = neighbourhood.build_neighbourhoods(
        tables.transfers, lists.tag_list_entries(tables.alerts, ALERT)
    )
    return neighbourhood.select_export_columns(neighbourhoods_df)


def csv_sink_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candidate events as CSV with a byte-order mark and read them back."""
    path = new_scratch_path(spark, "csv")
    write_csv(
        neighbourhood.select_export_columns(Tables(spark, data_dir).candidate_events),
        path,
    )
    return read_csv(spark, path, missing_tokens=("",))


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled union of the raw alert and candidate events."""
    return Tables(spark, data_dir).raw_events


def drop_missing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw events with a null day or time."""
    return events.drop_missing_time(Tables(spark, data_dir).raw_events)


def drop_malformed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw event's day and time, dropping rows that fail to parse."""
    return events.drop_malformed_time(Tables(spark, data_dir).raw_events)


def to_number_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transfer amounts, failing the query if any amount is non-numeric."""
    raw_df = Tables(spark, data_dir).transfers
    transfers.validate_amounts(raw_df)
    return transfers.parse_amounts(raw_df).select(*TRANSFER_COLUMNS)


def to_number_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw event's day and amount as numbers, returning null for invalid values."""
    day_col = parsing.to_number("txn_date").alias("txn_day")
    amount_col = parsing.to_number("txn_amt").alias("amount")
    return Tables(spark, data_dir).raw_events.select(*_EVENT_KEY, day_col, amount_col)


def parse_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw event's time as seconds since midnight, returning null for invalid values."""
    seconds_col = parsing.to_seconds("txn_time").alias("seconds")
    return Tables(spark, data_dir).raw_events.select(
        *_EVENT_KEY, "txn_time", seconds_col
    )


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned event's hour category."""
    return Tables(spark, data_dir).events.select(*_EVENT_KEY, "txn_hour")


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's amount, filling missing or non-numeric values with 0."""
    return events.fill_amount(Tables(spark, data_dir).raw_events).select(
        *_EVENT_KEY, "txn_amt", "amount"
    )


def fill_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned event's categorical columns, with "UNK" for missing values."""
    return Tables(spark, data_dir).events.select(*_EVENT_KEY, *CATEGORY_COLUMNS)


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's chronological position within its account's history."""
    events_df = events.drop_missing_account(Tables(spark, data_dir).events).select(
        *_EVENT_KEY, "acct", "txn_day", "seconds"
    )
    return events.with_position(materialize(events_df))


def account_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of each account's earliest event."""
    return events.account_labels(Tables(spark, data_dir).events)


def scoring_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts eligible for scoring."""
    return events.select_scoring_accounts(account_label(spark, data_dir)).select("acct")


def select_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector layout for the feature groups enabled in the latest recorded run."""
    tables = Tables(spark, data_dir)
    feature_groups = tables.runs.agg(
        max_by("feature_groups", struct("run_timestamp", "run_id"))
    ).first()[0]
    return FeatureState.fit(tables.events, feature_groups or []).table


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each cleaned event's amount to a z-score."""
    cleaned_df = Tables(spark, data_dir).events
    return (
        FeatureState.fit(cleaned_df, [AMOUNT_GROUP])
        .encode(cleaned_df)
        .select(*_EVENT_KEY, "amount", "amount_z")
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned event's active one-hot indices in a vector that excludes the amount."""
    cleaned_df = Tables(spark, data_dir).events
    return (
        FeatureState.fit(cleaned_df, CATEGORY_COLUMNS)
        .encode(cleaned_df)
        .select(*_EVENT_KEY, "ones")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature state and assemble a dense feature vector for each cleaned event."""
    cleaned_df = Tables(spark, data_dir).events
    state = FeatureState.fit(cleaned_df)
    features_col = vectors.dense_vector("amount_z", "ones", state.width).alias(
        "features"
    )
    return state.encode(cleaned_df).select(*_EVENT_KEY, features_col)


def truncate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest ``LENGTH`` events with their sequence positions."""
    return sequences.truncate(Tables(spark, data_dir).events, LENGTH).select(
        "acct", "slot", *_EVENT_KEY
    )


def collect_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's label and its sequence in sparse form."""
    sequences_df = Dataset.from_events(Tables(spark, data_dir).events).sequences()
    return sequences_df.select("acct", "label", "steps.amount_z", "steps.ones")


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's sequence as a padded, dense input matrix for the saved model."""
    state = FeatureState.load(spark, data_dir)
    sequences_df = sequences.sequences(Tables(spark, data_dir).events, state, LENGTH)
    return sequences_df.select(
        "acct", vectors.dense_matrix("steps", LENGTH, state.width).alias("matrix")
    )


def sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged candidate logit to a probability."""
    return Tables(spark, data_dir).candidate_logits.withColumn(
        "probability", scores.sigmoid("logit")
    )


def align_to_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recorded run's predictions, with one row per roster row."""
    tables = Tables(spark, data_dir)
    predictions_df = runs.flag_top_accounts(
        runs.get_latest_run_scores(tables.run_scores)
    ).select("acct", "probability", "label")
    return ranking.align_to_roster(tables.roster, predictions_df).select(
        "ord", "acct", "probability", "label"
    )


def roster_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the latest recorded run's submission."""
    return ranking.roster_head(align_to_roster(spark, data_dir))


def top_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five riskiest rows of the newest recorded run's submission."""
    return ranking.top_risk_rows(align_to_roster(spark, data_dir))


def label_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest recorded run's label file and read it back."""
    return _written(spark, data_dir, "label", "int")


def probability_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest recorded run's probability file and read it back."""
    return _written(spark, data_dir, "probability", "double")


def _hops(tables: Tables, *flags: str) -> DataFrame:
    neighbourhoods_df = neighbourhood.build_neighbourhoods(
        tables.transfers, tables.entries, flags
    )
    return neighbourhoods_df.select("list_name", "acct", "flag", *TRANSFER_COLUMNS)


def _written(
    spark: SparkSession, data_dir: str, column: str, data_type: str
) -> DataFrame:
    path = write_submission_file(
        align_to_roster(spark, data_dir),
        column,
        new_scratch_path(spark, "submission"),
        new_run_timestamp(),
    )
    submission_df = read_csv(spark, path, order_column="line_no", missing_tokens=("",))
    return submission_df.select("line_no", "acct", col(column).cast(data_type))
