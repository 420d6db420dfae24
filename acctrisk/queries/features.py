"""Queries that clean, profile and encode events."""

from pyspark.sql import DataFrame, SparkSession

from acctrisk.functions.vectors import POST, dense_vector
from acctrisk.model.dataset import Dataset
from acctrisk.operators import blind_spots, events, profiles, runs, sequences, splits
from acctrisk.operators.features import FeatureState
from acctrisk.plans import datasets
from acctrisk.queries.tables import Tables
from acctrisk.schema import CATEGORY_COLUMNS
from acctrisk.settings import DEFAULTS
from acctrisk.workspace import materialize, new_scratch_path

LENGTH = DEFAULTS.max_sequence_length
_SLOT_COLUMNS = ["acct", "slot", "label", "amount_z", "ones"]


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and clean both exports, fill missing values, and number each account's events in time order."""
    numbered = events.with_position(Tables(spark, data_dir).events)
    return numbered.select(
        "label",
        "line_no",
        "acct",
        "pos",
        "txn_day",
        "seconds",
        "amount",
        *CATEGORY_COLUMNS
    )


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event rows that are kept, dropped for a missing date or time, or dropped as malformed."""
    tables = Tables(spark, data_dir)
    return events.cleaning_report(tables.alert_events, tables.candidate_events)


def account_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's training label, whether it is scored, and how many of its events are truncated."""
    return events.label_report(Tables(spark, data_dir).events, LENGTH)


def fit_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaler and vocabularies, and return the layout of the feature vector."""
    state_path = new_scratch_path(spark, "features")
    FeatureState.fit(Tables(spark, data_dir).events).save(state_path)
    return FeatureState.load(spark, state_path).table


def encode_with_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every event as a dense vector with the saved feature state."""
    state = FeatureState.load(spark, data_dir)
    vector = dense_vector("amount_z", "ones", state.width).alias("features")
    return state.encode(Tables(spark, data_dir).events).select(
        "label", "line_no", "acct", vector
    )


def sequence_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training sequences of both exports, and return one row per sequence slot."""
    tables = Tables(spark, data_dir)
    account_sequences = datasets.events_to_sequences(
        tables.alert_events, tables.candidate_events, new_scratch_path(spark, "dataset")
    )
    return sequences.slots(account_sequences, LENGTH).select(_SLOT_COLUMNS)


def transfers_to_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training sequences directly from raw transfers and account lists, and return one row per sequence slot."""
    tables = Tables(spark, data_dir)
    output = new_scratch_path(spark, "dataset")
    account_sequences = datasets.transfers_to_sequences(
        tables.transfers, tables.alerts, tables.roster, output
    )
    return sequences.slots(account_sequences, LENGTH).select(_SLOT_COLUMNS)


def sequences_per_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequences using each recorded run's feature groups and sequence length."""
    tables = Tables(spark, data_dir)
    return runs.build_sequences_per_run(tables.events, tables.runs)


def first_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each account's first events as a post-padded sequence, using the saved feature state."""
    account_sequences = sequences.sequences(
        Tables(spark, data_dir).events, FeatureState.load(spark, data_dir), LENGTH, POST
    )
    return sequences.slots(account_sequences, LENGTH, POST)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split accounts into training and validation sets, stratified by label."""
    labels = materialize(events.account_labels(Tables(spark, data_dir).events))
    return splits.stratified_split(labels, DEFAULTS.validation_split, DEFAULTS.seed)


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss weight of the positive (alerted) class."""
    sizes = splits.compute_split_sizes(
        events.account_labels(Tables(spark, data_dir).events), DEFAULTS.validation_split
    )
    return sizes.select(
        "n_accounts", "n_validation", "train_negatives", "train_positives", "pos_weight"
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's full history in one row."""
    return profiles.build_account_profiles(Tables(spark, data_dir).events)


def category_label_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's lift for alerted accounts relative to candidates."""
    return profiles.compute_category_lift(Tables(spark, data_dir).events)


def saved_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which current categories are missing from the saved vocabularies, and which saved ones no longer occur."""
    return profiles.compute_feature_drift(
        Tables(spark, data_dir).events, FeatureState.load(spark, data_dir)
    )


def unscored_roster_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscored roster rows, which default to probability 0, with the reason for each."""
    tables = Tables(spark, data_dir)
    return blind_spots.find_unscored_entries(tables.roster, tables.raw_events)


def window_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's own payments that are truncated from its sequence because of second-hop events."""
    return blind_spots.window_truncation_report(Tables(spark, data_dir).events, LENGTH)


def twin_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listed accounts whose transfers produce identical sequences, which no model can distinguish."""
    tables = Tables(spark, data_dir)
    dataset = Dataset.from_transfers(tables.transfers, tables.entries, fit=False)
    return blind_spots.find_duplicate_windows(dataset.labels, dataset.windows)
