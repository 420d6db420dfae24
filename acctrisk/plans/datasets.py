"""Jobs that write labelled, encoded sequences for training."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from acctrisk.functions.vectors import dense_matrix
from acctrisk.model.dataset import Dataset, PackedDataset
from acctrisk.operators.events import clean_events, is_time_missing, union_labelled
from acctrisk.operators.lists import union_list_entries
from acctrisk.operators.transfers import validate_amounts
from acctrisk.session import task_count
from acctrisk.settings import DEFAULTS, Settings
from acctrisk.workspace import NUMBERED, materialize, write_table

log = logging.getLogger(__name__)


def clean_and_report(alert_events: DataFrame, candidate_events: DataFrame) -> DataFrame:
    """Label, clean and materialize the events so they are parsed only once, and log the dropped row counts."""
    raw_events = union_labelled(alert_events, candidate_events)
    events = materialize(clean_events(raw_events), **NUMBERED)
    if not log.isEnabledFor(logging.INFO):
        return events
    (n_rows, n_missing), n_valid = (
        raw_events.agg(count("*"), count_if(is_time_missing())).first(),
        events.count(),
    )
    message = "%d event rows: %d dropped for a missing day or time, %d dropped as malformed, %d kept"
    log.info(message, n_rows, n_missing, n_rows - n_missing - n_valid, n_valid)
    return events


def events_to_sequences(
    alert_events: DataFrame,
    candidate_events: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ``sequences``, ``matrices`` and the feature state under ``output``, and return the sequences.

    ``sequences`` is the sparse form that this library trains on. ``matrices`` has the same accounts as padded,
    dense 32-bit floats, for other tools.
    """
    dataset = Dataset.from_events(
        clean_and_report(alert_events, candidate_events), settings
    )
    sequences = write_dataset(dataset, output)
    matrix = dense_matrix(
        "steps", settings.max_sequence_length, dataset.features.width
    ).alias("matrix")
    # The dense form is many times larger than its input, so set the partition count instead of relying on input size.
    repartitioned = sequences.repartition(task_count(sequences.sparkSession), "acct")
    write_table(
        repartitioned.select("acct", "label", matrix),
        f"{output}/matrices",
        replace=True,
    )
    return sequences


def transfers_to_sequences(
    transfers: DataFrame,
    alerts: DataFrame,
    roster: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ``sequences`` and the feature state under ``output`` from raw transfers, and return the sequences."""
    validate_amounts(transfers)
    return write_dataset(
        Dataset.from_transfers(transfers, union_list_entries(alerts, roster), settings),
        output,
    )


def write_dataset(dataset: Dataset | PackedDataset, output: str) -> DataFrame:
    """Write ``sequences`` and the feature state under ``output``, and return the sequences."""
    dataset.features.save(output, replace=True)
    return write_table(dataset.sequences(), f"{output}/sequences", replace=True)
