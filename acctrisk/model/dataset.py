"""Training datasets: labelled accounts, their event windows, and the fitted feature state."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctrisk.operators import events as event_ops
from acctrisk.operators import watched
from acctrisk.operators.features import FeatureState
from acctrisk.operators.joins import lookup
from acctrisk.operators.lists import get_listed_accounts
from acctrisk.operators.neighbourhood import build_watch_table
from acctrisk.operators.sequences import (
    encode_packed,
    collect_steps,
    pack_windows,
    truncate,
)
from acctrisk.operators.splits import stratified_split
from acctrisk.operators.transfers import PARTY_KEY, deduplicate_by_party
from acctrisk.session import SMALL_TASKS, run_concurrently, defaults_applied
from acctrisk.settings import DEFAULTS, Settings
from acctrisk.workspace import COMPACT, materialize


@dataclass(frozen=True)
class Dataset:
    """``labels`` has one row per account, ``windows`` each account's latest events, and ``features`` encodes them."""

    labels: DataFrame
    windows: DataFrame
    features: FeatureState | None

    @classmethod
    def from_events(
        cls,
        events: DataFrame,
        settings: Settings = DEFAULTS,
        features: FeatureState | None = None,
    ) -> "Dataset":
        """Build a dataset from cleaned, labelled events. Unless provided, features are fitted before truncation."""
        features = features or FeatureState.fit(events, settings.feature_groups)
        return cls(
            event_ops.account_labels(events),
            truncate(events, settings.max_sequence_length),
            features,
        )

    @classmethod
    def from_transfers(
        cls,
        transfers: DataFrame,
        list_entries: DataFrame,
        settings: Settings = DEFAULTS,
        fit: bool = True,
    ) -> "Dataset":
        """Build the dataset for both neighbourhood exports directly from transfers, without creating the exports.

        Fitting uses each transfer once, weighted by its export row count. If ``fit`` is False, ``features`` is None.
        """
        length = settings.max_sequence_length
        features = None
        watches = watched.label_watches(
            build_watch_table(transfers, get_listed_accounts(list_entries))
        )
        activity = watched.build_party_activity(
            deduplicate_by_party(transfers, watches, strays=True)
        )
        if fit:
            row_weights = watches.groupBy(*PARTY_KEY, "flag").agg(
                F.sum("times_listed").alias("copies")
            )
            features = FeatureState.fit(
                lookup(activity, row_weights, PARTY_KEY),
                settings.feature_groups,
                "copies",
            )
        joined = watched.join_party_activity(activity, watches, length)
        labels = materialize(event_ops.account_labels(joined))
        return cls(
            labels,
            watched.get_latest_windows(
                watched.get_recent_events(joined, length), length
            ),
            features,
        )

    def with_split(self, settings: Settings = DEFAULTS) -> "Dataset":
        """Return a copy with a stratified ``split`` column added to ``labels``."""
        labels = stratified_split(
            materialize(self.labels), settings.validation_split, settings.seed
        )
        return replace(self, labels=labels)

    def sequences(self) -> DataFrame:
        """Return one row per account with the columns of ``labels`` and the encoded ``steps``."""
        return self.labels.join(
            collect_steps(self.features.encode(self.windows)), "acct"
        )


@dataclass(frozen=True)
class PackedDataset:
    """A dataset with one row per account in ``accounts``, holding its ``label`` and event ``window``."""

    accounts: DataFrame
    features: FeatureState

    @classmethod
    def for_each(
        cls, events: DataFrame, runs: Sequence[Settings]
    ) -> list["PackedDataset"]:
        """Build a packed ``Dataset.from_events`` for each run's settings. All runs share one windowing shuffle."""
        spark = events.sparkSession
        lengths = [run.max_sequence_length for run in runs]
        datasets = run_concurrently(spark, partial(Dataset.from_events, events), runs)
        longest = datasets[lengths.index(max(lengths))]
        windows = pack_windows(
            longest.windows.drop("label", "line_no", *watched.EVENT_TIME_COLUMNS)
        )
        with defaults_applied(spark, SMALL_TASKS):
            accounts = materialize(
                longest.labels.join(windows.hint("merge"), "acct"), **COMPACT
            )

        def truncate_windows(length: int) -> DataFrame:
            return accounts.withColumn(
                "window",
                F.filter("window", lambda step: step["slot"] > max(lengths) - length),
            )

        return [
            cls(truncate_windows(length), dataset.features)
            for length, dataset in zip(lengths, datasets)
        ]

    def sequences(self) -> DataFrame:
        """Return one row per account with ``acct``, ``label`` and the encoded ``steps``."""
        return encode_packed(self.accounts, self.features)
