"""Access to the input tables, each stored as ``<name>.parquet`` in a data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from acctrisk.operators.events import clean_events, union_labelled
from acctrisk.operators.lists import union_list_entries
from acctrisk.operators.metrics import clean_logits
from acctrisk.operators.runs import build_run_scores
from acctrisk.sources import inputs
from acctrisk.streaming.runner import read_stream


@dataclass(frozen=True)
class Tables:
    """Lazy accessors for the tables in ``folder``. Each table's columns are validated on first access."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return read_stream(self.spark, self.path(name))

    @cached_property
    def transfers(self) -> DataFrame:
        """Raw transfer records, with their ingestion day in ``load_day``."""
        return inputs.read_transfers(self.spark, self.path("transfers"))

    @cached_property
    def alerts(self) -> DataFrame:
        """The alerted accounts."""
        return inputs.read_accounts(self.spark, self.path("alert_accounts"))

    @cached_property
    def roster(self) -> DataFrame:
        """The candidates to score, with row order given by ``ord``."""
        return inputs.read_roster(self.spark, self.path("roster"))

    @cached_property
    def alert_events(self) -> DataFrame:
        """Exported events for the alerted accounts, with row order given by ``line_no``."""
        return inputs.read_events(self.spark, self.path("alert_events"))

    @cached_property
    def candidate_events(self) -> DataFrame:
        """Exported events for the candidates, with row order given by ``line_no``."""
        return inputs.read_events(self.spark, self.path("candidate_events"))

    @cached_property
    def inbox(self) -> DataFrame:
        """Raw CSV files as bytes."""
        return inputs.read_inbox(self.spark, self.path("inbox_files"))

    @cached_property
    def runs(self) -> DataFrame:
        """The settings of recorded training runs."""
        return inputs.read_parquet(
            self.spark, self.path("training_runs"), ["run_id", "run_timestamp"]
        )

    @cached_property
    def reviews(self) -> DataFrame:
        """The log of account reviews."""
        return inputs.read_reviews(self.spark, self.path("account_reviews"))

    @cached_property
    def entries(self) -> DataFrame:
        """The union of the alert and candidate list entries."""
        return union_list_entries(self.alerts, self.roster)

    @cached_property
    def raw_events(self) -> DataFrame:
        """The labelled union of the raw alert and candidate events."""
        return union_labelled(self.alert_events, self.candidate_events)

    @cached_property
    def events(self) -> DataFrame:
        """The alert and candidate events, labelled and cleaned."""
        return clean_events(self.raw_events)

    @cached_property
    def validation_logits(self) -> DataFrame:
        """One logit per recorded run, epoch and held-out account."""
        return self._logits(
            "validation_logits", ["run_id", "epoch", "acct", "label", "logit"]
        )

    @cached_property
    def candidate_logits(self) -> DataFrame:
        """One logit per recorded run and candidate."""
        return self._logits("candidate_logits", ["run_id", "acct", "logit"])

    @cached_property
    def run_scores(self) -> DataFrame:
        """The candidate logits for runs with recorded settings."""
        return build_run_scores(self.candidate_logits, self.runs)

    def _logits(self, name: str, columns: list[str]) -> DataFrame:
        return clean_logits(
            inputs.read_parquet(self.spark, self.path(name), columns).select(columns)
        )
