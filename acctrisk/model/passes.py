"""The Spark job that trains and validates several models at once.

One job per mini-batch would be dominated by scheduling overhead. Instead, each model's shuffled accounts are sharded
across its replicas. Each replica takes its own Adam steps, and Spark then averages their weights and moments, weighted
by account count (local SGD: McMahan et al., AISTATS 2017; Stich, ICLR 2019). With one replica this is plain mini-batch
Adam.

A *pass* does this for all models in a single write, which also scores the held-out accounts using the states from the
start of the pass. States are read from and written to tables, never collected or broadcast. Sharding depends only on
the settings, so a model's result is independent of the number of cores and of the other models.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, try_element_at, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acctrisk.functions.columns import json_literal
from acctrisk.model import network, tasks
from acctrisk.model.network import Tensors
from acctrisk.operators.splits import TRAIN
from acctrisk.session import defaults_applied, min_task_rows, task_count
from acctrisk.settings import Settings
from acctrisk.sources import filesystem
from acctrisk.workspace import UNCOMPRESSED, materialize, scratch_scope

# Packed weights neither repeat nor compress. A commit marks a table as complete, so no _SUCCESS file is needed.
_WRITE_OPTIONS = UNCOMPRESSED | {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False
}
# Both shuffles of a pass have explicit partition counts, so AQE has nothing to re-optimize between stages.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
_BATCHES_PER_SCORER = 2
# About one second of work, enough to amortize launching a task and sending it a state.
_COST_PER_TASK = 10_000_000
_PARAMETERS_PER_AVERAGER = 1 << 20
# Below this value of units * batch size, a step is mostly Python code, which the GIL keeps from running in parallel.
_MIN_THREADED_CELLS = 4096
# Up to this many sync rounds, a full scan per round is cheaper than writing a table partitioned by round.
_MAX_SCANNING_LEGS = 4

# A lane is a shard of a model's accounts. The first lanes are its training replicas; the rest score held-out accounts.
_LANES_TYPE = "struct<replicas int, scorers int, tasks array<int>>"
_LANE_ASSIGNMENT_SQL = f"IF(split = '{TRAIN}', pmod(hash(draw), lanes.replicas), lanes.replicas + pmod(hash(draw), lanes.scorers))"


@dataclass(frozen=True)
class ModelSpec:
    """A model's training configuration. If ``start`` is None, its weights are randomly initialized."""

    settings: Settings
    width: int
    start: Tensors | None
    n_training: int
    n_held_out: int
    pos_weight: float

    @property
    def legs(self) -> int:
        """The number of sync rounds (legs) per epoch needed to average the replicas every ``steps_per_sync`` steps."""
        settings = self.settings
        return math.ceil(
            self.n_training
            / (settings.batch_size * settings.replicas * settings.steps_per_sync)
        )

    @property
    def parameters(self) -> int:
        """The number of parameters in the network."""
        return sum(
            map(
                math.prod,
                network.tensor_shapes(self.width, self.settings.lstm_units).values(),
            )
        )

    def efforts(self, fraction: float, validate: bool, max_scorers: int) -> list[float]:
        """Estimate the relative cost of each lane. Training costs about three times as much as scoring."""
        replicas = self.settings.replicas
        account_cost = self.settings.lstm_units * self.settings.max_sequence_length
        scorers = min(
            max_scorers,
            math.ceil(self.n_held_out / (_BATCHES_PER_SCORER * tasks.SCORING_BATCH)),
        )
        training_cost = 3 * fraction * self.n_training / replicas
        scoring_cost = validate * self.n_held_out / scorers
        return [account_cost * training_cost] * replicas + [
            account_cost * scoring_cost
        ] * scorers

    def turn(
        self,
        has_state: bool,
        epoch: int = 0,
        sync_round: int = 0,
        fraction: float = 0,
        has_idle_cores: bool = False,
    ) -> tasks.PassSpec:
        """Build the spec for this model's tasks. With idle cores, each replica of a large network uses two threads."""
        start = None if has_state else self.start
        global_round = epoch * self.legs + sync_round
        threaded = (
            has_idle_cores
            and self.settings.lstm_units * self.settings.batch_size
            >= _MIN_THREADED_CELLS
        )
        return tasks.PassSpec(
            self.settings.as_record(),
            self.width,
            self.pos_weight,
            start,
            epoch,
            global_round,
            fraction,
            threaded,
        )


class PassRunner:
    """Runs passes over ``accounts`` (``model``, ``acct``, ``label``, ``split``, ``steps``), writing under ``path``.

    ``states`` arguments map each model to the table that holds its state, or to None before its first step.
    The query plan is rebuilt every epoch, so expressions are written as SQL strings, which need far fewer JVM calls.
    """

    def __init__(
        self, accounts: DataFrame, model_specs: Mapping[str, ModelSpec], path: str
    ):
        self.learners = model_specs
        self._accounts = accounts
        self._folder = path
        self._spark = accounts.sparkSession
        account_fields = accounts.select("acct", "label").schema.toNullable()
        self._schema = StructType(
            [*StructType.fromDDL(tasks.PASS_COLUMNS), *account_fields]
        )
        self._written = set()

    def run(
        self,
        states: Mapping[str, str | None],
        epochs: Mapping[str, int],
        to_validate: Collection[str],
    ) -> tuple[dict[str, str], str | None]:
        """Train each model in ``epochs`` for its given epoch, and score those in ``to_validate`` before the update.

        Return the names of the new state tables and of the scores table. Each sync round takes one write.
        """
        if not (names := sorted({*epochs, *to_validate})):
            return {}, None
        epoch_by_model = {name: epochs.get(name, 0) for name in names}
        seeds = {
            name: [self.learners[name].settings.seed % 2**31, epoch]
            for name, epoch in epoch_by_model.items()
        }
        df = self._accounts.where(col("model").isin(names))
        df = df.withColumn(
            "draw", xxhash64(_lookup_by_model(seeds, "array<int>"), "acct")
        )
        states, tables = dict(states), []
        with scratch_scope(self._spark):
            for sync_round, accounts, fractions in self._legs(df, epochs):
                replicas = sum(
                    self.learners[name].settings.replicas for name in fractions
                )
                has_idle_cores = (
                    2 * replicas <= self._spark.sparkContext.defaultParallelism
                )
                specs = {
                    name: self.learners[name].turn(
                        bool(states[name]),
                        epoch,
                        sync_round,
                        fractions.get(name, 0),
                        has_idle_cores,
                    )
                    for name, epoch in epoch_by_model.items()
                }
                tables.append(
                    self._write_leg(
                        accounts, states, specs, () if sync_round else to_validate
                    )
                )
                states |= dict.fromkeys(fractions, tables[-1])
        return {name: states[name] for name in epochs}, tables[0]

    def scores(self, table: str) -> DataFrame:
        """Return a pass's held-out accounts with their ``logit`` and the model's ``train_loss`` and ``pos_weight``."""
        return self._read(table).where("chunk IS NULL")

    def weights(self, table: str, name: str) -> Tensors:
        """Collect one model's weights from a state table."""
        chunks = (
            self._chunks(table, [name]).toArrow().sort_by("chunk")["values"].to_pylist()
        )
        return tasks.TrainingState(
            chunks, self.learners[name].turn(has_state=True)
        ).weights

    def keep_only(self, tables: Collection[str]) -> None:
        """Delete the tables written by this runner, except ``tables``. Tables from earlier runs are never deleted."""
        for table in self._written.difference(tables):
            fs, path = filesystem.resolve(self._spark, f"{self._folder}/{table}")
            fs.delete(path, True)
        self._written.intersection_update(tables)

    def _legs(
        self, df: DataFrame, to_train: Collection[str]
    ) -> list[tuple[int, DataFrame, dict[str, float]]]:
        """Return each sync round's index, accounts and per-model training fraction. Held-out accounts go in round 0."""
        n_rounds = {name: self.learners[name].legs for name in to_train}
        if set(n_rounds.values()) <= {1}:
            return [(0, df, dict.fromkeys(to_train, 1.0))]
        round_col = when(
            col("split") == TRAIN, pmod("draw", _lookup_by_model(n_rounds, "int"))
        ).otherwise(0)
        assigned = df.withColumn("leg", round_col).dropna(subset="leg")
        if max(n_rounds.values()) > _MAX_SCANNING_LEGS:
            assigned = materialize(
                assigned.repartitionByRange(task_count(self._spark), "leg", "acct"),
                partition_by="leg",
            )
        fractions = defaultdict(dict, {0: {}})
        for sync_round, name, count in sorted(
            assigned.where(col("split") == TRAIN)
            .groupBy("leg", "model")
            .count()
            .collect()
        ):
            fractions[sync_round][name] = count / self.learners[name].n_training
        return [
            (sync_round, assigned.where(col("leg") == sync_round), by_model)
            for sync_round, by_model in fractions.items()
        ]

    def _write_leg(
        self,
        accounts: DataFrame,
        states: Mapping,
        specs: Mapping,
        to_validate: Collection[str],
    ) -> str:
        """Distribute accounts and states, run every lane, average the replicas, and return the output table's name."""
        lanes, n_tasks = self._lanes(specs, to_validate)
        lanes_col = _lookup_by_model(lanes, _LANES_TYPE)
        arrow_schema = to_arrow_schema(self._schema)
        rows = accounts.withColumn("lanes", lanes_col).selectExpr(
            "model",
            "acct",
            "label",
            "steps",
            "draw",
            f"{_LANE_ASSIGNMENT_SQL} AS lane",
            f"lanes.tasks[{_LANE_ASSIGNMENT_SQL}] AS task",
        )
        for table in sorted({states[name] for name in specs} - {None}):
            chunks = self._chunks(
                table, [name for name in specs if states[name] == table]
            )
            routing_exprs = (
                f"{tasks.STATE} AS lane",
                "chunk AS draw",
                "explode(array_distinct(lanes.tasks)) AS task",
            )
            state_rows = chunks.withColumn("lanes", lanes_col).selectExpr(
                "model", "values", *routing_exprs
            )
            rows = rows.unionByName(state_rows, allowMissingColumns=True)

        n_params = sum(
            self.learners[name].parameters * spec.settings["replicas"]
            for name, spec in specs.items()
        )
        n_scores = sum(self.learners[name].n_held_out for name in to_validate)
        n_reducers = (
            1
            + n_params // _PARAMETERS_PER_AVERAGER
            + n_scores // min_task_rows(self._spark)
        )
        averaged = (
            rows.where("task IS NOT NULL")
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions("model", "lane", "draw", "acct")
            .mapInArrow(
                lambda batches: tasks.run_lanes(batches, specs, arrow_schema),
                self._schema,
            )
            .repartition(min(n_reducers, n_tasks), "model", "chunk", "acct")
            .sortWithinPartitions("model", "chunk", "replica")
            .mapInArrow(
                lambda batches: tasks.average_chunks(batches, arrow_schema),
                self._schema,
            )
        )
        table = uuid.uuid4().hex
        with defaults_applied(self._spark, _DISABLE_AQE_CONF):
            averaged.write.options(**_WRITE_OPTIONS).parquet(f"{self._folder}/{table}")
        self._written.add(table)
        return table

    def _lanes(
        self, specs: Mapping[str, tasks.PassSpec], to_validate: Collection[str]
    ) -> tuple[dict[str, dict], int]:
        """Assign active lanes to tasks. Return each model's lane assignments and the number of tasks.

        Consecutive lanes are packed into tasks of similar cost, so each state is copied to few tasks. Costs are only
        estimates, so large workloads are split into more tasks than cores, with the most expensive scheduled first.
        """
        parallelism = task_count(self._spark)
        costs_by_model = {
            name: self.learners[name].efforts(
                specs[name].share, name in to_validate, parallelism
            )
            for name in specs
        }
        costs = np.concatenate(list(costs_by_model.values()))
        midpoints = (np.cumsum(costs) - costs / 2)[costs > 0]
        n_buckets = max(parallelism, costs.sum() // _COST_PER_TASK)
        buckets, lane_buckets = np.unique(
            midpoints * n_buckets // costs.sum(), return_inverse=True
        )
        bucket_order = np.argsort(
            -np.bincount(lane_buckets, costs[costs > 0]), kind="stable"
        )
        task_ids = iter(np.argsort(bucket_order)[lane_buckets].tolist())
        lanes = {}
        for name, lane_costs in costs_by_model.items():
            replicas = specs[name].settings["replicas"]
            lane_tasks = [next(task_ids) if cost else None for cost in lane_costs]
            lanes[name] = {
                "replicas": replicas,
                "scorers": len(lane_costs) - replicas,
                "tasks": lane_tasks,
            }
        return lanes, max(1, len(buckets))

    def _chunks(self, table: str, names: list[str]) -> DataFrame:
        return (
            self._read(table).where("chunk IS NOT NULL").where(col("model").isin(names))
        )

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(f"{self._folder}/{table}")


def _lookup_by_model(values: Mapping, data_type: str) -> Column:
    return try_element_at(json_literal(values, f"map<string, {data_type}>"), "model")
