"""A trained classifier, consisting of its fitted feature state and network weights."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from acctrisk.errors import InputError
from acctrisk.functions.scores import sigmoid
from acctrisk.model import nearest, network, tasks
from acctrisk.model.network import Tensors
from acctrisk.operators.features import FeatureState
from acctrisk.session import create_small_table, task_count
from acctrisk.settings import DEFAULTS
from acctrisk.sources import filesystem
from acctrisk.sources.inputs import read_parquet
from acctrisk.workspace import write_table

# Pickle the task modules by value, so executors need NumPy and PyArrow but not this package.
for _module in (nearest, network, tasks):
    cloudpickle.register_pickle_by_value(_module)

# Maximum number of parameters that may be collected and broadcast. The default is 32 MB of weights.
MAX_PARAMETERS_KEY = "spark.acctrisk.maxParameters"
_MAX_PARAMETERS = 8_000_000

TENSOR_COLUMNS = ("tensor_name", "dims", "weights")
_WEIGHTS = "saved_weights.parquet"
_WINDOW = "saved_window.parquet"


@dataclass(frozen=True, eq=False)
class RiskModel:
    """Scores sequences of up to ``length`` steps that were encoded with ``features``."""

    features: FeatureState
    weights: Tensors
    length: int = DEFAULTS.max_sequence_length

    def __post_init__(self):
        if "fc1.bias" not in self.weights:
            raise InputError("the model lacks tensor fc1.bias")
        for name, shape in get_validated_shapes(
            self.features.table.sparkSession, self.features.width, self.units
        ).items():
            if name not in self.weights:
                raise InputError(f"the model lacks tensor {name}")
            if self.weights[name].shape != shape:
                actual = self.weights[name].shape
                raise InputError(
                    f"tensor {name} has shape {actual}, but {self.features.width} features need {shape}"
                )

    @property
    def units(self) -> int:
        """The hidden size of each LSTM cell."""
        return self.weights["fc1.bias"].size

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load a saved model, validating that every tensor is present and matches the feature state."""
        features = FeatureState.load(spark, path)
        weights_df = read_parquet(spark, f"{path}/{_WEIGHTS}", TENSOR_COLUMNS)
        _check_parameter_limit(
            spark,
            weights_df.agg(F.sum(size("weights"))).first()[0] or 0,
            f"the tensors in {path}",
        )
        weights = collect_tensors(weights_df)
        if filesystem.exists(spark, f"{path}/{_WINDOW}"):
            return cls(
                features,
                weights,
                spark.read.parquet(f"{path}/{_WINDOW}").first().length,
            )
        return cls(features, weights)

    def save(self, path: str, replace: bool = False) -> None:
        """Write the model as Parquet tables under ``path``."""
        spark = self.features.table.sparkSession
        self.features.save(path, replace)
        write_table(
            create_small_table(spark, [{"length": self.length}], "length int"),
            f"{path}/{_WINDOW}",
            replace,
        )
        write_table(
            tensors_to_dataframe(spark, self.weights), f"{path}/{_WEIGHTS}", replace
        )

    def score(self, sequences: DataFrame, in_place: bool = False) -> DataFrame:
        """Score each account without dropout, replacing ``steps`` with ``logit`` and ``probability``.

        Other columns are preserved. Set ``in_place`` to skip the shuffle if the input is already evenly partitioned.
        """
        scored = self._applied(
            sequences,
            tasks.score_partition,
            StructField("logit", DoubleType()),
            in_place,
        )
        return scored.withColumn("probability", sigmoid("logit"))

    def embed(self, sequences: DataFrame) -> DataFrame:
        """Replace each account's ``steps`` with the embedding ``vector`` that the network uses for scoring."""
        return self._applied(
            sequences,
            tasks.embed_partition,
            StructField("vector", ArrayType(FloatType())),
        )

    def _applied(
        self,
        sequences: DataFrame,
        func: Callable,
        output_field: StructField,
        in_place: bool = False,
    ) -> DataFrame:
        weights, length = self.weights, self.length
        schema = StructType([*sequences.drop("steps").schema, output_field])
        # Sequences are small but slow to score, so set the partition count explicitly rather than by data size.
        partitioned = (
            sequences
            if in_place
            else sequences.repartition(task_count(sequences.sparkSession), "acct")
        )
        return partitioned.mapInArrow(
            lambda batches: func(batches, weights, length), schema
        )


def get_validated_shapes(
    spark: SparkSession, width: int, units: int
) -> dict[str, tuple[int, ...]]:
    """Return the network's tensor shapes after checking that it is small enough to broadcast."""
    shapes = network.tensor_shapes(width, units)
    _check_parameter_limit(
        spark,
        sum(map(math.prod, shapes.values())),
        f"{width} features and {units} units",
    )
    return shapes


def _check_parameter_limit(spark: SparkSession, n_params: int, source: str) -> None:
    limit = int(spark.conf.get(MAX_PARAMETERS_KEY, str(_MAX_PARAMETERS)))
    if n_params > limit:
        raise InputError(
            f"{source} make {n_params} parameters, over the limit of {limit}; raise {MAX_PARAMETERS_KEY}"
        )


def tensors_to_dataframe(spark: SparkSession, tensors: Tensors) -> DataFrame:
    """Convert tensors to a DataFrame with one row per tensor."""
    return spark.createDataFrame(pa.table(tasks.tensors_to_batch(tensors))).coalesce(1)


def collect_tensors(df: DataFrame) -> Tensors:
    """Collect and validate a DataFrame of tensors. The caller must ensure that its size is bounded."""
    rows = df.select(*TENSOR_COLUMNS).toArrow()
    tensors = {}
    for name, dims, values in zip(
        rows["tensor_name"].to_pylist(), rows["dims"].to_pylist(), rows["weights"]
    ):
        values = values.values.to_numpy(zero_copy_only=False).astype(np.float32)
        if values.size != math.prod(dims) or not np.isfinite(values).all():
            raise InputError(f"tensor {name} does not hold {dims} finite numbers")
        tensors[name] = values.reshape(dims)
    return tensors
