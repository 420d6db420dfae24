"""Queries on the validation logs of recorded runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from acctrisk.operators import metrics
from acctrisk.operators.joins import lookup
from acctrisk.queries.tables import Tables

_EPOCH = ["run_id", "epoch"]


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class-weighted validation loss per run and epoch; null if the run has no ``pos_weight``."""
    tables = Tables(spark, data_dir)
    logits_with_weights = lookup(
        tables.validation_logits,
        tables.runs.select("run_id", "pos_weight"),
        "run_id",
        "left",
    )
    return metrics.weighted_log_loss(logits_with_weights, _EPOCH, col("pos_weight"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact validation AUC of every run and epoch."""
    return metrics.roc_auc(Tables(spark, data_dir).validation_logits, _EPOCH)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guaranteed bounds on the validation AUC of every run and epoch, at most 0.01 apart."""
    return metrics.roc_auc_bounds(Tables(spark, data_dir).validation_logits, _EPOCH)


def select_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best epoch and stopping epoch under early stopping."""
    return _best_epochs(Tables(spark, data_dir))


def cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false positive rate at every threshold for each run's best epoch.

    Use this to choose how many accounts to flag.
    """
    return metrics.cutoff_curve(
        _logits_at_best_epoch(Tables(spark, data_dir)), ["run_id"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed alert rates at each run's best epoch; class weighting inflates predictions."""
    return metrics.calibration_curve(
        _logits_at_best_epoch(Tables(spark, data_dir)), ["run_id"]
    )


def _best_epochs(tables: Tables) -> DataFrame:
    return metrics.replay_early_stopping(
        metrics.roc_auc(tables.validation_logits, _EPOCH), tables.runs
    )


def _logits_at_best_epoch(tables: Tables) -> DataFrame:
    best_epochs = _best_epochs(tables).select(
        "run_id", col("best_epoch").alias("epoch")
    )
    return lookup(tables.validation_logits, best_epochs, _EPOCH, "left_semi")
