"""Model scoring and training queries.

Training queries run until early stopping or the epoch limit. Override ``settings`` for a quick trial.
"""

from pyspark.sql import DataFrame, SparkSession

from acctrisk.model import baseline, experiments, scoring
from acctrisk.model.classifier import RiskModel
from acctrisk.operators.reviews import lead_times
from acctrisk.plans import ranking, releases
from acctrisk.plans.rescoring import rescore
from acctrisk.plans.submissions import submit_with_model
from acctrisk.queries.loading import BACKLOG_RUNS
from acctrisk.queries.tables import Tables
from acctrisk.settings import DEFAULTS, Settings
from acctrisk.workspace import new_scratch_path

PERIOD_ENDS = (30, 60, 90, 120)
PRECEDENTS = 5


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account with the saved model."""
    return scoring.score_accounts(
        RiskModel.load(spark, data_dir), Tables(spark, data_dir).events
    ).drop("logit")


def risk_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved model at the end of each 30-day period."""
    model = RiskModel.load(spark, data_dir)
    return scoring.score_history(
        model, Tables(spark, data_dir).events, PERIOD_ENDS
    ).drop("logit")


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days before its alert the saved model would have flagged each alerted account."""
    history_df = risk_score_history(spark, data_dir)
    return lead_times(
        history_df, Tables(spark, data_dir).reviews, DEFAULTS.n_to_predict_positive
    )


def rescore_on_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transfers incrementally, rescoring with the saved model, and return the final submission."""
    tables = Tables(spark, data_dir)
    model = RiskModel.load(spark, data_dir)
    output_dir = new_scratch_path(spark, "rescoring")
    top_n = DEFAULTS.n_to_predict_positive
    return rescore(
        model,
        tables.transfers,
        tables.alerts,
        tables.roster,
        top_n,
        output_dir,
        BACKLOG_RUNS,
    )


def explain_flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each flagged account's score when one feature group is masked."""
    model = RiskModel.load(spark, data_dir)
    return scoring.explain_flags(
        model, Tables(spark, data_dir).events, DEFAULTS.n_to_predict_positive
    )


def similar_alerted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved model to find the five alerted accounts with histories most similar to each candidate's."""
    return scoring.precedents(
        RiskModel.load(spark, data_dir), Tables(spark, data_dir).events, PRECEDENTS
    )


def saved_model_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidates with the saved model, flag the riskiest and write the submission."""
    tables = Tables(spark, data_dir)
    model = RiskModel.load(spark, data_dir)
    output_dir = new_scratch_path(spark, "scoring")
    return submit_with_model(
        model, tables.events, tables.roster, DEFAULTS.n_to_predict_positive, output_dir
    )


def train_sequence_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and save a classifier, and show its losses and validation AUC per epoch."""
    return ranking.train_classifier(
        Tables(spark, data_dir).events, new_scratch_path(spark, "training"), settings
    ).history()


def pre_alert_training(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and score using only the events before each account's alert."""
    tables = Tables(spark, data_dir)
    return ranking.train_before_alerts(
        tables.events, tables.reviews, new_scratch_path(spark, "training"), settings
    )


def risk_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on both exports, score the candidates, flag the riskiest and write the submission."""
    tables = Tables(spark, data_dir)
    return ranking.rank_candidates(
        tables.events, tables.roster, new_scratch_path(spark, "ranking"), settings
    )


def transfers_to_submission(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the end-to-end pipeline from raw transfers and account lists to a trained model and submission."""
    input_paths = map(
        Tables(spark, data_dir).path, ("transfers", "alert_accounts", "roster")
    )
    return ranking.transfers_to_submission(
        spark, *input_paths, new_scratch_path(spark, "run"), settings
    )


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every account with a model trained on the other cross-validation folds."""
    return experiments.out_of_fold_scores(
        Tables(spark, data_dir).events, settings, new_scratch_path(spark, "folds")
    )


def fine_tune_saved_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fine-tune the saved model on current events, and compare its scores before and after."""
    model = RiskModel.load(spark, data_dir)
    return experiments.fine_tune(
        model,
        Tables(spark, data_dir).events,
        settings,
        new_scratch_path(spark, "tuning"),
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Retrain on review outcomes, and promote the new model only if it outperforms the saved one on held-out accounts."""
    tables = Tables(spark, data_dir)
    return releases.retrain_and_promote(
        tables.events,
        tables.reviews,
        data_dir,
        new_scratch_path(spark, "models"),
        settings,
    )


def order_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account with a logistic regression that ignores the order of events."""
    return baseline.score_baseline(Tables(spark, data_dir).events, DEFAULTS)


def feature_group_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Retrain without each feature group in turn to measure its importance."""
    return experiments.feature_group_ablation(
        Tables(spark, data_dir).events, settings, new_scratch_path(spark, "ablation")
    )


def hyperparameter_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the best model by random search over sequence length, model size, dropout, batch size and learning rate."""
    trials = experiments.random_trials(settings, experiments.SEARCH_TRIALS)
    return experiments.hyperparameter_search(
        Tables(spark, data_dir).events, trials, new_scratch_path(spark, "search")
    )
