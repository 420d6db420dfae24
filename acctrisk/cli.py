"""Rank bank accounts by fraud risk from their transfers.

Each subcommand is implemented by a function below, whose parameters define its command-line options.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql.functions import lit

from acctrisk.errors import InputError
from acctrisk.model import experiments
from acctrisk.model.baseline import score_baseline
from acctrisk.operators.events import union_labelled
from acctrisk.operators.lists import tag_list_entries, union_list_entries
from acctrisk.operators.reviews import alert_days
from acctrisk.plans import datasets, ranking, releases, rescoring
from acctrisk.plans.export import export_neighbourhoods
from acctrisk.plans.ingest import ingest_files
from acctrisk.plans.latest_scores import merge_runs
from acctrisk.plans.ledger import update_ledger
from acctrisk.plans.stored_exports import StoredExports
from acctrisk.plans.submissions import submit_recorded_runs, submit_with_model
from acctrisk.queries.catalogue import QUERIES
from acctrisk.queries.tables import Tables
from acctrisk.schema import ALERT, FEATURE_GROUPS
from acctrisk.session import get_session
from acctrisk.settings import Settings
from acctrisk.sources import inputs
from acctrisk.sources.layouts import LAYOUTS_BY_FILE_KIND
from acctrisk.streaming import events as event_streams
from acctrisk.streaming import transfers as transfer_streams
from acctrisk.streaming.inbox import load_files
from acctrisk.streaming.runner import read_stream
from acctrisk.workspace import scratch_scope, write_table


def export(transfers, alerts, roster, output):
    """Export the transfers within two hops of every listed account."""
    export_neighbourhoods(transfers, alerts, roster, output)


def rank(alert_events, candidate_events, roster, output, stamp, settings):
    """Train on the two exports, score the candidates and write the submission."""
    ranking.rank_candidates(
        datasets.clean_and_report(alert_events, candidate_events),
        roster,
        output,
        settings,
        stamp,
    )


def run(spark, transfers_path, alerts_path, roster_path, output, settings):
    """Export and rank in one restartable run."""
    ranking.transfers_to_submission(
        spark, transfers_path, alerts_path, roster_path, output, settings
    )


def score(
    model, alert_events, candidate_events, roster, output, stamp, n_to_predict_positive
):
    """Score the candidates with a saved model and write the submission."""
    events = datasets.clean_and_report(alert_events, candidate_events)
    submit_with_model(model, events, roster, n_to_predict_positive, output, stamp)


def sequences(alert_events, candidate_events, output, settings):
    """Write labelled, encoded sequences from the two exports."""
    datasets.events_to_sequences(alert_events, candidate_events, output, settings)


def raw_sequences(transfers, alerts, roster, output, settings):
    """Write labelled, encoded sequences directly from raw transfers."""
    datasets.transfers_to_sequences(transfers, alerts, roster, output, settings)


def train(alert_events, candidate_events, output, settings):
    """Train and save a model, resuming if the output folder contains completed epochs."""
    ranking.train_classifier(
        datasets.clean_and_report(alert_events, candidate_events), output, settings
    )


def train_before_alerts(alert_events, candidate_events, reviews, output, settings):
    """Train and score using only the events before each account's alert."""
    events = datasets.clean_and_report(alert_events, candidate_events)
    write_table(
        ranking.train_before_alerts(events, reviews, output, settings),
        f"{output}/scores",
        replace=True,
    )


def fine_tune(model, alert_events, candidate_events, output, settings):
    """Fine-tune a saved model and save the result as a new model."""
    scores = experiments.fine_tune(
        model,
        datasets.clean_and_report(alert_events, candidate_events),
        settings,
        output,
    )
    write_table(scores, f"{output}/scores", replace=True)


def release(model_path, alert_events, candidate_events, reviews, output, settings):
    """Retrain on review outcomes and promote the new model if it is better. Use the output folder as --model."""
    events = datasets.clean_and_report(alert_events, candidate_events)
    releases.retrain_and_promote(events, reviews, model_path, output, settings)


def out_of_fold(alert_events, candidate_events, output, settings):
    """Score every account with a model trained on the other folds."""
    scores = experiments.out_of_fold_scores(
        datasets.clean_and_report(alert_events, candidate_events), settings, output
    )
    write_table(scores, f"{output}/scores", replace=True)


def ablate(alert_events, candidate_events, output, settings):
    """Retrain without each feature group in turn."""
    events = datasets.clean_and_report(alert_events, candidate_events)
    scores = experiments.feature_group_ablation(events, settings, output)
    write_table(scores, f"{output}/scores", replace=True)


def baseline(alert_events, candidate_events, output, settings):
    """Score every account with a logistic regression that ignores event order, and report its validation AUC."""
    scores = score_baseline(
        datasets.clean_and_report(alert_events, candidate_events), settings
    )
    write_table(scores, f"{output}/scores", replace=True)


def search(alert_events, candidate_events, output, trials, settings):
    """Run a random hyperparameter search and keep the best model."""
    events = datasets.clean_and_report(alert_events, candidate_events)
    experiments.hyperparameter_search(
        events, experiments.random_trials(settings, trials), output
    ).show(trials)


def ingest(inbox, kind, output):
    """Load inbox files of the given kind into a table and list the rejected files."""
    ingest_files(inbox, kind, output)


def ledger(transfers, output, runs):
    """Merge new deliveries into the ledger."""
    update_ledger(transfers, output, runs)


def refresh(transfers, alerts, roster, output, runs):
    """Incrementally update the stored exports with new deliveries."""
    StoredExports.for_lists(alerts, roster, output).refresh(transfers, runs)


def delist(spark, alerts, output):
    """Remove alerted accounts from the roster of the stored exports."""
    StoredExports(spark, output).delist(alerts).show()


def enlist(spark, reviews, output, runs):
    """Add accounts flagged by reviews to the alert list of the stored exports."""
    StoredExports(spark, output).enlist(alert_days(reviews), runs)


def expire(spark, cutoff_day, output):
    """Purge expired transfers from the stored exports, along with rows linked only through them."""
    StoredExports(spark, output).expire(cutoff_day)


def rescore(model, transfers, alerts, roster, output, runs, n_to_predict_positive):
    """Apply new deliveries, rescore the affected candidates and write the submission."""
    rescoring.rescore(
        model, transfers, alerts, roster, n_to_predict_positive, output, runs
    )


def resubmit(spark, data, output):
    """Write the submission files of every recorded run from its logged scores."""
    tables = Tables(spark, data)
    submit_recorded_runs(tables.run_scores, tables.roster, output)


def merge_scores(spark, data, output):
    """Merge recorded runs into the table of each account's latest score."""
    merge_runs(Tables(spark, data).run_scores, output)


def watch_inbox(spark, inbox_path, output, every):
    """Load inbox files as they arrive."""
    load_files(read_stream(spark, inbox_path)).start(output, every).awaitTermination()


def watch_transfers(spark, transfers_path, alerts, roster, output, every):
    """Store each transfer of a listed account as it arrives."""
    job = transfer_streams.direct_transfers(
        read_stream(spark, transfers_path), union_list_entries(alerts, roster)
    )
    job.start(output, every).awaitTermination()


def watch_activity(spark, transfers_path, alerts, roster, output, every):
    """Update the listed accounts' daily totals from the transfer stream."""
    job = transfer_streams.daily_activity(
        read_stream(spark, transfers_path), union_list_entries(alerts, roster)
    )
    job.start(output, every).awaitTermination()


def watch_second_hops(spark, transfers_path, alerts, output, every):
    """Update the alerted accounts' second-hop counts from the transfer stream."""
    job = transfer_streams.second_hops(
        read_stream(spark, transfers_path), tag_list_entries(alerts, ALERT)
    )
    job.start(output, every).awaitTermination()


def watch_windows(
    spark, alert_events_path, candidate_events_path, output, max_sequence_length, every
):
    """Update each account's most recent events from the event streams."""
    events = union_labelled(
        read_stream(spark, alert_events_path), read_stream(spark, candidate_events_path)
    )
    event_streams.build_last_events_job(events, max_sequence_length).start(
        output, every
    ).awaitTermination()


def watch_scores(spark, model, candidate_events_path, output, every):
    """Rescore candidates as their events arrive."""
    events = read_stream(spark, candidate_events_path).withColumn("label", lit(0))
    event_streams.build_risk_scores_job(events, model).start(
        output, every
    ).awaitTermination()


def query(spark, name, data, save_to, settings):
    """Run a predefined query on a folder of tables. The settings apply to queries that train a neural network."""
    query_fn = QUERIES[name]
    result = (
        query_fn(spark, data, settings)
        if "settings" in _parameters(query_fn)
        else query_fn(spark, data)
    )
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show()


_COMMANDS = (
    *(export, rank, run, score, sequences, raw_sequences),
    *(
        train,
        train_before_alerts,
        fine_tune,
        release,
        out_of_fold,
        ablate,
        baseline,
        search,
    ),
    *(ingest, ledger, refresh, delist, enlist, expire, rescore, resubmit, merge_scores),
    *(
        watch_inbox,
        watch_transfers,
        watch_activity,
        watch_second_hops,
        watch_windows,
        watch_scores,
    ),
    query,
)

# These inputs are loaded before being passed to a command, unless the parameter name ends in "_path".
_INPUTS = {
    "transfers": (inputs.read_transfers, "raw transfers"),
    "alerts": (inputs.read_accounts, "the list of alerted accounts"),
    "roster": (inputs.read_roster, "the list of candidates, in output order"),
    "alert_events": (inputs.read_events, "the export for the alerted accounts"),
    "candidate_events": (inputs.read_events, "the export for the candidates"),
    "inbox": (inputs.read_inbox, "the table of raw CSV files"),
    "reviews": (inputs.read_reviews, "the table of account reviews"),
    "model": (releases.model_in_service, "the folder of a saved model, or of releases"),
}
_SETTINGS = {
    field.name: {
        "type": float if field.type is float else int,
        "default": field.default,
        "metavar": "N",
        "help": "default: %(default)s",
    }
    for field in dataclasses.fields(Settings)
}
_SETTINGS["feature_groups"].update(
    type=str, nargs="+", choices=FEATURE_GROUPS, metavar="GROUP"
)
_OPTIONS = {
    **{
        name: {"required": True, "metavar": "PATH", "help": text}
        for name, (_, text) in _INPUTS.items()
    },
    **_SETTINGS,
    "output": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the job keeps its results",
    },
    "data": {
        "required": True,
        "metavar": "FOLDER",
        "help": "a folder with each table as <name>.parquet",
    },
    "stamp": {
        "help": "names the run's files (default: the current time); give a stopped run's stamp to resume it"
    },
    "kind": {"required": True, "choices": list(LAYOUTS_BY_FILE_KIND)},
    "runs": {
        "type": int,
        "default": 1,
        "help": "commit a backlog of deliveries in this many parts",
    },
    "cutoff_day": {
        "required": True,
        "type": int,
        "metavar": "DAY",
        "help": "the last day whose transfers go",
    },
    "trials": {
        "type": int,
        "default": experiments.SEARCH_TRIALS,
        "help": "default: %(default)s",
    },
    "every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep running (default: stop when caught up)",
    },
    "name": {
        "required": True,
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "save_to": {
        "metavar": "PATH",
        "help": "write the result as Parquet instead of showing its first rows",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 if an input or setting is invalid."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(stream=sys.stdout, format="%(asctime)s %(message)s")
    logging.getLogger("acctrisk").setLevel(logging.INFO)
    spark = get_session()

    @cache
    def resolve_argument(parameter: str):
        if parameter == "spark":
            return spark
        if parameter == "settings":
            settings_kwargs = {name: options[name] for name in _SETTINGS}
            return Settings(
                **settings_kwargs
                | {"feature_groups": tuple(settings_kwargs["feature_groups"])}
            )
        if parameter in ("alert_events", "candidate_events"):
            groups = (
                resolve_argument("model").features.groups
                if "model" in options
                else options["feature_groups"]
            )
            return inputs.read_events(spark, options[parameter], groups)
        if parameter in _INPUTS:
            return _INPUTS[parameter][0](spark, options[parameter])
        return options[parameter.removesuffix("_path")]

    try:
        with scratch_scope(spark):
            options["command"](*map(resolve_argument, _parameters(options["command"])))
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _parameters(command: Callable) -> list[str]:
    return list(inspect.signature(command).parameters)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("acctrisk", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for parameter in _parameters(command):
            for name in {"spark": (), "settings": _SETTINGS}.get(
                parameter, [parameter.removesuffix("_path")]
            ):
                sub.add_argument("--" + name.replace("_", "-"), **_OPTIONS[name])
    return parser
