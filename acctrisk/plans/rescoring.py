"""Daily incremental scoring job: apply new deliveries, rescore the candidates whose neighbourhood grew, and submit.

The store holds each account's window of latest events, its earliest event and its score. The job builds no export and
does no fitting. Transfers are stored by date only: on a busy day, new links involve too many parties for point
lookups, so their transfers are read in a single scan.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, inline, min_by, struct

from acctrisk.model.classifier import RiskModel, tensors_to_dataframe
from acctrisk.operators import watched
from acctrisk.operators.events import select_scoring_accounts, time_order
from acctrisk.operators.joins import lookup
from acctrisk.operators.lists import union_list_entries, get_listed_accounts
from acctrisk.operators.sequences import encode_packed, pack_windows
from acctrisk.operators.transfers import filter_by_parties, validate_amounts
from acctrisk.plans.increments import SORTED_BY, Increment, absorb
from acctrisk.plans.ledger import pending_deliveries
from acctrisk.plans.submissions import new_run_timestamp, submit
from acctrisk.session import run_concurrently, create_small_table
from acctrisk.sources.store import TableStore, table_print
from acctrisk.workspace import materialize

_FIRST_EVENT_COLUMNS = [*watched.EVENT_TIME_COLUMNS, "label"]


def rescore(
    model: RiskModel,
    transfers: DataFrame,
    alerts: DataFrame,
    roster: DataFrame,
    top_n: int,
    output: str,
    runs: int = 1,
) -> DataFrame:
    """Apply pending deliveries to ``output`` in ``runs`` batches, and return the submission with ``updated_day``.

    Each batch writes both submission files, flagging ``top_n`` accounts, and commits once. ``updated_day`` is the day
    of the last delivery that added an event to the account. The lists and the model must not change between calls.
    A non-numeric amount in any pending delivery fails the job before anything is written.
    """
    store = TableStore(
        transfers.sparkSession, f"{output}/tables", SORTED_BY | {"accounts": "acct"}
    )
    pending = list(pending_deliveries(transfers, store, runs))
    if pending:
        validate_amounts(
            reduce(DataFrame.union, (deliveries for deliveries, _ in pending))
        )
    model_tables = model.features.table, tensors_to_dataframe(
        store.spark, model.weights
    )
    store.pin(
        lists=[*map(table_print, (alerts, roster))],
        model=[*map(table_print, model_tables), model.length, top_n],
    )
    entries = get_listed_accounts(union_list_entries(alerts, roster))
    empty_scores = create_small_table(
        store.spark, [], "acct string, updated_day int, probability double"
    )

    def submit_scores(scores: DataFrame, stamp: str) -> DataFrame:
        scores = materialize(scores.dropna(subset="probability"))
        submission = submit(scores, roster, top_n, output, stamp)
        return lookup(submission, scores.drop("probability"), "acct", "left").select(
            *submission.columns, "updated_day"
        )

    for deliveries, progress in pending:
        updated_accounts = _update_accounts(
            store, absorb(store, deliveries, entries, keep_sides=False), model.length
        )
        new_scores = store.upsert(
            "scores", _score_accounts(model, updated_accounts), ["acct"]
        )
        scores = (
            store.read("scores", like=empty_scores)
            .join(new_scores, "acct", "left_anti")
            .unionByName(new_scores)
        )
        store.replace(
            "submission",
            submit_scores(
                scores, f"{new_run_timestamp()}_day{progress['load_days'][-1]}"
            ),
        )
        store.commit(**progress)
    return (
        store.read("submission")
        if "submission" in store
        else submit_scores(empty_scores, new_run_timestamp())
    )


def _update_accounts(
    store: TableStore, increments: list[Increment], length: int
) -> DataFrame:
    """Upsert and return the accounts that received an event with a valid date and time."""

    def build_updates(increment: Increment) -> tuple[DataFrame, DataFrame]:
        watches = watched.label_watches(increment.watches)
        activity = watched.build_party_activity(
            filter_by_parties(increment.sides, watches, strays=True), "first_load_day"
        )
        watch_activity = watched.join_party_activity(
            activity, watches, length, F.max("first_load_day").alias("delivered_on")
        )
        updated_day = greatest("delivered_on", "linked_on").alias("updated_day")
        return watch_activity.select(
            "acct", *_FIRST_EVENT_COLUMNS, updated_day
        ), watched.get_recent_events(watch_activity, length)

    first_events, events = (
        reduce(DataFrame.union, dfs)
        for dfs in zip(*run_concurrently(store.spark, build_updates, increments))
    )
    if "accounts" in store:
        first_events = materialize(_aggregate_first_events(first_events))
        existing = store.fetch("accounts", first_events.select("acct"))
        first_events = first_events.unionByName(existing.drop("window"))
        events = events.unionByName(
            existing.select("acct", inline("window")).drop("slot")
        )
    windows = pack_windows(watched.get_latest_windows(events, length))
    accounts = materialize(_aggregate_first_events(first_events)).join(
        windows.hint("merge"), "acct"
    )
    return store.upsert(
        "accounts", accounts.sortWithinPartitions("acct"), ["acct"], in_order=True
    )


def _aggregate_first_events(first_events: DataFrame) -> DataFrame:
    earliest = min_by(struct(_FIRST_EVENT_COLUMNS), struct(*time_order()))
    last_update = F.max("updated_day").alias("updated_day")
    return first_events.groupBy("acct").agg(
        *(earliest[name].alias(name) for name in _FIRST_EVENT_COLUMNS), last_update
    )


def _score_accounts(model: RiskModel, accounts: DataFrame) -> DataFrame:
    """Score the candidates among ``accounts``.

    A late-arriving event can change a candidate's label to 1, so those accounts get a row too, with a null probability.
    """
    sequences = encode_packed(
        select_scoring_accounts(accounts).select("acct", "window"), model.features
    )
    scored = model.score(sequences, in_place=True).select("acct", "probability")
    return accounts.select("acct", "updated_day").join(scored, "acct", "left")
