"""Build and write the two submission files from account scores."""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame

from acctrisk.model.classifier import RiskModel
from acctrisk.model.scoring import score_candidates
from acctrisk.operators import ranking, runs
from acctrisk.session import run_concurrently
from acctrisk.sources.csv_files import write_csv
from acctrisk.workspace import materialize

log = logging.getLogger(__name__)

# Submission file names, keyed by the column written alongside the account.
FILE_NAMES = {"label": "submission_platform", "probability": "submission_probabilities"}

# A roster of up to this many rows is written as a single file, ready to submit. A larger one is split into part files.
ROWS_PER_FILE_KEY = "spark.acctrisk.rowsPerFile"
_DEFAULT_ROWS_PER_FILE = 1_000_000


def new_run_timestamp() -> str:
    """Return the current time, formatted for use in a run's file names."""
    return datetime.now().strftime("%Y%m%d_%H%M%S")


def write_submission_file(
    submission: DataFrame, column: str, output: str, stamp: str
) -> str:
    """Write ``acct`` with ``label`` or ``probability`` in roster order, and return the path."""
    path = f"{output}/{FILE_NAMES[column]}_{stamp}.csv"
    rows_per_file = int(
        submission.sparkSession.conf.get(ROWS_PER_FILE_KEY, str(_DEFAULT_ROWS_PER_FILE))
    )
    n_files = max(1, math.ceil(submission.count() / rows_per_file))
    sorted_submission = submission.repartitionByRange(
        n_files, "ord"
    ).sortWithinPartitions("ord")
    write_csv(sorted_submission.select("acct", column), path, replace=True)
    return path


def submit(
    scores: DataFrame, roster: DataFrame, top_n: int, output: str, stamp: str
) -> DataFrame:
    """Flag the ``top_n`` riskiest accounts, align ``scores`` to the roster, write both files and log a preview.

    Flagging happens first, so a scored account missing from the roster still counts towards ``top_n``.
    """
    flagged = ranking.flag_top(materialize(scores.select("acct", "probability")), top_n)
    aligned = ranking.align_to_roster(roster, flagged).select(
        "ord", "acct", "scored", "probability", "label"
    )
    submission = materialize(aligned)
    reports = {
        "scored accounts per label": ranking.label_counts(flagged),
        "first rows": ranking.roster_head(submission),
        "riskiest rows": ranking.top_risk_rows(submission),
    }
    spark = scores.sparkSession
    run_concurrently(
        spark,
        lambda column: write_submission_file(submission, column, output, stamp),
        FILE_NAMES,
    )
    for title, rows in zip(
        reports,
        run_concurrently(spark, lambda report: report.collect(), reports.values()),
    ):
        log.info("%s:%s", title, "".join(f"\n  {row.asDict()}" for row in rows))
    return submission


def submit_with_model(
    model: RiskModel,
    events: DataFrame,
    roster: DataFrame,
    top_n: int,
    output: str,
    stamp: str | None = None,
) -> DataFrame:
    """Score the candidates in cleaned ``events`` and ``submit`` the results, without fitting or training."""
    return submit(
        score_candidates(model, events),
        roster,
        top_n,
        output,
        stamp or new_run_timestamp(),
    )


def submit_recorded_runs(
    run_scores: DataFrame, roster: DataFrame, output: str
) -> DataFrame:
    """Write both files for every run with logged scores, named by run timestamp and id, and return their rows."""
    aligned = runs.build_submissions(run_scores, roster).select(
        "run_id", "ord", "acct", "probability", "label"
    )
    submissions = materialize(aligned, partition_by="run_id").select(aligned.columns)
    timestamps = runs.get_run_timestamps(run_scores)

    def write_run_file(file_key: tuple[int, str]) -> None:
        run_id, column = file_key
        write_submission_file(
            submissions.filter(submissions.run_id == run_id),
            column,
            output,
            f"{timestamps[run_id]}_{run_id}",
        )

    run_concurrently(
        roster.sparkSession,
        write_run_file,
        [(run_id, column) for run_id in timestamps for column in FILE_NAMES],
    )
    return submissions
