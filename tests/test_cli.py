"""End-to-end tests of the CLI jobs, from CSV input to CSV output."""

import csv
import io
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from acctrisk.cli import main
from acctrisk.sources.store import TableStore
from tests.support import read_csv_parts

FAST_TRAINING_ARGS = [
    "--epochs",
    "3",
    "--lstm-units",
    "4",
    "--max-sequence-length",
    "10",
    "--n-to-predict-positive",
    "5",
]


@pytest.fixture(scope="module")
def inputs(spark, sample_dir, tmp_path_factory):
    """Write the sample transfers (Big5) and account lists (UTF-8) to CSV and return their CLI arguments."""
    input_dir = tmp_path_factory.mktemp("inputs")
    args = []
    sources = {
        "transfers": ("transfers", "big5"),
        "alerts": ("alert_accounts", "utf-8"),
    }
    for option, (table_name, encoding) in (
        sources | {"roster": ("roster", "utf-8-sig")}
    ).items():
        pdf = pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pandas()
        pdf = pdf.sort_values("ord") if table_name == "roster" else pdf
        pdf = pdf.drop(columns=["ord", "load_day"], errors="ignore")
        pdf.to_csv(input_dir / f"{option}.csv", index=False, encoding=encoding)
        args += [f"--{option}", str(input_dir / f"{option}.csv")]
    return args


def records(output_dir: Path, pattern: str) -> list[dict]:
    (csv_dir,) = output_dir.glob(pattern)
    assert all(part.startswith(b"\xef\xbb\xbf") for part in read_csv_parts(csv_dir))
    return [
        row
        for part in read_csv_parts(csv_dir)
        for row in csv.DictReader(io.StringIO(part.decode("utf-8-sig")))
    ]


def assert_submission(output_dir: Path, roster_path: str) -> None:
    roster = [
        row["acct"]
        for row in csv.DictReader(io.StringIO(Path(roster_path).read_text("utf-8-sig")))
    ]
    labels = records(output_dir, "submission_platform_*")
    scores = records(output_dir, "submission_probabilities_*")
    assert [row["acct"] for row in labels] == [row["acct"] for row in scores] == roster
    flagged_accounts = {row["acct"] for row in labels if row["label"] == "1"}
    probabilities = {row["acct"]: float(row["probability"]) for row in scores}
    assert flagged_accounts == set(
        sorted(probabilities, key=lambda acct: (-probabilities[acct], acct))[:5]
    )


def test_export_rank_and_rescore_end_to_end(inputs, tmp_path, caplog):
    assert main(["export", *inputs, "--output", str(tmp_path)]) == 0
    input_args = [
        "--alert-events",
        f"{tmp_path}/alert_events",
        "--candidate-events",
        f"{tmp_path}/candidate_events",
    ]
    input_args += inputs[-2:]
    assert (
        main(
            [
                "rank",
                *input_args,
                "--output",
                f"{tmp_path}/ranked",
                "--stamp",
                "first",
                *FAST_TRAINING_ARGS,
            ]
        )
        == 0
    )

    assert_submission(tmp_path / "ranked", inputs[-1])
    assert [
        row["epoch"] for row in records(tmp_path / "ranked", "history_first.csv")
    ] == ["1", "2", "3"]
    (parameters,) = records(tmp_path / "ranked", "parameters_first.csv")
    assert (parameters["LSTM_UNITS"], parameters["OUTPUT_DIR"]) == (
        "4",
        f"{tmp_path}/ranked",
    )
    assert all(
        message in caplog.text
        for message in ("validation AUC", "per label", "first rows", "riskiest rows")
    )

    model_path = f"{tmp_path}/ranked/model_first"
    assert (
        main(
            [
                "score",
                "--model",
                model_path,
                *input_args,
                "--output",
                f"{tmp_path}/again",
                *FAST_TRAINING_ARGS[-2:],
            ]
        )
        == 0
    )
    assert records(tmp_path / "again", "submission_prob*") == records(
        tmp_path / "ranked", "submission_prob*"
    )


def test_missing_input_exits_with_error_and_writes_no_output(inputs, tmp_path):
    command = [
        sys.executable,
        "-m",
        "acctrisk",
        "export",
        *inputs[:-1],
        "absent.csv",
        "--output",
        f"{tmp_path}/out",
    ]
    result = subprocess.run(
        command,
        capture_output=True,
        text=True,
        cwd=Path(__file__).parents[1],
        timeout=300,
    )
    assert (result.returncode, "input not found: absent.csv" in result.stderr) == (
        1,
        True,
    )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "command, table",
    [
        ("ledger --transfers {}/transfers.parquet", "ledger"),
        (
            "watch-second-hops --transfers {0}/transfers.parquet --alerts {0}/alert_accounts.parquet",
            "second_hops",
        ),
        ("watch-inbox --inbox {}/inbox_files.parquet", "roster"),
    ],
)
def test_stateful_commands_populate_table_store(
    spark, sample_dir, tmp_path, command, table
):
    assert (
        main(
            [arg.format(sample_dir) for arg in command.split()]
            + ["--output", str(tmp_path)]
        )
        == 0
    )
    assert not TableStore(spark, str(tmp_path)).read(table).isEmpty()


def test_baseline_command_logs_metrics_and_writes_scores(
    spark, sample_dir, tmp_path, caplog
):
    input_args = [
        f"--{name}-events={sample_dir}/{name}_events.parquet"
        for name in ("alert", "candidate")
    ]
    assert main(["baseline", *input_args, "--output", str(tmp_path)]) == 0
    assert (
        "dropped as malformed" in caplog.text
        and "baseline: validation AUC" in caplog.text
    )
    assert (
        spark.read.parquet(f"{tmp_path}/scores")
        .where("probability BETWEEN 0 AND 1")
        .count()
        > 20
    )


def test_query_command_runs_named_query(spark, sample_dir, capsys):
    assert main(["query", "--name", "cleaning_counts", "--data", sample_dir]) == 0
    assert "n_malformed" in capsys.readouterr().out
