"""Tests for CSV reading and writing. All file contents are synthetic, and malformed input is intentional."""

import random

import pytest
from pyspark.sql.functions import col, lit

from acctrisk.errors import InputError
from acctrisk.operators.transfers import deduplicate_transfers
from acctrisk.plans.submissions import (
    ROWS_PER_FILE_KEY,
    submit_recorded_runs,
    write_submission_file,
)
from acctrisk.queries.tables import Tables
from acctrisk.schema import EVENT_COLUMNS, TRANSFER_COLUMNS
from acctrisk.sources import inbox, inputs
from acctrisk.sources.csv_files import read_csv, write_csv
from tests.support import assert_rows_equal, read_csv_parts, collect_rows, table

# In Big5, the trailing byte of each of these three characters is 0x5C, an ASCII backslash.
CHINESE_TEXT = "許功蓋"


def write_files(directory, **files):
    for name, content in files.items():
        (directory / f"{name.replace('_', ' ')}.csv").write_bytes(content)
    return str(directory)


def test_reads_files_with_mixed_encodings_columns_and_line_endings(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        a=f"帳戶,memo\n01,{CHINESE_TEXT}\n".encode(),
        b_copy=f"\N{BYTE ORDER MARK}memo,帳戶\r\n{CHINESE_TEXT},02\r\n\r\nNA,03".encode(),
        c=f'帳戶,memo\n04,"{CHINESE_TEXT}"\n05\n'.encode("big5"),
        d=f'\n帳戶,memo\n06,"{CHINESE_TEXT}\nsaid ""so"", twice"\n07,""\n'.encode(
            "big5"
        ),
        e='\N{BYTE ORDER MARK}"帳戶",memo,memo\r\n08,"two\nlines",ignored\r\n09, x ,\r\n'.encode(),
    )
    memos = [
        CHINESE_TEXT,
        CHINESE_TEXT,
        None,
        CHINESE_TEXT,
        None,
        f'{CHINESE_TEXT}\nsaid "so", twice',
        None,
        "two\nlines",
        " x ",
    ]
    expected = [
        (line_no, f"{line_no:02}", memo) for line_no, memo in enumerate(memos, 1)
    ]
    assert_rows_equal(
        read_csv(spark, input_dir, order_column="line").select("line", "帳戶", "memo"),
        expected,
    )


def test_preserves_row_order_across_input_partitions(at_scale, tmp_path):
    session = at_scale.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    input_dir = write_files(
        tmp_path, roster=("id\n" + "".join(f"x{n}\n" for n in range(1, 2001))).encode()
    )
    assert_rows_equal(
        inputs.read_roster(session, input_dir).select("ord", "acct"),
        [(n, f"x{n}") for n in range(1, 2001)],
    )


@pytest.mark.parametrize(
    "content, complaint",
    [
        (b"", "no header"),
        (b"name\nx\n", "missing column"),
        (b"acct\nx,y\n", "more fields"),
        (b"acct,memo\na,x,,LOST\nb,y", "more fields"),
        (b'acct\n"x\ny\n', "unclosed quote"),
        (b'acct,memo\na,6" pipe\nb,"open\nc,z\nd,z\ne,z', "unclosed quote"),
        (b"acct\rx\ry\r", "LF or CRLF"),
        ("acct\nx\n".encode("utf-16"), "neither UTF-8 nor Big5"),
        (b"acct\n\xff\xff\n", "neither UTF-8 nor Big5"),
    ],
)
def test_malformed_file_raises_input_error(spark, tmp_path, content, complaint):
    with pytest.raises(InputError, match=complaint):
        inputs.read_accounts(spark, write_files(tmp_path, alerts=content))


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    assert_rows_equal(
        read_csv(spark, write_files(tmp_path, parts=b'acct,memo\n"x",6" pipe\ny,z\n')),
        [("x", '6" pipe'), ("y", "z")],
    )


def test_literal_quote_does_not_corrupt_multiline_field(spark, tmp_path):
    df = read_csv(
        spark,
        write_files(tmp_path, parts=b'acct,memo\na,"two\nlines"\nb,6" pipe\nc,z'),
        order_column="line",
    )
    assert_rows_equal(df, [("a", "two\nlines", 1), ("b", '6" pipe', 2), ("c", "z", 3)])


def test_reader_and_inbox_audit_agree_on_valid_files_and_records(spark, tmp_path):
    rng = random.Random(3)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    tokens = ["x", "xyz", "許", '"', '"', ',"', '"\n', ",", "\n", "\r\n", "\n\n"]
    csv_texts = [
        "a,b,c\n" + "".join(rng.choices(tokens, k=rng.randint(0, 70)))
        for _ in range(60)
    ]
    files = [
        (file_id, "roster", text.encode(rng.choice(["utf-8", "big5"])))
        for file_id, text in enumerate(csv_texts)
    ]
    blocks_df = inbox.split_into_blocks(
        table(spark, "file_id long, file_kind string, file_bytes binary", files)
    )
    accepted_ids = {
        row.file_id
        for row in inbox.audit_files(blocks_df).filter("status = 'ok'").collect()
    }
    rejected_contents = [
        content for file_id, _, content in files if file_id not in accepted_ids
    ]
    assert len(accepted_ids) > 15 and len(rejected_contents) > 15

    record_blocks = [
        row.records
        for row in blocks_df.orderBy("file_id").collect()
        if row.file_id in accepted_ids
    ]
    padded_rows = (
        [field or None for field in [*row, "", ""][:3]]
        for block in record_blocks
        for row in block
    )
    expected = [(*row, line_no) for line_no, row in enumerate(padded_rows, 1)]
    input_dir = write_files(
        tmp_path,
        **{
            f"{file_id:02}": content
            for file_id, _, content in files
            if file_id in accepted_ids
        },
    )
    assert_rows_equal(read_csv(session, input_dir, order_column="line"), expected)
    for content in rejected_contents[:6]:
        with pytest.raises(InputError, match="unclosed quote|more fields"):
            read_csv(session, f"{write_files(tmp_path, refused=content)}/refused.csv")


def test_deduplication_key_includes_extra_columns(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        transfers=f"record_no,{','.join(TRANSFER_COLUMNS)}\n1,A\n2,A\n2,A\n".encode(),
    )
    assert deduplicate_transfers(inputs.read_transfers(spark, input_dir)).count() == 2


def test_only_enabled_categorical_columns_are_required(spark, tmp_path):
    input_dir = write_files(
        tmp_path, events=b"ACCT,TXN_AMT,TXN_DATE,TXN_TIME,FLAG\nA,5,1,10:00:00,TO\n"
    )
    assert_rows_equal(
        inputs.read_events(spark, input_dir, ["flag", "txn_hour"]),
        [("TO", "A", "5", "1", "10:00:00", 1)],
    )
    with pytest.raises(InputError, match="missing column.* channel_type"):
        inputs.read_events(spark, input_dir, ["flag", "channel_type"])


def test_missing_file_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="not found"):
        inputs.read_transfers(spark, str(tmp_path / "absent.csv"))


def test_headers_are_normalised(spark, tmp_path):
    header = ",".join(
        name if name == "acct" else name.upper() for name in (*EVENT_COLUMNS, "helper")
    )
    write_files(
        tmp_path,
        events=f"{header}\n".encode(),
        transfers=f"memo.1,{','.join(TRANSFER_COLUMNS)}\n".encode(),
        roster=b"b,ACCT\n1,x\n",
    )
    assert inputs.read_events(spark, f"{tmp_path}/events.csv").columns == [
        *EVENT_COLUMNS,
        "line_no",
    ]
    assert inputs.read_transfers(spark, f"{tmp_path}/transfers.csv").columns == [
        *TRANSFER_COLUMNS,
        "extra_memo_1",
    ]
    assert_rows_equal(inputs.read_roster(spark, f"{tmp_path}/roster.csv"), [("x", 1)])


def test_existing_order_column_is_used_and_validated(spark, tmp_path):
    assert_rows_equal(
        inputs.read_roster(
            spark, write_files(tmp_path, roster=b"ord,acct\n7,x\n3,y\n")
        ),
        [("x", 7), ("y", 3)],
    )
    with pytest.raises(InputError, match="ord must be a whole number"):
        inputs.read_roster(spark, write_files(tmp_path, other=b"acct\nz\n"))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    values = [
        " padded ",
        "a,b",
        'say "hi"',
        "back\\",
        "two\nlines",
        CHINESE_TEXT,
        "007",
        "#1",
        None,
    ]
    df = table(
        spark,
        "text string, place string",
        [(value, str(index)) for index, value in enumerate(values)],
    )
    write_csv(df.repartition(3), str(tmp_path / "out"))
    assert all(
        part.startswith(b"\xef\xbb\xbftext,place\n")
        for part in read_csv_parts(tmp_path / "out")
    )
    assert_rows_equal(read_csv(spark, str(tmp_path / "out")), df)


def test_preserves_roster_order_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ROWS_PER_FILE_KEY, 100)
    df = session.range(500).select(
        (-col("id")).alias("ord"), col("id").alias("acct"), lit(0).alias("label")
    )
    write_submission_file(df, "label", str(tmp_path), "stamp")
    parts = read_csv_parts(tmp_path / "submission_platform_stamp.csv")
    assert len(parts) > 1
    lines = [line for part in parts for line in part.decode().splitlines()[1:]]
    assert lines == [f"{n},0" for n in reversed(range(500))]


def test_writes_label_and_probability_files_for_each_recorded_run(
    spark, sample_dir, tmp_path
):
    tables = Tables(spark, sample_dir)
    rows = sorted(
        collect_rows(
            submit_recorded_runs(tables.run_scores, tables.roster, str(tmp_path))
        )
    )
    run_timestamps = dict(collect_rows(tables.runs.select("run_id", "run_timestamp")))
    run_ids = {row[0] for row in rows}
    assert len(list(tmp_path.iterdir())) == 2 * len(run_ids) > 0
    for run_id in run_ids:
        for name, column, index in (
            ("platform", "label", 4),
            ("probabilities", "probability", 3),
        ):
            (part,) = read_csv_parts(
                tmp_path / f"submission_{name}_{run_timestamps[run_id]}_{run_id}.csv"
            )
            header, *csv_rows = (line.split(",") for line in part.decode().splitlines())
            assert header == ["\N{BYTE ORDER MARK}acct", column]
            written_rows = [(acct or None, float(value)) for acct, value in csv_rows]
            assert written_rows == [
                (row[2], row[index]) for row in rows if row[0] == run_id
            ]
