"""Synthetic test tables. All accounts and amounts are fictional, and malformed values are intentional."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from acctrisk.model import network, tasks
from acctrisk.schema import EVENT_COLUMNS, FEATURE_GROUPS, FLAGS, TRANSFER_COLUMNS

HUB_ACCOUNT = "hub"
# The last two IDs sort differently by code point than by UTF-16 code unit.
ACCOUNTS = [f"a{number:02}" for number in range(24)] + [
    "A01",
    "a01 ",
    "",
    "NA",
    "ｚ",
    "\U0001f600",
]
COLUMN_VALUES = {
    "from_acct_type": ["01", "02", "1", None],
    "to_acct_type": ["01", "03", "UNK", None],
    "is_self_txn": ["N", "Y", "y", "N ", None],
    "txn_amt": [
        "100",
        "100.0",
        "1e2",
        " 100 ",
        "+7",
        "-0",
        "0",
        ".5",
        "5.",
        "-30",
        "2500000",
        None,
    ],
    "txn_date": [
        "1",
        "2",
        "2.0",
        "3.5",
        " 31",
        "-1.5",
        "60",
        "61",
        "120.9",
        "121",
        "1e30",
        "9d",
        "",
        None,
    ],
    "txn_time": [
        "09:05:00",
        "9:05:00",
        "9:5:0",
        "21:05:00",
        "21:05:00.25",
        "25:10:00",
        "00:00:00",
        "10:60:00",
        None,
    ],
    "currency_type": ["TWD", "TWD", "twd", "台幣", "UNK", None],
    "channel_type": ["03", "3", 'kiosk "b"', "a,b", "back\\", None],
}
INVALID_AMOUNTS = ["1,250", "NaN", "1e999", "５"]


def transfers(rng: random.Random) -> list[dict]:
    """Generate skewed transfers, with about a third of the base rows paying the hub account.

    Some rows are duplicated with a resampled load day and a differently formatted amount.
    """
    rows = []
    for _ in range(170):
        payer = rng.choice([*ACCOUNTS, HUB_ACCOUNT, HUB_ACCOUNT, None])
        payee = (
            HUB_ACCOUNT
            if rng.random() < 1 / 3
            else rng.choice([*ACCOUNTS, payer, None])
        )
        rows.append(
            _sample_column_values(rng)
            | {"from_acct": payer, "to_acct": payee, "load_day": rng.randint(1, 7)}
        )
    duplicates = [row | {"load_day": rng.randint(1, 9)} for row in rows[:30]]
    duplicates = [
        row | {"txn_amt": row["txn_amt"] and f" {row['txn_amt']}"} for row in duplicates
    ]
    return rows + duplicates + [rows[40]] * 60


def write_tables(folder: Path, seed: int = 7) -> None:
    """Generate every test table and write each one to a Parquet file in `folder`."""
    rng = random.Random(seed)

    def write(name: str, rows: list[dict], **types: pa.DataType) -> None:
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), pa.schema(types)),
            folder / f"{name}.parquet",
        )

    string = pa.string()
    int32 = pa.int32()
    int64 = pa.int64()
    float64 = pa.float64()
    alerted = ACCOUNTS[:10] + ACCOUNTS[-2:]
    candidates = ACCOUNTS[8:-1] + [HUB_ACCOUNT]
    write(
        "transfers",
        transfers(rng),
        **dict.fromkeys(TRANSFER_COLUMNS, string),
        load_day=int32,
    )
    write(
        "alert_accounts",
        [{"acct": acct} for acct in [*alerted, "a01", "a01", None, None, "idle"]],
        acct=string,
    )
    entries = [*candidates, *["a12"] * 12, None, "unheard of"]
    roster = [
        {"ord": 3 * index, "acct": acct}
        for index, acct in enumerate(rng.sample(entries, len(entries)))
    ]
    write("roster", roster, ord=int64, acct=string)

    for name, accounts, size in (
        ("alert_events", alerted, 200),
        ("candidate_events", candidates + [HUB_ACCOUNT] * 20, 600),
    ):
        rows = [
            _sample_column_values(rng)
            | {
                "line_no": 2 * line,
                "flag": rng.choice(FLAGS),
                "acct": rng.choice([*accounts, None]),
            }
            for line in range(size)
        ]
        for row, amount in zip(rows, INVALID_AMOUNTS * 4):
            row["txn_amt"] = amount
        duplicates = [row | {"line_no": row["line_no"] + 1} for row in rows[:20]]
        write(
            name,
            rows + duplicates,
            line_no=int64,
            **dict.fromkeys(EVENT_COLUMNS, string),
        )

    run_configs = [
        (1, 5, 3, 100, list(FEATURE_GROUPS)),
        (2, 2, 1, 3, ["flag", "no such group", "flag", "is_self_txn"]),
        (3, 5, 9, 1, ["txn_amt"]),
        (4, 1, 2000, 7, []),
        (5, 9, 4, 1200, ["txn_hour", "txn_amt"]),
    ]
    runs = [
        {
            "run_id": run_id,
            "run_timestamp": f"2031010{day}_120000",
            "n_to_predict_positive": n_positive,
            "max_sequence_length": max_length,
            "epochs": 9 - run_id,
            "early_stopping_patience": 1 + run_id % 3,
            "feature_groups": groups,
            "pos_weight": None if run_id == 2 else 2.5,
        }
        | {
            "lstm_units": 8,
            "batch_size": 16,
            "dropout_rate": 1 / 3,
            "learning_rate": 1e-5,
            "validation_split": 0.15,
        }
        for run_id, day, n_positive, max_length, groups in run_configs
    ]
    int_columns = [
        "n_to_predict_positive",
        "max_sequence_length",
        "epochs",
        "early_stopping_patience",
    ]
    int_columns = [*int_columns, "lstm_units", "batch_size"]
    float_columns = ["dropout_rate", "learning_rate", "validation_split"]
    config_types = dict.fromkeys(int_columns, int32) | {
        "feature_groups": pa.list_(string),
        "pos_weight": float64,
    }
    write(
        "training_runs",
        runs,
        run_id=int64,
        run_timestamp=string,
        **config_types,
        **dict.fromkeys(float_columns, float64),
    )

    def sample_logit() -> float | None:
        return rng.choice(
            [
                0.0,
                -0.0,
                0.5,
                0.5,
                900.0,
                -900.0,
                None,
                *(rng.gauss(0, 2) for _ in range(4)),
            ]
        )

    validation = [
        dict(
            run_id=run_id,
            epoch=epoch,
            acct=acct,
            label=int(epoch != run_id and acct in alerted),
            logit=sample_logit(),
        )
        for run_id in (1, 2, 3, 4, 8)
        for epoch in (1, 2, 3, 5, 6, 7, 9)
        for acct in (
            ACCOUNTS + [f"more{i}" for i in range(150)]
            if run_id == 3
            else ACCOUNTS[5:15]
        )
    ]
    validation += validation[::9]
    write(
        "validation_logits",
        validation,
        run_id=int64,
        epoch=int32,
        acct=string,
        label=int32,
        logit=float64,
    )
    extra_accounts = [f"more{i}" for i in range(150)]
    accounts_by_run = {
        1: ACCOUNTS,
        2: ["alone"],
        3: ACCOUNTS[4:] + extra_accounts,
        4: ACCOUNTS[::2],
        8: ACCOUNTS,
    }
    scores = [
        {
            "run_id": run_id,
            "acct": acct,
            "logit": 1.0 if run_id == 2 else sample_logit(),
        }
        for run_id in accounts_by_run
        for acct in accounts_by_run[run_id]
    ]
    write(
        "candidate_logits",
        scores + scores[::5],
        run_id=int64,
        acct=string,
        logit=float64,
    )

    known_categories = [
        (name, value)
        for name, values in COLUMN_VALUES.items()
        if name in FEATURE_GROUPS[1:]
        for value in dict.fromkeys(values[1:])
    ]
    known_categories += [
        ("flag", "FROM"),
        ("flag", "TO"),
        ("txn_hour", "9"),
        ("txn_hour", "21"),
        ("txn_hour", "never"),
    ]
    features = [{"source_column": "txn_amt", "amount_mean": 50.0, "amount_std": 80.0}]
    features += [
        {"source_column": name, "category": value} for name, value in known_categories
    ]
    features = [row | {"feature_index": index} for index, row in enumerate(features)]
    scaler_types = {"amount_mean": float64, "amount_std": float64}
    write(
        "saved_features",
        features,
        feature_index=int64,
        source_column=string,
        category=string,
        **scaler_types,
    )
    weights = {
        name: 3 * tensor
        for name, tensor in network.init_weights(len(features), 6, seed).items()
    }
    pq.write_table(
        pa.table(tasks.tensors_to_batch(weights)), folder / "saved_weights.parquet"
    )

    reviewed_accounts = [*ACCOUNTS, *[HUB_ACCOUNT] * 15, "unheard of", None]
    review_days = [2, 30, 31, 60, 61, 100, 121, 150, None]
    outcomes = ["alerted", "alerted", "cleared", "cleared", "pending", "Alerted", None]
    options = {
        "acct": reviewed_accounts,
        "review_day": review_days,
        "outcome": outcomes,
    }
    reviews = [
        {"review_id": 2 * n}
        | {name: rng.choice(values) for name, values in options.items()}
        for n in range(130)
    ]
    write(
        "account_reviews",
        reviews,
        review_id=int64,
        acct=string,
        review_day=int32,
        outcome=string,
    )


def _sample_column_values(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in COLUMN_VALUES.items()}
