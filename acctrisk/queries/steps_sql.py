"""DuckDB SQL equivalents of the queries in ``steps``."""

from acctrisk.queries.tables_sql import (
    CATEGORY_COLUMNS_SQL,
    EVENT_CTES,
    HOP_CTES,
    LIST_CTES,
    RUN_SCORE_CTES,
    SECONDS,
    TRANSFER_COLUMNS_SQL,
    TRANSFER_CTES,
    encoded_events_sql,
    feature_state_sql,
    number,
    sigmoid,
)
from acctrisk.schema import CATEGORY_COLUMNS, EVENT_COLUMNS

_RAW_COLUMNS = f"line_no, {', '.join(EVENT_COLUMNS)}, label"
_VECTOR = (
    "[amount_z::FLOAT] || [list_contains(ones, i)::FLOAT FOR i IN range(1, width)]"
)
_FITTED_STATE_CTES = f"{EVENT_CTES}, state AS ({feature_state_sql('cleaned')})"
_LATEST_FEATURE_GROUPS = "(SELECT feature_groups FROM training_runs ORDER BY run_timestamp DESC, run_id DESC LIMIT 1)"

NUMBER_SEEDS = (
    f"WITH {LIST_CTES} SELECT acct, group_p FROM numbered WHERE list_name = 'candidate'"
)

SEED_SEMI_JOIN = f"""
SELECT 'payer' AS side, {TRANSFER_COLUMNS_SQL} FROM transfers WHERE from_acct IN (SELECT acct FROM alert_accounts)
UNION ALL SELECT 'payee', {TRANSFER_COLUMNS_SQL} FROM transfers WHERE to_acct IN (SELECT acct FROM alert_accounts)"""

UNION_HOPS = (
    f"WITH {HOP_CTES} SELECT list_name, acct, flag, {TRANSFER_COLUMNS_SQL} FROM hops"
)
HOP_FROM = f"{UNION_HOPS} WHERE flag = 'FROM'"
HOP_TO = f"{UNION_HOPS} WHERE flag = 'TO'"
HOP_NEXT_LEVEL = f"{UNION_HOPS} WHERE flag = 'NEXT_LEVEL'"
HOP_BEFORE_LEVEL = f"{UNION_HOPS} WHERE flag = 'BEFORE_LEVEL'"

ATTACH_SEED_ACCOUNT = f"WITH {HOP_CTES} SELECT group_p, acct, flag, {TRANSFER_COLUMNS_SQL} FROM hops WHERE list_name = 'candidate'"

EXPORT_PROJECTION = f"""
WITH {HOP_CTES}
SELECT {", ".join(f"{name} AS {name.upper()}" for name in EVENT_COLUMNS)} FROM hops WHERE list_name = 'alert'"""

CSV_SINK_BOM = f"""
SELECT {", ".join(f"nullif({name}, '') AS {name.upper()}" for name in EVENT_COLUMNS)} FROM candidate_events"""

UNION_LABELLED = f"WITH {EVENT_CTES} SELECT {_RAW_COLUMNS} FROM raw"

DROP_MISSING_TIME = (
    f"{UNION_LABELLED} WHERE txn_date IS NOT NULL AND txn_time IS NOT NULL"
)

DROP_MALFORMED_TIME = f"""
WITH {EVENT_CTES}
SELECT {_RAW_COLUMNS}, txn_day, seconds
FROM raw JOIN (SELECT label, line_no, txn_day, seconds FROM cleaned) USING (label, line_no)"""

TO_NUMBER_STRICT = f"WITH {TRANSFER_CTES} SELECT {TRANSFER_COLUMNS_SQL} FROM parsed"

TO_NUMBER_LENIENT = f"""
WITH {EVENT_CTES} SELECT label, line_no, {number("txn_date")} AS txn_day, {number("txn_amt")} AS amount FROM raw"""

PARSE_TIME_OF_DAY = (
    f"WITH {EVENT_CTES} SELECT label, line_no, txn_time, {SECONDS} AS seconds FROM raw"
)

EXTRACT_HOUR = f"WITH {EVENT_CTES} SELECT label, line_no, txn_hour FROM cleaned"

FILL_NUMERIC = f"WITH {EVENT_CTES} SELECT label, line_no, txn_amt, coalesce({number('txn_amt')}, 0) AS amount FROM raw"

FILL_CATEGORICAL = (
    f"WITH {EVENT_CTES} SELECT label, line_no, {CATEGORY_COLUMNS_SQL} FROM cleaned"
)

CHRONOLOGICAL_ORDER = (
    f"WITH {EVENT_CTES} SELECT label, line_no, acct, txn_day, seconds, pos FROM history"
)

ACCOUNT_LABEL = f"WITH {EVENT_CTES} SELECT acct, label FROM labelled"

SCORING_POPULATION = f"WITH {EVENT_CTES} SELECT acct FROM labelled WHERE label = 0"

SELECT_FEATURE_GROUPS = (
    f"WITH {EVENT_CTES} {feature_state_sql('cleaned', _LATEST_FEATURE_GROUPS)}"
)

STANDARDIZE = f"WITH {_FITTED_STATE_CTES} SELECT label, line_no, amount, amount_z FROM ({encoded_events_sql('cleaned', 'state')})"

ONE_HOT = f"""
WITH {EVENT_CTES}, state AS ({feature_state_sql("cleaned", str(list(CATEGORY_COLUMNS)))})
SELECT label, line_no, ones FROM ({encoded_events_sql("cleaned", "state")})"""

ASSEMBLE_FEATURES = f"""
WITH {_FITTED_STATE_CTES}
SELECT label, line_no, {_VECTOR} AS features
FROM (SELECT *, (SELECT count(*) FROM state) AS width FROM ({encoded_events_sql("cleaned", "state")}))"""

TRUNCATE_SEQUENCES = f"""
WITH {EVENT_CTES} SELECT acct, (100 - n_events + pos)::INT AS slot, label, line_no FROM history WHERE slot >= 1"""

COLLECT_SEQUENCES = f"""
WITH {_FITTED_STATE_CTES}
SELECT acct, l.label, list(amount_z ORDER BY pos) AS amount_z, list(ones ORDER BY pos) AS ones
FROM labelled l JOIN ({encoded_events_sql("history", "state")}) USING (acct, n_events) WHERE pos > n_events - 100 GROUP BY ALL"""

PAD_SEQUENCES = f"""
WITH {EVENT_CTES},
slots AS (SELECT acct, unnest(range(n_events - 99, n_events + 1)) AS pos, (SELECT count(*) FROM saved_features) AS width
          FROM labelled),
steps AS (SELECT acct, pos, width, coalesce(amount_z, 0) AS amount_z, coalesce(ones, []) AS ones
          FROM slots LEFT JOIN ({encoded_events_sql("history", "saved_features")}) USING (acct, pos))
SELECT acct, list({_VECTOR} ORDER BY pos) AS matrix FROM steps GROUP BY acct"""

SIGMOID = (
    f"WITH {RUN_SCORE_CTES} SELECT *, {sigmoid('logit')} AS probability FROM logits"
)

ALIGN_TO_ROSTER = f"WITH {RUN_SCORE_CTES} SELECT ord, acct, probability, label FROM aligned JOIN newest USING (run_id)"

ROSTER_HEAD = f"{ALIGN_TO_ROSTER} ORDER BY ord LIMIT 5"

TOP_RISK_ACCOUNTS = (
    f"{ALIGN_TO_ROSTER} ORDER BY probability DESC, acct NULLS LAST, ord LIMIT 5"
)

_LINE_COLUMNS = "row_number() OVER (ORDER BY ord) AS line_no, nullif(acct, '') AS acct"

LABEL_SINK = f"SELECT {_LINE_COLUMNS}, label FROM ({ALIGN_TO_ROSTER})"

PROBABILITY_SINK = f"SELECT {_LINE_COLUMNS}, probability FROM ({ALIGN_TO_ROSTER})"
