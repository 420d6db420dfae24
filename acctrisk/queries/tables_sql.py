"""DuckDB SQL expressions and CTEs shared by the other queries."""

from acctrisk.schema import (
    CATEGORY_COLUMNS,
    FEATURE_GROUPS,
    MISSING_TOKENS,
    TRANSFER_COLUMNS,
)

TRANSFER_COLUMNS_SQL = ", ".join(TRANSFER_COLUMNS)
CATEGORY_COLUMNS_SQL = ", ".join(CATEGORY_COLUMNS)


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(trim({expr}) AS DOUBLE)) THEN try_cast(trim({expr}) AS DOUBLE) END"""


def sigmoid(logit: str) -> str:
    """Return SQL that converts a logit to a probability."""
    return f"(exp(least({logit}, 0)) / (1 + exp(-abs({logit}))))"


def feature_state_sql(
    events_table: str, groups: str = str(list(FEATURE_GROUPS))
) -> str:
    """Return SQL that fits the feature state (amount statistics and category vocabularies) on cleaned events."""
    vocabularies = " ".join(
        f"UNION SELECT '{name}', {name}, NULL, NULL FROM {events_table}"
        for name in CATEGORY_COLUMNS
    )
    return f"""
    SELECT row_number() OVER (ORDER BY list_position({list(FEATURE_GROUPS)}, source_column), category) - 1
               AS feature_index, *
    FROM (SELECT 'txn_amt' AS source_column, NULL::VARCHAR AS category, avg(amount) AS amount_mean,
                 CASE WHEN min(amount) = max(amount) THEN 1 ELSE stddev_pop(amount) END AS amount_std
          FROM {events_table} HAVING count(*) > 0 {vocabularies})
    WHERE list_contains({groups}, source_column)"""


def encoded_events_sql(events_table: str, state_table: str) -> str:
    """Return SQL that adds the standardized amount (``amount_z``) and one-hot indexes (``ones``) to cleaned events."""
    joins = " ".join(
        f"LEFT JOIN {state_table} f{i} ON f{i}.source_column = '{name}' AND f{i}.category = e.{name}"
        for i, name in enumerate(CATEGORY_COLUMNS)
    )
    indexes = ", ".join(f"f{i}.feature_index" for i in range(len(CATEGORY_COLUMNS)))
    return f"""
    SELECT e.*, (e.amount - a.amount_mean) / a.amount_std AS amount_z,
           list_sort(list_distinct([{indexes}]))::INT[] AS ones
    FROM {events_table} e LEFT JOIN {state_table} a ON a.source_column = 'txn_amt' {joins}"""


SECONDS = """CASE WHEN regexp_full_match(txn_time, '[0-9]{1,2}:[0-5]?[0-9]:[0-5]?[0-9]([.][0-9]{1,6})?')
    THEN split_part(txn_time, ':', 1)::INT * 3600 + split_part(txn_time, ':', 2)::INT * 60
         + split_part(txn_time, ':', 3)::DOUBLE END"""

LIST_CTES = """
entries AS (SELECT 'alert' AS list_name, acct FROM alert_accounts UNION ALL SELECT 'candidate', acct FROM roster),
numbered AS (SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY acct NULLS LAST) AS group_p, acct
             FROM entries),
listed AS (SELECT list_name, acct, count(*) AS times_listed FROM entries WHERE acct IS NOT NULL GROUP BY ALL),
alerted AS (SELECT acct FROM listed WHERE list_name = 'alert'),
candidates AS (SELECT acct FROM listed WHERE list_name = 'candidate')"""

TRANSFER_CTES = f"""{LIST_CTES},
parsed AS (
    SELECT * REPLACE ({number("txn_amt")} AS txn_amt),
           CASE WHEN {number("txn_amt")} IS NULL THEN txn_amt END AS bad_amount,
           {number("txn_date")} AS txn_day, {number("txn_date")} * 86400 + {SECONDS} AS moment
    FROM transfers),
txn AS (
    SELECT * EXCLUDE (load_day), min(load_day) AS first_load_day, max(load_day) AS last_load_day, count(*) AS times_seen
    FROM parsed GROUP BY ALL),
pairs AS (SELECT from_acct AS src, to_acct AS dst, count(*) AS n, min(first_load_day) AS linked_on FROM txn
          WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL GROUP BY ALL)"""

HOP_CTES = f"""{TRANSFER_CTES},
payees AS (SELECT s.*, p.dst AS via, p.linked_on FROM numbered s JOIN pairs p ON p.src = s.acct),
hops AS (
    SELECT 'FROM' AS flag, s.*, NULL AS via, NULL AS linked_on, t.* FROM numbered s JOIN txn t ON t.from_acct = s.acct
    UNION ALL SELECT 'TO', s.*, NULL, NULL, t.* FROM numbered s JOIN txn t ON t.to_acct = s.acct
    UNION ALL SELECT 'NEXT_LEVEL', p.*, t.* FROM payees p JOIN txn t ON t.from_acct = p.via
    UNION ALL SELECT 'BEFORE_LEVEL', p.*, t.* FROM payees p JOIN txn t ON t.to_acct = p.via
              JOIN listed l ON l.list_name = p.list_name AND l.acct = p.via)"""

FILLED_CATEGORIES_SQL = ", ".join(
    f"coalesce({name}, 'UNK') AS {name}" for name in CATEGORY_COLUMNS[:-1]
) + (", split_part(txn_time, ':', 1) AS txn_hour")

EVENT_CTES = f"""
raw AS (SELECT *, 1 AS label FROM alert_events UNION ALL BY NAME SELECT *, 0 AS label FROM candidate_events),
cleaned AS (
    SELECT label, line_no, acct, {number("txn_date")} AS txn_day, {SECONDS} AS seconds,
           coalesce({number("txn_amt")}, 0) AS amount, {FILLED_CATEGORIES_SQL}
    FROM raw WHERE txn_day IS NOT NULL AND seconds IS NOT NULL),
history AS (
    SELECT *, row_number() OVER (PARTITION BY acct ORDER BY txn_day, seconds, label DESC, line_no) AS pos,
           count(*) OVER (PARTITION BY acct) AS n_events
    FROM cleaned WHERE acct IS NOT NULL),
labelled AS (SELECT acct, label, n_events FROM history WHERE pos = 1)"""

RUN_SCORE_CTES = f"""
logits AS (SELECT DISTINCT run_id, acct, logit FROM candidate_logits WHERE logit IS NOT NULL),
ranked AS (
    SELECT run_id, run_timestamp, acct, logit, {sigmoid("logit")} AS probability,
           row_number() OVER (PARTITION BY run_id ORDER BY logit DESC, acct) AS risk_rank,
           (risk_rank <= n_to_predict_positive)::INT AS label
    FROM logits JOIN training_runs USING (run_id)),
newest AS (SELECT run_id FROM ranked ORDER BY run_timestamp DESC, run_id DESC LIMIT 1),
aligned AS (
    SELECT run_id, ord, acct, logit, coalesce(probability, 0) AS probability, coalesce(label, 0) AS label
    FROM (SELECT unnest((SELECT list(DISTINCT run_id) FROM ranked)) AS run_id, ord, acct FROM roster)
    LEFT JOIN ranked USING (run_id, acct))"""

REVIEW_CTES = """
decisions AS (
    FROM account_reviews WHERE acct IS NOT NULL AND review_day IS NOT NULL AND outcome IN ('alerted', 'cleared')),
alert_days AS (SELECT acct, min(review_day) AS alert_day FROM decisions WHERE outcome = 'alerted' GROUP BY acct),
verdicts AS (SELECT acct, last(outcome ORDER BY review_day, review_id) AS verdict FROM decisions GROUP BY acct)"""


def null_if_missing_sql(columns: tuple[str, ...]) -> str:
    """Return SQL that replaces missing-value tokens in string columns with null, as a CSV round trip does."""
    return ", ".join(
        f"CASE WHEN {name} NOT IN {MISSING_TOKENS} THEN {name} END AS {name}"
        for name in columns
    )
