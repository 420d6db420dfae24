"""DuckDB reference SQL for the ``features`` queries."""

from acctrisk.queries.tables_sql import (
    CATEGORY_COLUMNS_SQL,
    EVENT_CTES,
    FILLED_CATEGORIES_SQL,
    HOP_CTES,
    SECONDS,
    encoded_events_sql,
    feature_state_sql,
    number,
)

_SLOTS = (
    "(SELECT acct, label, n_events, unnest(range(1, 101))::INT AS slot FROM labelled)"
)
_PADDED_COLUMNS = "coalesce(amount_z, 0) AS amount_z, coalesce(ones, []) AS ones"
_LAST_100_EVENTS = f"""
SELECT s.acct, slot, s.label, {_PADDED_COLUMNS}
FROM {_SLOTS} s LEFT JOIN ({encoded_events_sql("history", "state")}) e ON e.acct = s.acct AND e.pos = s.n_events - 100 + slot"""
_BY_CATEGORY = f"(UNPIVOT cleaned ON {CATEGORY_COLUMNS_SQL} INTO NAME source_column VALUE category)"

CLEAN_EVENTS = f"""
WITH {EVENT_CTES}
SELECT label, line_no, acct, pos, txn_day, seconds, amount, {CATEGORY_COLUMNS_SQL}
FROM (FROM history UNION ALL BY NAME FROM cleaned WHERE acct IS NULL)"""

CLEANING_COUNTS = f"""
WITH {EVENT_CTES},
fates AS (
    SELECT label, CASE WHEN txn_date IS NULL OR txn_time IS NULL THEN 'missing'
                       WHEN {number("txn_date")} IS NULL OR {SECONDS} IS NULL THEN 'malformed' ELSE 'kept' END AS fate
    FROM raw)
SELECT source, count(fate) AS n_rows, count(*) FILTER (fate = 'missing') AS n_missing,
       count(*) FILTER (fate = 'malformed') AS n_malformed, count(*) FILTER (fate = 'kept') AS n_kept
FROM (VALUES ('alert', 1), ('candidate', 0), ('all', 1), ('all', 0)) s(source, label) LEFT JOIN fates USING (label)
GROUP BY source"""

ACCOUNT_LABELS = f"""
WITH {EVENT_CTES}
SELECT acct, label, (SELECT count(DISTINCT label) = 2 FROM history h WHERE h.acct = l.acct) AS in_both,
       label = 0 AS to_score, n_events, greatest(n_events - 100, 0) AS n_truncated
FROM labelled l"""

FIT_FEATURE_STATE = f"WITH {EVENT_CTES} {feature_state_sql('cleaned')}"

ENCODE_WITH_SAVED_FEATURES = f"""
WITH {EVENT_CTES}
SELECT label, line_no, acct, [amount_z::FLOAT] || [list_contains(ones, i)::FLOAT FOR i IN range(1, width)] AS features
FROM (SELECT *, (SELECT count(*) FROM saved_features) AS width FROM ({encoded_events_sql("cleaned", "saved_features")}))"""

SEQUENCE_DATASET = (
    f"WITH {EVENT_CTES}, state AS ({feature_state_sql('cleaned')}) {_LAST_100_EVENTS}"
)

_EXPORTED_EVENTS = f"""{HOP_CTES},
cleaned AS (
    SELECT acct, (list_name = 'alert')::INT AS label, txn_day, {SECONDS} AS seconds, coalesce(txn_amt, 0) AS amount,
           {FILLED_CATEGORIES_SQL}
    FROM hops WHERE moment IS NOT NULL),
state AS ({feature_state_sql("cleaned")}),
history AS (
    SELECT * EXCLUDE (amount_z, ones), count(*) OVER (PARTITION BY acct) AS n_events,
           row_number() OVER (PARTITION BY acct ORDER BY txn_day, seconds, label DESC,
                              list_position(['NEXT_LEVEL', 'FROM', 'TO', 'BEFORE_LEVEL'], flag), amount, ones) AS pos
    FROM ({encoded_events_sql("cleaned", "state")})),
labelled AS (SELECT acct, label, n_events FROM history WHERE pos = 1)"""

TRANSFERS_TO_SEQUENCES = f"WITH {_EXPORTED_EVENTS} {_LAST_100_EVENTS}"

SEQUENCES_PER_RUN_SETTINGS = f"""
WITH {EVENT_CTES},
state AS ({feature_state_sql("cleaned")}),
layouts AS (
    SELECT run_id, max_sequence_length AS length,
           coalesce((SELECT list(feature_index ORDER BY feature_index) FROM state
                     WHERE list_contains(feature_groups, source_column)), []) AS kept
    FROM training_runs)
SELECT run_id, acct, (length - n_events + pos)::INT AS slot, len(kept)::INT AS n_features,
       CASE WHEN list_contains(kept, 0) THEN amount_z END AS amount_z,
       [(list_position(kept, i) - 1)::INT FOR i IN ones IF list_contains(kept, i)] AS ones
FROM ({encoded_events_sql("history", "state")}) JOIN layouts ON n_events - pos < length"""

FIRST_EVENT_SEQUENCES = f"""
WITH {EVENT_CTES}
SELECT s.acct, slot, pos IS NULL AS is_padding, {_PADDED_COLUMNS}
FROM {_SLOTS} s LEFT JOIN ({encoded_events_sql("history", "saved_features")}) e ON e.acct = s.acct AND e.pos = slot"""

CLASS_WEIGHT = f"""
WITH {EVENT_CTES},
sizes AS (SELECT count(*) AS n, (15 * n + 99) // 100 AS v, count(*) FILTER (label = 1) AS p FROM labelled),
held AS (
    SELECT *, CASE WHEN n = 0 THEN 0 ELSE v * p // n + (v * p % n > 0 AND v * p % n >= v * (n - p) % n)::INT END AS held
    FROM sizes)
SELECT n AS n_accounts, v AS n_validation, n - p - (v - held) AS train_negatives, p - held AS train_positives,
       train_negatives / nullif(train_positives, 0) AS pos_weight
FROM held"""

ACCOUNT_PROFILES = f"""
WITH {EVENT_CTES},
channels AS (
    SELECT acct, channel_type AS top_channel FROM history GROUP BY acct, channel_type
    QUALIFY row_number() OVER (PARTITION BY acct ORDER BY count(*) DESC, channel_type) = 1)
SELECT acct, arg_min(label, pos) AS label, count(*) AS n_events, count(DISTINCT floor(txn_day)) AS active_days,
       avg(amount) AS amount_mean, median(amount) AS amount_median, max(amount) AS amount_max,
       avg((flag = 'FROM')::INT) AS share_from, avg((flag = 'TO')::INT) AS share_to,
       avg((flag = 'NEXT_LEVEL')::INT) AS share_next_level, avg((flag = 'BEFORE_LEVEL')::INT) AS share_before_level,
       top_channel
FROM history JOIN channels USING (acct) GROUP BY acct, top_channel"""

CATEGORY_LABEL_CONTRAST = f"""
WITH {EVENT_CTES}
SELECT *, (n_alert / nullif((SELECT count(*) FROM cleaned WHERE label = 1), 0))
          / (nullif(n_candidate, 0) / (SELECT count(*) FROM cleaned WHERE label = 0)) AS lift
FROM (SELECT source_column, category, count(*) FILTER (label = 1) AS n_alert, count(*) FILTER (label = 0) AS n_candidate
      FROM {_BY_CATEGORY} GROUP BY ALL)"""

SAVED_FEATURE_DRIFT = f"""
WITH {EVENT_CTES},
seen AS (
    SELECT source_column, category, count(*) AS n, count(DISTINCT acct) AS accounts FROM {_BY_CATEGORY} GROUP BY ALL),
saved AS (
    SELECT DISTINCT source_column, category, true AS is_saved FROM saved_features WHERE source_column <> 'txn_amt')
SELECT source_column, category,
       CASE WHEN n IS NULL THEN 'unused' WHEN is_saved THEN 'known' ELSE 'unseen' END AS status,
       coalesce(n, 0) AS n_events, coalesce(accounts, 0) AS n_accounts
FROM seen FULL JOIN saved USING (source_column, category)"""

UNSCORED_ROSTER_ENTRIES = f"""
WITH {EVENT_CTES}
SELECT ord, acct, CASE WHEN acct IS NULL THEN 'no_account' WHEN label = 1 THEN 'labelled_alerted'
                       WHEN acct IN (SELECT acct FROM raw) THEN 'no_timed_event' ELSE 'no_events' END AS reason
FROM roster LEFT JOIN labelled USING (acct) WHERE label IS DISTINCT FROM 0"""

WINDOW_CROWDING = f"""
WITH {EVENT_CTES}
SELECT acct, count(*) FILTER (flag IN ('FROM', 'TO')) AS n_own,
       count(*) FILTER (flag IN ('FROM', 'TO') AND pos > n_events - 100) AS n_own_kept,
       least(n_own, 100) - n_own_kept AS n_crowded_out
FROM history GROUP BY acct"""

TWIN_SEQUENCES = f"""
WITH {_EXPORTED_EVENTS},
windows AS (
    SELECT acct, list((amount, {CATEGORY_COLUMNS_SQL}) ORDER BY pos) AS content
    FROM history WHERE pos > n_events - 100 GROUP BY acct)
SELECT acct, label, min(acct) OVER twins AS twin_of, count(*) OVER twins AS n_twins,
       (sum(label) OVER twins)::BIGINT AS n_alerted
FROM windows JOIN labelled USING (acct) WINDOW twins AS (PARTITION BY content)"""
