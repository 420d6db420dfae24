"""DuckDB SQL equivalents of the queries in ``rankings``."""

from acctrisk.queries.tables_sql import (
    LIST_CTES,
    REVIEW_CTES,
    RUN_SCORE_CTES,
    TRANSFER_CTES,
    sigmoid,
)

FLAG_TOP_N = f"WITH {RUN_SCORE_CTES} SELECT run_id, acct, probability, risk_rank, label FROM ranked"

SUBMISSION_FILES = (
    f"WITH {RUN_SCORE_CTES} SELECT run_id, ord, acct, probability, label FROM aligned"
)

SUBMISSION_PREVIEW = f"""
WITH {RUN_SCORE_CTES},
places AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ord) AS head,
           row_number() OVER (PARTITION BY run_id ORDER BY logit DESC NULLS LAST, acct NULLS LAST, ord) AS top
    FROM aligned)
SELECT run_id, preview, place::INT AS place, ord, acct, probability, label
FROM (UNPIVOT places ON head, top INTO NAME preview VALUE place) WHERE place <= 5"""

LABEL_DISTRIBUTION = f"""
WITH {RUN_SCORE_CTES}
SELECT run_id, label,
       (SELECT count(*) FROM ranked r WHERE r.run_id = k.run_id AND r.label = k.label) AS n_scored,
       (SELECT count(*) FROM aligned r WHERE r.run_id = k.run_id AND r.label = k.label) AS n_roster_rows,
       (SELECT count(*) FROM ranked r ANTI JOIN roster USING (acct) WHERE r.run_id = k.run_id AND r.label = k.label)
           AS n_off_roster
FROM (SELECT DISTINCT run_id, unnest([0, 1]) AS label FROM ranked) k"""

ENSEMBLE_RANKING = f"""
WITH {RUN_SCORE_CTES},
combined AS (
    SELECT acct, count(*) AS n_runs, median(logit) AS middle,
           row_number() OVER (ORDER BY median(logit) DESC, acct) AS place
    FROM logits GROUP BY acct)
SELECT ord, acct, coalesce(n_runs, 0) AS n_runs, coalesce({sigmoid("middle")}, 0) AS probability,
       coalesce(place <= 200, false)::INT AS label
FROM roster LEFT JOIN combined USING (acct)"""

RUN_FLAG_AGREEMENT = f"""
WITH {RUN_SCORE_CTES},
flags AS (SELECT run_id, sum(label) AS n FROM ranked GROUP BY run_id),
shared AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.label * b.label AS in_both,
           rank() OVER by_a + count(*) OVER by_a AS rank_a, rank() OVER by_b + count(*) OVER by_b AS rank_b
    FROM ranked a JOIN ranked b ON a.acct = b.acct AND a.run_id < b.run_id
    WINDOW by_a AS (PARTITION BY a.run_id, b.run_id ORDER BY a.logit),
           by_b AS (PARTITION BY a.run_id, b.run_id ORDER BY b.logit))
SELECT a.run_id AS run_a, b.run_id AS run_b,
       count(in_both) AS n_both_scored, count(*) FILTER (in_both = 1) AS n_both_flagged,
       n_both_flagged / (a.n + b.n - n_both_flagged) AS flag_jaccard,
       CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b)
            THEN corr(rank_a, rank_b) END AS rank_correlation
FROM flags a JOIN flags b ON a.run_id < b.run_id LEFT JOIN shared s ON s.run_a = a.run_id AND s.run_b = b.run_id
GROUP BY a.run_id, b.run_id, a.n, b.n"""

UPSERT_LATEST_SCORES = f"""
WITH {RUN_SCORE_CTES}
SELECT acct, run_id, run_timestamp, probability, count(*) OVER (PARTITION BY acct) AS n_runs
FROM ranked QUALIFY row_number() OVER (PARTITION BY acct ORDER BY run_timestamp DESC, run_id DESC) = 1"""

FLAGGED_ACCOUNT_DOSSIER = f"""
WITH {RUN_SCORE_CTES}, {TRANSFER_CTES},
flows AS (
    SELECT from_acct AS acct, 'FROM' AS flag, to_acct AS other, currency_type, txn_amt FROM txn
    UNION ALL SELECT to_acct, 'TO', from_acct, currency_type, txn_amt FROM txn)
SELECT acct, risk_rank, flag, coalesce(currency_type, 'UNK') AS currency_type, count(*) AS n_transfers,
       sum(coalesce(txn_amt, 0)) AS total_amount, count(DISTINCT other) AS n_counterparties,
       count(DISTINCT other) FILTER (other IN (FROM alerted)) AS n_alerted
FROM ranked JOIN newest USING (run_id) JOIN flows USING (acct) WHERE label = 1 GROUP BY 1, 2, 3, 4"""

FLAG_OUTCOMES = f"""
WITH {RUN_SCORE_CTES}, {LIST_CTES}, {REVIEW_CTES},
judged AS (
    SELECT DISTINCT run_id, acct, label, verdict
    FROM aligned ANTI JOIN alerted USING (acct) LEFT JOIN verdicts USING (acct)
    WHERE acct IS NOT NULL)
SELECT run_id, count(*) FILTER (label = 1) AS n_flagged,
       count(*) FILTER (label = 1 AND verdict = 'alerted') AS true_positives,
       count(*) FILTER (label = 1 AND verdict = 'cleared') AS false_positives,
       count(*) FILTER (label = 1 AND verdict IS NULL) AS n_undecided,
       count(*) FILTER (label = 0 AND verdict = 'alerted') AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate,
       2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1
FROM (SELECT DISTINCT run_id FROM ranked) LEFT JOIN judged USING (run_id) GROUP BY run_id"""

THRESHOLD_FROM_REVIEWS = f"""
WITH {RUN_SCORE_CTES}, {LIST_CTES}, {REVIEW_CTES},
judged AS (
    SELECT acct, coalesce(verdict, 'none') AS verdict
    FROM candidates ANTI JOIN alerted USING (acct) LEFT JOIN verdicts USING (acct)),
places AS (
    SELECT run_id, risk_rank, logit, verdict FROM ranked LEFT JOIN judged USING (acct)
    UNION ALL SELECT DISTINCT run_id, 0, NULL, NULL FROM ranked),
cuts AS (
    SELECT run_id, risk_rank AS top_n, logit AS threshold, count(verdict) OVER top AS n_flagged,
           count(*) FILTER (verdict = 'alerted') OVER top AS true_positives,
           count(*) FILTER (verdict = 'cleared') OVER top AS false_positives,
           count(*) FILTER (verdict = 'none') OVER top AS n_undecided
    FROM places WINDOW top AS (PARTITION BY run_id ORDER BY risk_rank)),
rated AS (
    SELECT cuts.*, found - true_positives AS false_negatives,
           true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
           true_positives / nullif(found, 0) AS recall_rate,
           2 * true_positives / nullif(true_positives + false_positives + found, 0) AS f1
    FROM cuts, (SELECT count(*) AS found FROM judged WHERE verdict = 'alerted'))
SELECT run_id, reviews_per_day, rated.* EXCLUDE (run_id)
FROM rated, (VALUES (1), (5), (20), (100)) paces(reviews_per_day) WHERE n_flagged <= 7 * reviews_per_day
QUALIFY row_number() OVER (PARTITION BY run_id, reviews_per_day ORDER BY coalesce(f1, 0) DESC, top_n) = 1"""
