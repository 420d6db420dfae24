"""DuckDB reference SQL for the ``evaluation`` queries."""

from acctrisk.queries.tables_sql import sigmoid

_EPOCH_CTES = """
logits AS (SELECT DISTINCT * FROM validation_logits WHERE logit IS NOT NULL),
mean_ranks AS (
    SELECT *, rank() OVER (PARTITION BY run_id, epoch ORDER BY logit)
              + (count(*) OVER (PARTITION BY run_id, epoch, logit) - 1) / 2 AS mean_rank
    FROM logits),
aucs AS (
    SELECT run_id, epoch, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(label * mean_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM mean_ranks GROUP BY run_id, epoch)"""

_BEST_EPOCH_CTES = f"""{_EPOCH_CTES},
judged AS (
    SELECT run_id, epoch, auc, early_stopping_patience, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS turn,
           auc IS NOT NULL
           AND NOT EXISTS (FROM aucs b WHERE b.run_id = a.run_id AND b.epoch < a.epoch AND b.auc >= a.auc)
               AS improves
    FROM aucs a JOIN training_runs USING (run_id) WHERE epoch <= epochs),
stops AS (
    SELECT run_id, min(epoch) AS stop FROM judged a
    WHERE turn >= early_stopping_patience AND NOT EXISTS (
        FROM judged b
        WHERE b.run_id = a.run_id AND b.improves AND b.turn > a.turn - a.early_stopping_patience AND b.turn <= a.turn)
    GROUP BY run_id),
best AS (
    SELECT r.run_id, max(epoch) FILTER (improves) AS best_epoch, max(auc) AS best_auc, max(epoch) AS stop_epoch,
           stop IS NOT NULL AS stopped_early
    FROM training_runs r LEFT JOIN stops USING (run_id)
    LEFT JOIN judged j ON j.run_id = r.run_id AND (stop IS NULL OR epoch <= stop)
    GROUP BY r.run_id, stop),
at_best AS (SELECT l.* FROM logits l JOIN best b ON b.run_id = l.run_id AND b.best_epoch = l.epoch)"""

WEIGHTED_LOG_LOSS = f"""
WITH {_EPOCH_CTES}
SELECT run_id, epoch, count(*) AS n_accounts,
       avg(pos_weight * label * (greatest(-logit, 0) + ln(1 + exp(-abs(logit))))
           + (1 - label) * (greatest(logit, 0) + ln(1 + exp(-abs(logit))))) AS loss
FROM logits LEFT JOIN training_runs USING (run_id) GROUP BY run_id, epoch"""

ROC_AUC = f"WITH {_EPOCH_CTES} SELECT * FROM aucs"

SELECT_BEST_EPOCH = f"WITH {_BEST_EPOCH_CTES} SELECT * FROM best"

CUTOFF_CURVE = f"""
WITH {_BEST_EPOCH_CTES}
SELECT DISTINCT run_id, logit AS threshold,
       count(*) OVER above AS n_flagged, (sum(label) OVER above)::BIGINT AS true_positives,
       avg(label) OVER above AS precision_rate, sum(label) OVER above / sum(label) OVER whole AS recall_rate,
       sum(1 - label) OVER above / sum(1 - label) OVER whole AS false_positive_rate
FROM at_best WINDOW whole AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY logit DESC)"""

SCORE_CALIBRATION = f"""
WITH {_BEST_EPOCH_CTES}
SELECT run_id, least(floor(10 * {sigmoid("logit")}), 9)::INT AS band, count(*) AS n_accounts,
       avg({sigmoid("logit")}) AS mean_probability, avg(label) AS alert_rate
FROM at_best GROUP BY ALL"""
