"""DuckDB SQL equivalents of the queries in ``loading``."""

from acctrisk.queries.tables_sql import (
    HOP_CTES,
    REVIEW_CTES,
    TRANSFER_COLUMNS_SQL,
    TRANSFER_CTES,
)

VALIDATE_TRANSFER_LOADS = f"""
WITH {TRANSFER_CTES}
SELECT load_day, count(*) AS n_rows, (SELECT count(*) FROM txn WHERE first_load_day = load_day) AS n_new,
       count(*) FILTER (from_acct IS NULL OR to_acct IS NULL) AS n_no_account,
       count(*) FILTER (txn_amt IS NULL AND bad_amount IS NULL) AS n_no_amount,
       count(bad_amount) AS n_bad_amount, count(*) FILTER (moment IS NULL) AS n_untimed,
       count(*) FILTER (floor(txn_day) < load_day) AS n_late, count(bad_amount) = 0 AS passed
FROM parsed GROUP BY load_day"""

MERGE_TRANSFER_LOADS = f"WITH {TRANSFER_CTES} SELECT {TRANSFER_COLUMNS_SQL}, first_load_day, last_load_day, times_seen FROM txn"

REFRESH_NEIGHBOURHOODS = f"""
WITH {HOP_CTES}
SELECT list_name, acct, flag, greatest(first_load_day, linked_on) AS entry_day, count(*) AS n_rows
FROM hops GROUP BY ALL"""

DELIST_ALERTED_CANDIDATES = f"""
WITH {HOP_CTES}
SELECT acct, flag, acct IN (FROM alerted) AS delisted, count(*) AS rows_before,
       count(*) FILTER (acct NOT IN (FROM alerted) AND (flag <> 'BEFORE_LEVEL' OR to_acct NOT IN (FROM alerted)))
           AS rows_after
FROM hops WHERE list_name = 'candidate' GROUP BY acct, flag HAVING rows_after < rows_before"""

ENLIST_NEW_ALERTS = f"""
WITH {REVIEW_CTES},
joined AS (FROM alert_days ANTI JOIN alert_accounts USING (acct)),
grown AS (SELECT acct FROM alert_accounts UNION ALL SELECT acct FROM joined),
{HOP_CTES.replace("alert_accounts", "grown")}
SELECT h.acct, flag, greatest(own.alert_day, payee.alert_day) AS entry_day, own.acct IS NOT NULL AS is_new,
       count(*) AS n_rows
FROM hops h LEFT JOIN joined own ON own.acct = h.acct
            LEFT JOIN joined payee ON payee.acct = CASE WHEN flag = 'BEFORE_LEVEL' THEN to_acct END
WHERE list_name = 'alert' AND entry_day IS NOT NULL GROUP BY ALL"""

EXPIRE_OLD_TRANSFERS = f"""
WITH {HOP_CTES},
last_payments AS (
    SELECT from_acct AS acct, to_acct AS via, max(coalesce(floor(txn_day), first_load_day)) AS link_day
    FROM txn GROUP BY ALL),
dated AS (
    SELECT list_name, acct, flag, coalesce(floor(txn_day), first_load_day) AS own_day, least(own_day, link_day) AS gone
    FROM hops LEFT JOIN last_payments USING (acct, via))
SELECT cutoff_day, list_name, acct, flag, count(*) FILTER (own_day <= cutoff_day) AS n_expired,
       count(*) FILTER (gone <= cutoff_day) - n_expired AS n_unlinked, count(*) FILTER (gone > cutoff_day) AS rows_left
FROM dated, (VALUES (30, NULL), (60, 30), (90, 60)) purges(cutoff_day, earlier)
WHERE earlier IS NULL OR gone > earlier
GROUP BY 1, 2, 3, 4 HAVING rows_left < count(*)"""
