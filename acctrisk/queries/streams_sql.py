"""DuckDB SQL equivalents of the queries in ``streams``."""

from acctrisk.queries.tables_sql import (
    EVENT_CTES,
    HOP_CTES,
    TRANSFER_COLUMNS_SQL,
    TRANSFER_CTES,
)

STREAM_DIRECT_TRANSFERS = f"""
WITH {TRANSFER_CTES}
SELECT list_name, 'FROM' AS flag, acct, {TRANSFER_COLUMNS_SQL} FROM listed JOIN txn ON from_acct = acct
UNION ALL SELECT list_name, 'TO', acct, {TRANSFER_COLUMNS_SQL} FROM listed JOIN txn ON to_acct = acct"""

STREAM_SECOND_HOPS = f"""
WITH {HOP_CTES}
SELECT DISTINCT acct, via, flag, count(*) AS n_transfers
FROM hops WHERE list_name = 'alert' AND via IS NOT NULL GROUP BY group_p, acct, via, flag"""

STREAM_DAILY_ACTIVITY = f"""
WITH {TRANSFER_CTES},
flows AS (SELECT to_acct AS acct, true AS incoming, * FROM txn UNION ALL SELECT from_acct, false, * FROM txn)
SELECT acct, floor(txn_day) AS txn_day, coalesce(currency_type, 'UNK') AS currency_type,
       count(*) FILTER (incoming) AS n_in, coalesce(sum(txn_amt) FILTER (incoming), 0) AS amount_in,
       count(*) FILTER (NOT incoming) AS n_out, coalesce(sum(txn_amt) FILTER (NOT incoming), 0) AS amount_out
FROM flows WHERE moment IS NOT NULL AND acct IN (SELECT acct FROM listed) GROUP BY 1, 2, 3"""

STREAM_LAST_EVENTS = f"""
WITH {EVENT_CTES}
SELECT acct, (100 - n_events + pos)::INT AS slot, label, line_no, txn_day, seconds, amount
FROM history WHERE slot >= 1"""
