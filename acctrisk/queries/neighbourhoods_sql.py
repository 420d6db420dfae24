"""DuckDB SQL equivalents of the queries in ``neighbourhoods``."""

from acctrisk.queries.tables_sql import (
    HOP_CTES,
    LIST_CTES,
    TRANSFER_COLUMNS_SQL,
    TRANSFER_CTES,
)
from acctrisk.schema import EVENT_COLUMNS

NEIGHBOURHOOD_EXPORT = (
    f"WITH {HOP_CTES} SELECT list_name, {', '.join(EVENT_COLUMNS)} FROM hops"
)

NUMBER_LISTED_ACCOUNTS = f"WITH {LIST_CTES} SELECT * FROM numbered"

LISTED_ACCOUNT_TRANSFERS = f"""
WITH {LIST_CTES}
SELECT t.list_name, a.acct IS NOT NULL AS payer_listed, b.acct IS NOT NULL AS payee_listed, {TRANSFER_COLUMNS_SQL}, load_day
FROM (SELECT unnest(['alert', 'candidate']) AS list_name, * FROM transfers) t
LEFT JOIN listed a ON a.list_name = t.list_name AND a.acct = t.from_acct
LEFT JOIN listed b ON b.list_name = t.list_name AND b.acct = t.to_acct
WHERE payer_listed OR payee_listed"""

DISTINCT_COUNTERPARTIES = f"""
WITH {TRANSFER_CTES}
SELECT p.list_name, src AS from_acct, dst AS to_acct,
       a.acct IS NOT NULL AS payer_listed, b.acct IS NOT NULL AS payee_listed, n AS n_transfers
FROM (SELECT unnest(['alert', 'candidate']) AS list_name, * FROM pairs) p
LEFT JOIN listed a ON a.list_name = p.list_name AND a.acct = p.src
LEFT JOIN listed b ON b.list_name = p.list_name AND b.acct = p.dst
WHERE payer_listed OR payee_listed"""

LIST_COVERAGE = f"""
WITH {TRANSFER_CTES},
accounts AS (
    SELECT acct, count(*) FILTER (list_name = 'alert') AS alert_entries,
           count(*) FILTER (list_name = 'candidate') AS roster_entries
    FROM entries WHERE acct IS NOT NULL GROUP BY acct),
touched AS (SELECT unnest(list_distinct([from_acct, to_acct])) AS acct, txn_day, moment FROM txn)
SELECT a.*, count(t.acct) AS n_transfers, count(moment) AS n_timed,
       min(txn_day) FILTER (moment IS NOT NULL) AS first_day, max(txn_day) FILTER (moment IS NOT NULL) AS last_day
FROM accounts a LEFT JOIN touched t ON t.acct = a.acct GROUP BY ALL"""

NEIGHBOURHOOD_EVIDENCE = f"WITH {HOP_CTES} SELECT group_p, acct, flag, {TRANSFER_COLUMNS_SQL} FROM hops WHERE list_name = 'alert'"

NEIGHBOURHOOD_SIZES = f"""
WITH {HOP_CTES}
SELECT list_name, acct, times_listed,
       count(*) FILTER (flag = 'FROM') // times_listed AS n_from,
       count(*) FILTER (flag = 'TO') // times_listed AS n_to,
       count(*) FILTER (flag = 'NEXT_LEVEL') // times_listed AS n_next_level,
       count(*) FILTER (flag = 'BEFORE_LEVEL') // times_listed AS n_before_level,
       count(flag) AS export_rows
FROM listed LEFT JOIN hops USING (list_name, acct) GROUP BY list_name, acct, times_listed"""

HUB_FANOUT = f"""
WITH {HOP_CTES},
hubs AS (SELECT list_name, via, count(*) AS n_entries FROM payees GROUP BY ALL)
SELECT list_name, via,
       EXISTS (FROM listed l WHERE l.list_name = h.list_name AND l.acct = h.via) AS via_listed, n_entries,
       (SELECT count(*) FROM txn WHERE from_acct = h.via) AS n_out,
       (SELECT count(*) FROM txn WHERE to_acct = h.via) AS n_in,
       (SELECT count(*) FROM hops x WHERE x.list_name = h.list_name AND x.via = h.via) AS second_hop_rows
FROM hubs h"""

UPSTREAM_SECOND_HOP = f"""
WITH {TRANSFER_CTES}
SELECT list_name, acct, p.src AS via, from_acct, txn_amt, txn_date, txn_time, currency_type
FROM listed l JOIN pairs p ON p.dst = l.acct JOIN txn t ON t.to_acct = p.src"""

ONWARD_TRANSFER_DELAY = f"""
WITH {TRANSFER_CTES},
timed AS (SELECT * FROM txn WHERE moment IS NOT NULL AND from_acct <> to_acct),
first_out AS (
    SELECT * FROM timed
    QUALIFY row_number() OVER (PARTITION BY from_acct, moment ORDER BY to_acct, txn_amt NULLS LAST) = 1)
SELECT i.to_acct AS acct, i.from_acct, i.moment, i.txn_amt,
       o.to_acct AS next_to_acct, o.txn_amt AS next_amt, o.moment - i.moment AS delay_seconds
FROM timed i ASOF LEFT JOIN first_out o ON o.from_acct = i.to_acct AND i.moment < o.moment
WHERE i.to_acct IN (SELECT acct FROM listed)"""
