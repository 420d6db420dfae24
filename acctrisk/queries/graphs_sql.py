"""DuckDB SQL equivalents of the queries in ``graphs``."""

from acctrisk.queries.tables_sql import TRANSFER_CTES

CANDIDATE_ALERT_EXPOSURE = f"""
WITH {TRANSFER_CTES},
links AS (SELECT src, dst FROM pairs WHERE src <> dst),
near AS (
    SELECT 'payee' AS kind, src AS acct, dst AS other FROM links
    UNION SELECT 'payer', dst, src FROM links
    UNION SELECT 'down', a.src, b.dst FROM links a JOIN links b ON b.src = a.dst WHERE b.dst IN (FROM alerted)
    UNION SELECT 'up', b.dst, a.src FROM links a JOIN links b ON b.src = a.dst WHERE a.src IN (FROM alerted))
SELECT acct, count(*) FILTER (kind = 'payee') AS alerted_payees, count(*) FILTER (kind = 'payer') AS alerted_payers,
       count(*) FILTER (kind = 'down') AS alerted_downstream, count(*) FILTER (kind = 'up') AS alerted_upstream
FROM candidates LEFT JOIN (FROM near WHERE other <> acct AND other IN (FROM alerted)) USING (acct) GROUP BY acct"""

ALERT_HOP_DISTANCE = f"""
WITH RECURSIVE {TRANSFER_CTES},
reached(acct, hops, nearest_alert) USING KEY (acct) AS (
    SELECT acct, 0, acct FROM alerted
    UNION ALL SELECT p.dst, r.hops + 1, min(r.nearest_alert) FROM reached r JOIN pairs p ON p.src = r.acct
              WHERE p.dst NOT IN (SELECT acct FROM recurring.reached) GROUP BY p.dst, r.hops)
SELECT * FROM candidates LEFT JOIN reached USING (acct)"""

ALERTED_ACCOUNT_RINGS = f"""
WITH RECURSIVE {TRANSFER_CTES},
links AS (FROM pairs WHERE src <> dst AND src IN (FROM alerted) AND dst IN (FROM alerted)),
paths(src, dst) AS (SELECT src, dst FROM links UNION SELECT p.src, l.dst FROM paths p JOIN links l ON l.src = p.dst),
members AS (
    SELECT a.src AS acct, min(a.dst) AS ring, count(*) AS ring_size
    FROM paths a JOIN paths b ON b.src = a.dst AND b.dst = a.src GROUP BY a.src),
inside AS (
    SELECT a.ring, sum(n)::BIGINT AS ring_transfers
    FROM links JOIN members a ON a.acct = src JOIN members b ON b.acct = dst AND b.ring = a.ring GROUP BY a.ring)
SELECT * FROM members JOIN inside USING (ring)"""
