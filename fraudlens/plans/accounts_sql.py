"""DuckDB SQL reference queries for :mod:`fraudlens.plans.accounts`."""

from fraudlens.plans.common_sql import (
    DAY,
    FINITE_AMOUNT_SUM,
    HISTORY,
    HOUR,
    MESSAGES,
    WINDOW,
)

RECENT_DISTINCT_KEYS = f"""
WITH {HISTORY}
SELECT txn_id, account_id, event_time,
    count(DISTINCT pay_key) OVER (
        PARTITION BY account_id ORDER BY us RANGE {WINDOW} PRECEDING) AS distinct_keys
FROM history WHERE account_id IS NOT NULL
"""

RECENT_DISTINCT_PAYERS = f"""
WITH {HISTORY}
SELECT txn_id, pay_key, event_time,
    count(DISTINCT account_id) OVER (
        PARTITION BY pay_key ORDER BY us RANGE {WINDOW} PRECEDING) AS payers
FROM history WHERE pay_key != ''
"""

TRAILING_ACTIVITY = f"""
WITH {HISTORY}
SELECT txn_id, account_id, event_time,
    count(*) OVER (payer RANGE BETWEEN {WINDOW} PRECEDING AND 1 PRECEDING) AS payments_5m,
    count(*) OVER (payer RANGE BETWEEN {HOUR} PRECEDING AND 1 PRECEDING) AS payments_1h,
    count(*) OVER (payer RANGE BETWEEN {DAY} PRECEDING AND 1 PRECEDING) AS payments_24h,
    max(if(isfinite(valor_pix), valor_pix, NULL))
        OVER (payer RANGE BETWEEN {DAY} PRECEDING AND 1 PRECEDING) AS max_amount_24h,
    us - max(us) OVER (payer RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS micros_since_previous
FROM history WHERE account_id IS NOT NULL
WINDOW payer AS (PARTITION BY account_id ORDER BY us)
"""

#: Exact distinct counts of active accounts and keys, which the sketches approximate.
EXACT_ACTIVE_COUNTS = f"""
WITH {HISTORY},
days AS (SELECT event_date, tipo_chave, count(*) AS payments FROM history GROUP BY ALL)
SELECT d.event_date, d.tipo_chave, d.payments,
    count(DISTINCT account_id) FILTER (h.event_date = d.event_date) AS accounts_1d,
    count(DISTINCT pay_key) FILTER (h.event_date = d.event_date) AS keys_1d,
    count(DISTINCT account_id) AS accounts_7d, count(DISTINCT pay_key) AS keys_7d
FROM days d JOIN history h
ON h.tipo_chave = d.tipo_chave AND h.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY ALL
"""

FRAUD_RINGS = """
WITH RECURSIVE frauds AS (
    SELECT account_id, pay_key FROM payment_history
    WHERE is_fraude = 1 AND account_id IS NOT NULL AND pay_key != ''),
spokes AS (
    SELECT DISTINCT account_id AS a, min(account_id) OVER (PARTITION BY pay_key) AS b FROM frauds),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(origin, account_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN links ON a = account_id WHERE b > origin),
members AS (SELECT account_id, min(origin) AS ring_id FROM reached GROUP BY account_id),
rings AS (
    SELECT ring_id, count(DISTINCT account_id) AS ring_accounts,
        count(DISTINCT pay_key) AS ring_keys, count(*) AS ring_payments
    FROM frauds JOIN members USING (account_id) GROUP BY ring_id)
SELECT account_id, ring_id, ring_accounts, ring_keys, ring_payments
FROM members JOIN rings USING (ring_id)
"""

ACCOUNT_WINDOW_FEATURES = f"""
WITH {MESSAGES}
SELECT account_id, make_timestamp(window_us) AS window_start, count(*) AS payments,
    count(DISTINCT pay_key) AS distinct_keys, {FINITE_AMOUNT_SUM} AS amount
FROM accepted WHERE account_id IS NOT NULL GROUP BY ALL
"""

ACCOUNT_BURSTS = f"""
WITH {MESSAGES},
gaps AS (
    SELECT *, us - lag(us) OVER (PARTITION BY account_id ORDER BY us) AS gap
    FROM accepted WHERE account_id IS NOT NULL),
sessions AS (
    SELECT *, count(*) FILTER (gap > {WINDOW}) OVER (PARTITION BY account_id ORDER BY us) AS run
    FROM gaps)
SELECT account_id, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS payments, {FINITE_AMOUNT_SUM} AS amount
FROM sessions GROUP BY account_id, run HAVING count(*) > 10
"""

KEY_REPUTATION = f"""
WITH {HISTORY},
earlier AS (
    SELECT DISTINCT pay_key, now.us, past.txn_id FROM history now JOIN history past USING (pay_key)
    WHERE past.us < now.us AND past.txn_id IS NOT NULL),
known AS (
    SELECT pay_key, us, e.txn_id, last(is_fraude ORDER BY reported_at, report_id) AS verdict
    FROM earlier e LEFT JOIN (SELECT * FROM fraud_reports WHERE is_fraude IN (0, 1)) f
    ON f.txn_id = e.txn_id AND epoch_us(reported_at) < us GROUP BY ALL),
counts AS (
    SELECT pay_key, us, count(*) AS n, count(*) FILTER (verdict = 1) AS frauds,
        count(*) FILTER (verdict = 0) AS legitimate
    FROM known GROUP BY ALL)
SELECT txn_id, pay_key, event_time, coalesce(n, 0) AS earlier_payments,
    coalesce(frauds, 0) AS known_frauds, coalesce(legitimate, 0) AS known_legitimate
FROM history LEFT JOIN counts USING (pay_key, us) WHERE pay_key IS NOT NULL
"""
