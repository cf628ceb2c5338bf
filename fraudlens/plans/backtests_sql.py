"""DuckDB SQL reference queries for :mod:`fraudlens.plans.backtests`."""

from fraudlens.plans.common_sql import (
    ACTION,
    ALERT,
    DECISION,
    HISTORY,
    REASON,
    REQUESTS,
    RUNS,
    VERDICTS,
    WINDOW,
    asof_count_cte,
    floor_to_period,
    score_cte,
    served_count_cte,
)

_REPLAYED_CTES = f"""
{HISTORY}, {RUNS}, {asof_count_cte("seen", "scorable", "history")}, {score_cte("replayed", "seen")}"""
_ASSESSED_CTES = f"""{REQUESTS}, {RUNS}, {served_count_cte("served")}, {score_cte("assessed", "served")}"""

DAILY_DECISIONS = f"""
WITH RECURSIVE {_REPLAYED_CTES}
SELECT event_date, {ACTION} AS action, {REASON} AS reason, count(*) AS payments,
    sum(valor_pix) AS amount, count(*) FILTER (is_fraude = 1) AS frauds,
    count(*) FILTER (is_fraude = 0) AS legitimate
FROM replayed GROUP BY ALL
"""

REPLAYED_DECISIONS = f"""
WITH RECURSIVE {_REPLAYED_CTES}
SELECT txn_id, tipo_chave, event_time, recent_count, (score > 0.5)::INTEGER AS prediction,
    {ALERT} AS alert, {ACTION} AS action, {REASON} AS reason
FROM replayed
"""

THRESHOLD_SWEEP = f"""
WITH {HISTORY}, {asof_count_cte("by_type", "history", "history")},
{asof_count_cte("by_account", "history", "history", "account_id")},
tried AS (
    SELECT *, unnest([1, 2, 5, 10, 20, 50, 100, 1000, 10000]) AS threshold
    FROM (SELECT 'tipo_chave' AS scope, recent_count, is_fraude FROM by_type
          UNION ALL SELECT 'account_id', recent_count, is_fraude FROM by_account
          UNION ALL SELECT unnest(['tipo_chave', 'account_id']), NULL, NULL))
SELECT scope, threshold, count(*) FILTER (recent_count > threshold) AS blocked,
    count(*) FILTER (recent_count > threshold AND is_fraude = 1) AS frauds_blocked,
    count(*) FILTER (recent_count > threshold AND is_fraude = 0) AS legitimate_blocked,
    frauds_blocked / nullif(count(*) FILTER (is_fraude = 1), 0) AS recall
FROM tried GROUP BY scope, threshold
"""

FIRINGS_BY_DEFINITION = f"""
WITH {HISTORY}, {asof_count_cte("seen", "history", "history")},
fired AS (
    SELECT event_date, tipo_chave, recent_count > 10 AS by_published,
        count(*) OVER (PARTITION BY tipo_chave ORDER BY us
            RANGE BETWEEN {WINDOW} PRECEDING AND 1 PRECEDING) > 10 AS by_trailing,
        count(*) OVER (PARTITION BY tipo_chave, {floor_to_period("us", WINDOW)}) > 10 AS by_finished
    FROM seen)
SELECT event_date, tipo_chave, count(*) AS payments,
    count(*) FILTER (by_published) AS fires_published,
    count(*) FILTER (by_trailing) AS fires_trailing,
    count(*) FILTER (by_finished) AS fires_finished,
    count(*) FILTER (by_published != by_trailing) AS disagreements
FROM fired GROUP BY ALL
"""

OVERRIDDEN_REQUESTS = f"""
WITH RECURSIVE {_ASSESSED_CTES}
SELECT request_id, tipo_chave, valor_pix, recent_count, score FROM assessed
WHERE recent_count > 10 AND score <= 0.5
"""

OUTCOMES_BY_VERDICT = f"""
WITH RECURSIVE {_ASSESSED_CTES}, {VERDICTS}
SELECT make_timestamp(us)::DATE AS request_date, {DECISION} AS decision,
    CASE is_fraude WHEN 1 THEN 'fraud' WHEN 0 THEN 'legitimate' ELSE 'unknown' END AS verdict,
    count(*) AS requests, sum(valor_pix) AS amount
FROM assessed LEFT JOIN verdicts USING (txn_id) GROUP BY ALL
"""

FLIPPED_RETRIES = f"""
WITH RECURSIVE {_ASSESSED_CTES}
SELECT txn_id, count(*) FILTER ({ALERT}) AS blocked, count(*) - blocked AS approved,
    make_timestamp(min(us) FILTER ({ALERT})) AS first_blocked_at,
    make_timestamp(max(us) FILTER (NOT ({ALERT}))) AS last_approved_at,
    last_approved_at > first_blocked_at AS slipped_through
FROM assessed WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING blocked > 0 AND approved > 0
"""

RISKIEST_APPROVED = f"""
WITH RECURSIVE {_ASSESSED_CTES}
SELECT make_timestamp(us)::DATE AS request_date,
    (row_number() OVER (PARTITION BY request_date
        ORDER BY round(score, 6) DESC, valor_pix DESC, request_id))::INTEGER AS place,
    request_id, valor_pix, score
FROM assessed WHERE NOT ({ALERT}) QUALIFY place <= 100
"""
