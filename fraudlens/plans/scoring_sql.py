"""DuckDB SQL equivalents of the queries in :mod:`fraudlens.plans.scoring`."""

from fraudlens.plans.common_sql import (
    ACTION,
    ALERT,
    DECISION,
    FEATURES,
    REASON,
    REQUESTS,
    RUNS,
    WINDOW,
    asof_count_cte,
    floor_to_period,
    score_cte,
    served_count_cte,
)

_DECISION_COLUMNS = (
    f"{ALERT} AS alert, {ACTION} AS action, recent_count, {REASON} AS reason"
)

VALIDATED_REQUESTS = f"""
WITH {REQUESTS}
SELECT request_id, {FEATURES}, bad_fields = '' AS valid, bad_fields
FROM (SELECT *, concat_ws(',', if(valor_pix IS NULL, 'valor_pix', NULL),
          if(hora_transacao IS NULL, 'hora_transacao', NULL),
          if(score_conta_origem IS NULL, 'score_conta_origem', NULL),
          if(tipo_chave IS NULL, 'tipo_chave', NULL)) AS bad_fields
      FROM checked)
"""

#: The field values of the published events; their JSON formatting is unspecified.
EVENT_FIELDS = f"""
WITH {REQUESTS}
SELECT request_id, {FEATURES}, make_timestamp(us) AS event_time FROM valid_requests
"""

REQUEST_DECISIONS = f"""
WITH RECURSIVE {REQUESTS}, {RUNS}, {served_count_cte("served")}, {score_cte("assessed", "served")}
SELECT request_id, {FEATURES}, {_DECISION_COLUMNS} FROM assessed
"""

DECISIONS_ACROSS_ROLLOUT = f"""
WITH RECURSIVE {REQUESTS}, {RUNS}, {served_count_cte("served")},
{score_cte("assessed", "served", "newest_runs")}
SELECT request_id, model_version, {_DECISION_COLUMNS} FROM assessed
WHERE run_id = if(received_at < TIMESTAMPTZ '2025-03-18 02:00:00+00',
    (SELECT run_id FROM previous_run), (SELECT run_id FROM current_run))
"""

DECISION_METRICS = f"""
WITH RECURSIVE {REQUESTS}, {RUNS}, {served_count_cte("served")}, {score_cte("assessed", "served")}
SELECT make_timestamp({floor_to_period("us", WINDOW)}) AS window_start, count(*) AS requests,
    count(*) FILTER (decision IS NULL) AS invalid,
    count(*) FILTER (decision = 'blocked_by_rule') AS blocked_by_rule,
    count(*) FILTER (decision = 'blocked_by_model') AS blocked_by_model,
    count(*) FILTER (decision = 'approved') AS approved,
    avg(latency_ms) FILTER (isfinite(latency_ms)) AS mean_latency_ms
FROM checked
LEFT JOIN (SELECT request_id, {DECISION} AS decision FROM assessed) USING (request_id)
GROUP BY ALL
"""

CLOSED_LOOP_DECISIONS = f"""
WITH RECURSIVE {REQUESTS}, {RUNS}, {asof_count_cte("seen", "valid_requests", "valid_requests")},
{score_cte("assessed", "seen")}
SELECT request_id, recent_count, {ALERT} AS alert, {REASON} AS reason FROM assessed
"""
