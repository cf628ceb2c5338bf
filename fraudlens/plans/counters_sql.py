"""DuckDB SQL reference queries for :mod:`fraudlens.plans.counters`."""

from fraudlens.plans.common_sql import (
    HISTORY,
    HOUR,
    MESSAGES,
    REQUESTS,
    MICROS_PER_SECOND,
    TICK,
    TTL,
    WINDOW,
    asof_count_cte,
    floor_to_period,
    published_count_cte,
    served_count_cte,
)

_STORE_KEY = "'feature_store:tipo_chave:' || tipo_chave || ':qtd_5min'"

HISTORY_WINDOW_COUNTS = f"""
WITH {HISTORY}
SELECT tipo_chave, make_timestamp({floor_to_period("us", WINDOW)}) AS window_start,
    make_timestamp({floor_to_period("us", WINDOW)} + {WINDOW}) AS window_end, count(*) AS payments
FROM history GROUP BY ALL
"""

UPSERTED_WINDOW_COUNTS = f"""
WITH {HISTORY}, {MESSAGES}
SELECT tipo_chave, make_timestamp({floor_to_period("us", WINDOW)}) AS window_start, count(*) AS payments,
    count(*) FILTER (fresh) AS added,
    CASE added WHEN 0 THEN 'kept' WHEN payments THEN 'inserted' ELSE 'updated' END AS change
FROM (SELECT tipo_chave, us, false AS fresh FROM history
      UNION ALL SELECT tipo_chave, us, true FROM accepted)
GROUP BY 1, 2
"""

COUNTER_VERSIONS = f"""
WITH {HISTORY}, {published_count_cte("versions", "history")}
SELECT tipo_chave, make_timestamp(published_us) AS published_at,
    make_timestamp(window_us) AS window_start, running AS recent_count,
    make_timestamp(least(
        published_us + {TTL},
        lead(published_us) OVER (PARTITION BY tipo_chave ORDER BY published_us))) AS valid_until
FROM versions
"""

COUNTER_SNAPSHOT = f"""
WITH {HISTORY}, {published_count_cte("versions", "history")}
SELECT {_STORE_KEY} AS store_key, running::VARCHAR AS store_value,
    make_timestamp(window_us) AS window_start, make_timestamp(published_us + {TTL}) AS expires_at,
    max(published_us) OVER () < published_us + {TTL} AS live
FROM versions QUALIFY published_us = max(published_us) OVER (PARTITION BY tipo_chave)
"""

COUNTS_AS_OF_PAYMENTS = f"""
WITH {HISTORY}, {asof_count_cte("seen", "history", "history")}
SELECT txn_id, tipo_chave, event_time, recent_count FROM seen
"""

LOOKUP_STATUS = f"""
WITH {REQUESTS}, {served_count_cte("served")}
SELECT request_id, tipo_chave, write_id, status, recent_count FROM served
"""

EXPIRY_GAPS = f"""
WITH {REQUESTS}, {served_count_cte("served")}
SELECT write_id, tipo_chave, make_timestamp(written_us + {TTL}) AS expired_at,
    (SELECT make_timestamp(min(epoch_us(written_at))) FROM counter_writes w
     WHERE w.store_key = s.store_key AND epoch_us(written_at) > s.written_us) AS restored_at,
    count(*) AS requests, sum(valor_pix) AS amount
FROM served s WHERE status = 'expired' GROUP BY write_id, tipo_chave, store_key, written_us
"""

STALE_READS = f"""
WITH {REQUESTS},
fresh_writes AS (
    SELECT * FROM counter_writes
    QUALIFY (max(window_start) OVER (PARTITION BY store_key ORDER BY written_at, write_id)
        > window_start) IS NOT TRUE),
{served_count_cte("served")}, {served_count_cte("ideal", "fresh_writes")}
SELECT request_id, s.write_id, s.recent_count AS served_count, i.recent_count AS newest_count,
    (served_count > 10) != (newest_count > 10) AS rule_differs
FROM served s JOIN ideal i USING (request_id)
WHERE s.status IN ('live', 'unreadable') AND s.write_id NOT IN (SELECT write_id FROM fresh_writes)
"""

SERVING_SKEW = f"""
WITH {REQUESTS}, {MESSAGES}, {served_count_cte("served")},
readers AS (SELECT tipo_chave, us, recent_count AS online FROM served),
{asof_count_cte("compared", "readers", "accepted")}
SELECT make_timestamp({floor_to_period("us", HOUR)}) AS hour_start, tipo_chave, count(*) AS requests,
    count(*) FILTER (online != recent_count) AS mismatches,
    avg(abs(online - recent_count)) AS mean_abs_error,
    count(*) FILTER (online > 10 AND recent_count <= 10) AS extra_blocks,
    count(*) FILTER (online <= 10 AND recent_count > 10) AS missed_blocks
FROM compared GROUP BY ALL
"""

LATENESS_LOSSES = f"""
WITH {MESSAGES},
arrivals AS (SELECT *, {floor_to_period("epoch_us(appended_at)", TICK)} AS slice_us FROM accepted),
frontiers AS (
    SELECT slice_us + {2 * TICK} AS from_us, max(max(us)) OVER (ORDER BY slice_us) AS frontier
    FROM arrivals GROUP BY slice_us),
judged AS (
    SELECT tipo_chave, window_us, frontier, unnest([0, 60, 300, 900, 3600]) AS delay_seconds
    FROM arrivals ASOF LEFT JOIN frontiers ON slice_us >= from_us)
SELECT delay_seconds, tipo_chave, count(*) AS accepted, count(*) FILTER (late) AS dropped,
    count(DISTINCT window_us) FILTER (late) AS windows_hit
FROM (SELECT *, window_us + {WINDOW} + delay_seconds::BIGINT * {MICROS_PER_SECOND} <= frontier AS late
      FROM judged)
GROUP BY ALL
"""

TOPIC_WINDOW_COUNTS = f"""
WITH {MESSAGES}
SELECT tipo_chave, make_timestamp(window_us) AS window_start, count(*) AS payments
FROM accepted GROUP BY ALL
"""

COUNTS_WITHOUT_LATE_MESSAGES = f"""
WITH {MESSAGES},
batches AS (
    SELECT msg_id, dense_rank() OVER (ORDER BY {floor_to_period("epoch_us(appended_at)", 6 * HOUR)}) AS n
    FROM topic_messages),
batched AS (SELECT * FROM accepted JOIN batches USING (msg_id))
SELECT tipo_chave, make_timestamp(window_us) AS window_start, count(*) AS payments
FROM batched b
WHERE (window_us + {WINDOW + 60 * MICROS_PER_SECOND}
    <= (SELECT max(us) FROM batched earlier WHERE earlier.n <= b.n - 2)) IS NOT TRUE
GROUP BY ALL
"""

#: All columns of the online table except the write timestamp, which uses wall-clock time.
LATEST_WINDOW_ENTRIES = f"""
WITH {MESSAGES}
SELECT {_STORE_KEY} AS store_key, tipo_chave, make_timestamp(window_us) AS window_start,
    count(*) AS recent_count, 360 AS ttl_seconds
FROM accepted GROUP BY tipo_chave, window_us
QUALIFY window_us = max(window_us) OVER (PARTITION BY tipo_chave)
"""

SLIDING_COUNTS = f"""
WITH {MESSAGES}
SELECT tipo_chave, make_timestamp(start_us) AS window_start,
    make_timestamp(start_us + {WINDOW}) AS window_end, count(*) AS payments
FROM (SELECT tipo_chave, {floor_to_period("us", TICK)} - {TICK} * unnest(range(10)) AS start_us
      FROM accepted)
GROUP BY ALL
"""
