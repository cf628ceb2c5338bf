"""DuckDB SQL equivalents of the queries in :mod:`fraudlens.plans.ingest`."""

from fraudlens.plans.common_sql import (
    FIELDS,
    HOUR,
    MESSAGES,
    REQUESTS,
    MICROS_PER_SECOND,
    WINDOW,
    coerced_integer,
    coerced_number,
    floor_to_period,
)

PARSED_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_id, txn_id, account_id, {FIELDS}, rejected FROM parsed
"""

ACCEPTED_PAYMENTS = f"""
WITH {MESSAGES}
SELECT msg_id, txn_id, account_id, pay_key, {FIELDS} FROM accepted
"""

REJECTED_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_id, topic_partition, topic_offset, try(decode(payload)) AS payload_text
FROM parsed WHERE rejected
"""

REJECTION_REASONS = f"""
WITH {MESSAGES},
judged AS (
    SELECT *, make_timestamp({floor_to_period("epoch_us(appended_at)", HOUR)}) AS hour_start,
        count(*) OVER (PARTITION BY hour_start) AS traffic,
        CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN concat({FIELDS}) = '' THEN 'unreadable'
            ELSE concat_ws(',', if(valor_pix IS NULL, 'valor_pix', NULL),
                if(tipo_chave IS NULL, 'tipo_chave', NULL),
                if(event_time IS NULL, 'event_time', NULL)) END AS reason
    FROM parsed)
SELECT hour_start, reason, count(*) AS messages, count(*) / min(traffic) AS share,
    min(msg_id) AS first_msg_id
FROM judged WHERE rejected GROUP BY ALL
"""

RECOVERED_PAYMENTS = f"""
WITH {MESSAGES},
repaired AS (
    SELECT msg_id, coalesce(valor_pix, {coerced_number("valor_pix")}) AS valor_pix,
        {coerced_integer("hora_transacao")} AS hora_transacao,
        {coerced_integer("score_conta_origem")} AS score_conta_origem,
        {coerced_integer("tipo_chave")} AS tipo_chave, is_fraude, event_time
    FROM parsed WHERE rejected)
SELECT * FROM repaired
WHERE valor_pix IS NOT NULL AND tipo_chave IS NOT NULL AND event_time IS NOT NULL
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {MESSAGES},
members AS (
    SELECT msg_id, appended_at, member.key AS field, arg_max(member.type, member.id) AS kind
    FROM (SELECT * FROM documents WHERE json_type(doc) = 'OBJECT') d, json_each(d.doc) AS member
    GROUP BY ALL)
SELECT field,
    CASE WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    list_contains(string_split('{FIELDS}', ', '), field) AS in_schema,
    count(*) AS messages,
    make_timestamp(epoch_us(min(appended_at))) AS first_seen,
    make_timestamp(epoch_us(max(appended_at))) AS last_seen
FROM members GROUP BY ALL
"""

ROUTED_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_id, 'history' AS route, {FIELDS},
    count(*) OVER (PARTITION BY tipo_chave, window_us) AS window_count
FROM accepted
UNION ALL BY NAME
SELECT msg_id, 'dead_letter' AS route FROM parsed WHERE rejected
"""

ROUTES_AFTER_RESTART = f"""
WITH {MESSAGES},
runs AS (SELECT *, appended_at < TIMESTAMPTZ '2025-03-18 15:02:30+00' AS early FROM accepted),
judged AS (
    SELECT *, NOT early
        AND window_us + {WINDOW + 60 * MICROS_PER_SECOND} <= (SELECT max(us) FROM runs WHERE early) AS late
    FROM runs)
SELECT msg_id, 'history' AS route,
    count(*) FILTER (late IS NOT TRUE) OVER (PARTITION BY tipo_chave, window_us) AS window_count
FROM judged
UNION ALL
SELECT msg_id, 'dead_letter', NULL FROM parsed WHERE rejected
"""

VALIDATED_ROUTES = f"""
WITH {MESSAGES}
SELECT msg_id,
    CASE WHEN rejected THEN 'missing_field'
        WHEN NOT isfinite(valor_pix) OR valor_pix <= 0 THEN 'bad_amount'
        WHEN us - epoch_us(appended_at) > {60 * MICROS_PER_SECOND} THEN 'future_time'
        ELSE 'ok' END AS outcome,
    CASE outcome WHEN 'ok' THEN 'history' WHEN 'missing_field' THEN 'dead_letter'
        ELSE 'quarantine' END AS route
FROM parsed
"""

SUBSCRIPTION_PROGRESS = """
SELECT topic_partition, count(*) AS messages, min(topic_offset) AS first_offset,
    max(topic_offset) AS last_offset,
    last_offset - first_offset + 1 - count(DISTINCT topic_offset) AS lost_offsets,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM topic_messages WHERE appended_at >= TIMESTAMPTZ '2025-03-17 06:00:00+00'
GROUP BY topic_partition
"""

DEAD_LETTER_BYTES = f"""
WITH {MESSAGES}
SELECT msg_id, hex(payload) AS payload_hex FROM parsed WHERE rejected
"""

DISTINCT_EVENTS = f"""
WITH {MESSAGES}
SELECT DISTINCT txn_id, {FIELDS} FROM accepted WHERE txn_id IS NOT NULL
UNION ALL
SELECT txn_id, {FIELDS} FROM accepted WHERE txn_id IS NULL
"""

UNPUBLISHED_REQUESTS = f"""
WITH {REQUESTS}
SELECT request_id, txn_id, make_timestamp(us) AS received_at FROM valid_requests r
WHERE txn_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM topic_messages m
    WHERE m.txn_id = r.txn_id AND epoch_us(m.appended_at) BETWEEN r.us AND r.us + {360 * MICROS_PER_SECOND})
"""
