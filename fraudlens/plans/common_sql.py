"""CTEs and expressions shared by the DuckDB reference queries.

They are written for clarity, with as-of joins and full-partition windows that the Spark jobs avoid.
Timestamps are handled as epoch microseconds, in columns named ``us``, and returned as UTC.
"""

from fraudlens.functions.rules import APPROVED, BLOCKED, MODEL_REASON, VELOCITY_REASON

MICROS_PER_SECOND = 1_000_000
TICK = 30 * MICROS_PER_SECOND
WINDOW = 300 * MICROS_PER_SECOND
TTL = 360 * MICROS_PER_SECOND
HOUR = 3_600 * MICROS_PER_SECOND
DAY = 86_400 * MICROS_PER_SECOND

FEATURES = "valor_pix, hora_transacao, score_conta_origem, tipo_chave"
FIELDS = f"{FEATURES}, is_fraude, event_time"
FINITE_AMOUNT_SUM = "coalesce(sum(valor_pix) FILTER (isfinite(valor_pix)), 0)"

ALERT = "recent_count > 10 OR score > 0.5"
ACTION = f"if({ALERT}, '{BLOCKED}', '{APPROVED}')"
REASON = f"if(recent_count > 10, '{VELOCITY_REASON}', '{MODEL_REASON}')"
DECISION = (
    "CASE WHEN recent_count > 10 THEN 'blocked_by_rule' "
    "WHEN score > 0.5 THEN 'blocked_by_model' ELSE 'approved' END"
)


def floor_to_period(micros: str, period_micros: int) -> str:
    """Return SQL that floors ``micros`` to the start of its epoch-aligned period."""
    return (
        f"({micros} - ({micros} % {period_micros} + {period_micros}) % {period_micros})"
    )


def coerced_number(field: str) -> str:
    """Return SQL that casts ``field`` of JSON column ``doc``, quoted or not, to a finite double."""
    text = f"(doc ->> '{field}')"
    return f"""CASE WHEN (json_type(doc, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR regexp_full_match({text}, ' *[+-]?[0-9]+([.][0-9]+)? *'))
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def coerced_integer(field: str) -> str:
    """Return SQL that casts ``field`` of JSON column ``doc`` to a 32-bit integer, if integral."""
    number = coerced_number(field)
    return f"CASE WHEN ({number}) % 1 = 0 THEN try_cast({number} AS INTEGER) END"


def _typed_json_field(field: str, json_types: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{field}') IN ({json_types}) "
        f"THEN try_cast(doc ->> '{field}' AS {sql_type}) END"
    )


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"

#: ``documents`` adds the JSON column ``doc``, ``parsed`` adds the payment fields and
#: ``accepted`` filters out rejected messages.
MESSAGES = f"""
documents AS MATERIALIZED (
    SELECT *, try_cast(try(decode(payload)) AS JSON) AS doc FROM topic_messages),
typed AS (
    SELECT *,
        {_typed_json_field("valor_pix", _JSON_INTEGER_TYPES + ", 'DOUBLE'", "DOUBLE")} AS valor_pix,
        {_typed_json_field("hora_transacao", _JSON_INTEGER_TYPES, "INTEGER")} AS hora_transacao,
        {_typed_json_field("score_conta_origem", _JSON_INTEGER_TYPES, "INTEGER")} AS score_conta_origem,
        {_typed_json_field("tipo_chave", _JSON_INTEGER_TYPES, "INTEGER")} AS tipo_chave,
        {_typed_json_field("is_fraude", _JSON_INTEGER_TYPES, "INTEGER")} AS is_fraude,
        {_typed_json_field("event_time", "'VARCHAR'", "VARCHAR")} AS time_text,
        coalesce(
            {_typed_json_field("event_time", _JSON_INTEGER_TYPES, "BIGINT")} * {MICROS_PER_SECOND},
            epoch_us(try_cast(
                time_text || if(regexp_matches(time_text, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ))
        ) AS us
    FROM documents),
parsed AS MATERIALIZED (
    SELECT *, make_timestamp(us) AS event_time,
        valor_pix IS NULL OR tipo_chave IS NULL OR us IS NULL AS rejected
    FROM typed),
accepted AS (SELECT *, {floor_to_period("us", WINDOW)} AS window_us FROM parsed WHERE NOT rejected)"""

#: ``checked`` parses the features of all requests; ``valid_requests`` drops rows missing any.
REQUESTS = f"""
checked AS MATERIALIZED (
    SELECT *, epoch_us(received_at) AS us,
        {coerced_number("valor_pix")} AS valor_pix,
        {coerced_integer("hora_transacao")} AS hora_transacao,
        {coerced_integer("score_conta_origem")} AS score_conta_origem,
        {coerced_integer("tipo_chave")} AS tipo_chave
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM api_requests)),
valid_requests AS (
    SELECT * FROM checked
    WHERE valor_pix IS NOT NULL AND hora_transacao IS NOT NULL
        AND score_conta_origem IS NOT NULL AND tipo_chave IS NOT NULL)"""

#: ``history`` and its subsets ``scorable`` (valid features) and ``usable`` (also a valid label).
HISTORY = """
history AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
        epoch_us(event_time) AS us, make_timestamp(epoch_us(event_time))::DATE AS event_date
    FROM payment_history),
scorable AS (
    SELECT * FROM history
    WHERE isfinite(valor_pix) AND hora_transacao IS NOT NULL AND score_conta_origem IS NOT NULL),
usable AS (SELECT * FROM scorable WHERE is_fraude IN (0, 1))"""

#: The latest fraud report with a valid label for each payment.
VERDICTS = """
verdicts AS (
    SELECT * FROM fraud_reports WHERE txn_id IS NOT NULL AND is_fraude IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, report_id DESC) = 1)
"""

#: The runs of the two latest production model versions.
RUNS = """
newest_runs AS (
    SELECT * FROM model_runs WHERE model_name = 'fraud_prod' AND model_version IS NOT NULL
    ORDER BY model_version DESC LIMIT 2),
current_run AS (SELECT * FROM newest_runs ORDER BY model_version DESC LIMIT 1),
previous_run AS (SELECT * FROM newest_runs ORDER BY model_version LIMIT 1)"""


def served_count_cte(name: str, writes: str = "counter_writes") -> str:
    """Build a CTE that as-of joins ``valid_requests`` to the counter ``writes``.

    Each request gets the write it read, the lookup ``status`` and the served ``recent_count``.
    """
    return f"""
{name} AS (
    SELECT r.*, w.write_id, epoch_us(w.written_at) AS written_us,
        CASE WHEN regexp_full_match(w.store_value, ' *[+-]?[0-9]+ *')
            THEN try_cast(w.store_value AS BIGINT) END AS stored_count,
        CASE WHEN w.write_id IS NULL THEN 'missing'
            WHEN r.us - written_us >= {TTL} THEN 'expired'
            WHEN stored_count IS NULL THEN 'unreadable' ELSE 'live' END AS status,
        if(status = 'live', stored_count, 0) AS recent_count
    FROM (SELECT *, 'feature_store:tipo_chave:' || tipo_chave || ':qtd_5min' AS store_key
          FROM valid_requests) r
    ASOF LEFT JOIN (
        SELECT * FROM {writes}
        QUALIFY write_id = max(write_id) OVER (PARTITION BY store_key, written_at)) w
    ON r.store_key = w.store_key AND r.received_at >= w.written_at)"""


def published_count_cte(name: str, payments: str, key: str = "tipo_chave") -> str:
    """Build a CTE of running window counts per key, published after each tick with payments."""
    return f"""
{name} AS (
    SELECT {key}, tick_us + {TICK} AS published_us, window_us,
        (sum(n) OVER (PARTITION BY {key}, window_us ORDER BY tick_us))::BIGINT AS running
    FROM (SELECT {key}, {floor_to_period("us", TICK)} AS tick_us, {floor_to_period("us", WINDOW)} AS window_us,
              count(*) AS n
          FROM {payments} GROUP BY 1, 2, 3))"""


def asof_count_cte(
    name: str, left_table: str, payments: str, key: str = "tipo_chave"
) -> str:
    """Build CTEs that join the point-in-time ``recent_count`` of ``payments`` to ``left_table``."""
    return f"""{published_count_cte(f"{name}_versions", payments, key)},
{name} AS (
    SELECT r.*, if(r.us - v.published_us < {TTL}, v.running, 0) AS recent_count
    FROM {left_table} r ASOF LEFT JOIN {name}_versions v
    ON r.{key} = v.{key} AND r.us >= v.published_us)"""


def score_cte(name: str, input_table: str, runs: str = "current_run") -> str:
    """Build CTEs that score ``input_table`` with each model in ``runs`` by traversing its trees."""
    return f"""
{name}_walk AS (
    SELECT {FEATURES}, run_id, tree_no, 0 AS node_no
    FROM (SELECT DISTINCT {FEATURES} FROM {input_table}),
        (SELECT DISTINCT run_id, tree_no FROM forest_nodes SEMI JOIN {runs} USING (run_id))
    UNION ALL
    SELECT {FEATURES}, run_id, tree_no,
        if([{FEATURES}][feature_no + 1] <= threshold, left_no, right_no)
    FROM {name}_walk JOIN forest_nodes USING (run_id, tree_no, node_no) WHERE feature_no >= 0),
{name} AS (
    SELECT r.*, s.run_id, m.model_version, s.score
    FROM {input_table} r
    JOIN (SELECT {FEATURES}, run_id, favg(n_fraud / (n_legit + n_fraud)) AS score
          FROM {name}_walk JOIN forest_nodes USING (run_id, tree_no, node_no)
          WHERE feature_no < 0 GROUP BY ALL) s USING ({FEATURES})
    JOIN model_runs m USING (run_id))"""
