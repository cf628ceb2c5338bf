"""DuckDB SQL equivalents of the queries in :mod:`fraudlens.plans.history`."""

from fraudlens.plans.common_sql import (
    DAY,
    FEATURES,
    FIELDS,
    FINITE_AMOUNT_SUM,
    HISTORY,
    MESSAGES,
    REQUESTS,
    VERDICTS,
)

QUALITY_PROFILE = f"""
WITH {HISTORY}
SELECT event_date, count(*) AS row_count,
    count(*) - count(DISTINCT (txn_id, account_id, pay_key, {FIELDS})) AS repeated_rows,
    count(*) FILTER (hora_transacao IS NULL) AS null_hour,
    count(*) FILTER (score_conta_origem IS NULL) AS null_score,
    count(*) FILTER (NOT isfinite(valor_pix)) AS nonfinite_amount,
    count(*) FILTER (is_fraude IS NULL) AS unlabelled,
    count(*) FILTER (is_fraude NOT IN (0, 1)) AS bad_label,
    (SELECT count(*) FROM usable u WHERE u.event_date = h.event_date) AS usable_rows,
    (SELECT count(*) FROM usable u WHERE u.event_date = h.event_date AND u.is_fraude = 1)
        AS usable_frauds
FROM history h GROUP BY event_date
"""

#: All columns of the compaction report except the file count, which depends on the cluster.
DAILY_TOTALS = f"""
WITH {HISTORY}
SELECT event_date, count(*) AS row_count, count(DISTINCT txn_id) AS distinct_txns,
    count(is_fraude) AS labelled_rows, {FINITE_AMOUNT_SUM} AS amount,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM history GROUP BY event_date
"""

BACKFILL_EFFECT = f"""
WITH {HISTORY}, {MESSAGES},
merged AS (
    SELECT event_time, tipo_chave, valor_pix, false AS inserted FROM history
    UNION ALL
    SELECT event_time, tipo_chave, valor_pix, true FROM accepted ANTI JOIN history USING (txn_id)
    WHERE txn_id IS NOT NULL QUALIFY msg_id = min(msg_id) OVER (PARTITION BY txn_id))
SELECT event_time::DATE AS event_date, tipo_chave, count(*) FILTER (NOT inserted) AS rows_before,
    count(*) FILTER (inserted) AS rows_inserted, count(*) AS rows_after,
    {FINITE_AMOUNT_SUM} AS amount_after
FROM merged GROUP BY ALL
"""

RELABELLED_HISTORY = f"""
WITH {HISTORY}, {VERDICTS}
SELECT txn_id, event_time, h.is_fraude AS old_label,
    coalesce(v.is_fraude, h.is_fraude) AS is_fraude, report_id
FROM history h LEFT JOIN verdicts v USING (txn_id)
"""

VERDICT_DELAYS = f"""
WITH {HISTORY}, {VERDICTS},
delays AS (
    SELECT is_fraude, epoch_us(reported_at) - min(us) AS waited
    FROM verdicts JOIN (SELECT txn_id, us FROM history) USING (txn_id)
    GROUP BY txn_id, is_fraude, reported_at),
counts AS (
    SELECT if(waited < 0, -1, waited // {DAY})::INTEGER AS delay_days,
        count(*) FILTER (is_fraude = 1) AS frauds, count(*) FILTER (is_fraude = 0) AS legitimate
    FROM delays GROUP BY ALL)
SELECT *, sum(frauds) OVER (ORDER BY delay_days) / nullif(sum(frauds) OVER (), 0) AS frauds_known
FROM counts
"""

LABELLED_EXAMPLES = f"""
WITH {REQUESTS}
SELECT request_id, report_id, {FEATURES}, is_fraude,
    make_timestamp(epoch_us(f.reported_at)) AS reported_at
FROM valid_requests JOIN (SELECT DISTINCT * FROM fraud_reports) f USING (txn_id)
WHERE is_fraude IN (0, 1) AND epoch_us(f.reported_at) BETWEEN us AND us + {7 * DAY}
"""

#: The columns of the maintenance report that do not depend on the train/test split or the model.
MAINTAINED_HISTORY = f"""
WITH {HISTORY}, {MESSAGES}, {VERDICTS},
merged AS (
    SELECT txn_id, {FIELDS} FROM history
    UNION ALL
    SELECT txn_id, {FIELDS} FROM accepted ANTI JOIN history USING (txn_id)
    WHERE txn_id IS NOT NULL QUALIFY msg_id = min(msg_id) OVER (PARTITION BY txn_id)),
labelled AS (
    SELECT event_time, coalesce(v.is_fraude, m.is_fraude) AS label, label IN (0, 1)
        AND isfinite(valor_pix) AND hora_transacao IS NOT NULL AND score_conta_origem IS NOT NULL
        AS is_usable
    FROM merged m LEFT JOIN verdicts v USING (txn_id))
SELECT event_time::DATE AS event_date, count(*) AS row_count,
    count(*) FILTER (is_usable) AS usable_rows,
    count(*) FILTER (is_usable AND label = 1) AS usable_frauds
FROM labelled GROUP BY ALL
"""
