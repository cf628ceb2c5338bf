"""DuckDB SQL reference queries for the exact results of :mod:`fraudlens.plans.evaluation`."""

from fraudlens.plans.common_sql import FEATURES, HISTORY, REQUESTS, RUNS, score_cte

_SCORED_CTES = f"""{HISTORY}, {RUNS}, {score_cte("scored", "usable")}"""


def _pr_auc_cte(keys: str) -> str:
    """Build the ``areas`` CTE with the trapezoidal ``pr_auc`` of ``scored`` grouped by ``keys``."""
    return f"""
points AS (
    SELECT {keys}, round(score, 6) AS cutoff,
        sum(sum(is_fraude)) OVER falling / sum(count(*)) OVER falling AS height,
        sum(is_fraude) / nullif(sum(sum(is_fraude)) OVER (PARTITION BY {keys}), 0) AS width
    FROM scored GROUP BY {keys}, cutoff
    WINDOW falling AS (PARTITION BY {keys} ORDER BY cutoff DESC)),
areas AS (
    SELECT {keys}, coalesce(sum(width * (height + former) / 2), 0) AS pr_auc
    FROM (SELECT *, lag(height, 1, height) OVER (PARTITION BY {keys} ORDER BY cutoff DESC) AS former
          FROM points)
    GROUP BY ALL)"""


HISTORY_SCORES = f"""
WITH RECURSIVE {HISTORY}, {RUNS}, {score_cte("scored", "scorable")}
SELECT txn_id, event_time, model_version, score, (score > 0.5)::INTEGER AS prediction FROM scored
"""

PRECISION_RECALL_CURVE = f"""
WITH RECURSIVE {_SCORED_CTES}
SELECT floor(score * 1000000 + 0.5)::INTEGER AS cutoff_ppm,
    (sum(sum(is_fraude)) OVER falling)::BIGINT AS true_positives,
    (sum(sum(1 - is_fraude)) OVER falling)::BIGINT AS false_positives,
    true_positives / (true_positives + false_positives) AS "precision",
    coalesce(true_positives / nullif(sum(sum(is_fraude)) OVER (), 0), 0) AS recall
FROM scored GROUP BY cutoff_ppm WINDOW falling AS (ORDER BY cutoff_ppm DESC)
"""

AMOUNTS_BY_CUTOFF = f"""
WITH RECURSIVE {_SCORED_CTES}
SELECT cutoff, count(*) FILTER (score > cutoff) AS blocked,
    coalesce(sum(valor_pix) FILTER (score > cutoff AND is_fraude = 1), 0) AS fraud_stopped,
    coalesce(sum(valor_pix) FILTER (score <= cutoff AND is_fraude = 1), 0) AS fraud_missed,
    coalesce(sum(valor_pix) FILTER (score > cutoff AND is_fraude = 0), 0) AS legitimate_blocked,
    count(*) FILTER (score > cutoff AND is_fraude = 1) AS fraud_stopped_payments,
    count(*) FILTER (score <= cutoff AND is_fraude = 1) AS fraud_missed_payments,
    count(*) FILTER (score > cutoff AND is_fraude = 0) AS legitimate_blocked_payments
FROM (SELECT *, unnest(range(1, 20)) / 20 AS cutoff FROM scored) GROUP BY cutoff
"""

PR_AUC_BY_VERSION = f"""
WITH RECURSIVE {HISTORY},
registered AS (SELECT * FROM model_runs WHERE model_version IS NOT NULL),
{score_cte("scored", "usable", "registered")}, {_pr_auc_cte("run_id")}
SELECT model_name, model_version, num_trees, max_depth, registered.pr_auc AS logged_pr_auc,
    (SELECT count(*) FROM usable) AS usable_rows,
    (SELECT count(*) FROM usable WHERE is_fraude = 1) AS frauds,
    coalesce(areas.pr_auc, 0) AS pr_auc
FROM registered LEFT JOIN areas USING (run_id)
"""

CALIBRATION_BANDS = f"""
WITH RECURSIVE {_SCORED_CTES}
SELECT least(floor(score * 10), 9)::INTEGER AS band, count(*) AS payments,
    sum(is_fraude)::BIGINT AS frauds, avg(score) AS mean_score, avg(is_fraude) AS fraud_rate,
    avg((score - is_fraude) ** 2) AS brier
FROM scored GROUP BY ALL
"""

DAILY_QUALITY = f"""
WITH RECURSIVE {_SCORED_CTES}, {_pr_auc_cte("event_date, tipo_chave")}
SELECT event_date, tipo_chave,
    count(*) FILTER (score > 0.5 AND is_fraude = 1) AS true_positives,
    count(*) FILTER (score > 0.5 AND is_fraude = 0) AS false_positives,
    count(*) FILTER (score <= 0.5 AND is_fraude = 1) AS false_negatives,
    count(*) FILTER (score <= 0.5 AND is_fraude = 0) AS true_negatives, pr_auc
FROM scored JOIN areas USING (event_date, tipo_chave) GROUP BY ALL
"""

PREDICTION_FLIPS = f"""
WITH RECURSIVE {REQUESTS}, {RUNS},
{score_cte("former", "valid_requests", "previous_run")}, {score_cte("present", "valid_requests")}
SELECT request_id, former.score AS previous_score, present.score AS current_score,
    if(present.score > 0.5, 'newly_blocked', 'newly_approved') AS change
FROM former JOIN present USING (request_id) WHERE (former.score > 0.5) != (present.score > 0.5)
"""

_UNPIVOT_FEATURES = (
    f"unnest(string_split('{FEATURES}', ', ')) AS feature, unnest([{FEATURES}]) AS x"
)

POPULATION_DRIFT = f"""
WITH {HISTORY}, {REQUESTS},
baseline AS (SELECT {_UNPIVOT_FEATURES} FROM usable),
live AS (SELECT make_timestamp(us)::DATE AS request_date, {_UNPIVOT_FEATURES}
         FROM valid_requests),
cuts AS (
    SELECT feature, len(sorted) AS total,
        list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM baseline GROUP BY feature)),
expected AS (
    SELECT feature, len([e FOR e IN edges IF e < x]) AS bin, count(*) AS n
    FROM baseline JOIN cuts USING (feature) GROUP BY 1, 2),
seen AS (
    SELECT request_date, feature, len([e FOR e IN edges IF e < x]) AS bin, count(*) AS n
    FROM live JOIN cuts USING (feature) GROUP BY 1, 2, 3),
grid AS (
    SELECT request_date, feature, requests, total, len(edges) + 1 AS bins,
        unnest(range(len(edges) + 1)) AS bin
    FROM (SELECT request_date, feature, count(*) AS requests FROM live GROUP BY ALL)
    JOIN cuts USING (feature)),
shares AS (
    SELECT request_date, feature, bins, requests,
        (coalesce(seen.n, 0) + 0.5) / (requests + 0.5 * bins) AS p,
        (coalesce(expected.n, 0) + 0.5) / (total + 0.5 * bins) AS q
    FROM grid LEFT JOIN seen USING (request_date, feature, bin)
    LEFT JOIN expected USING (feature, bin))
SELECT request_date, feature, bins::INTEGER AS bins, requests, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
"""

FEATURE_CONTRIBUTIONS = f"""
WITH RECURSIVE {REQUESTS}, {RUNS},
nodes AS MATERIALIZED (
    SELECT *, n_fraud / greatest(n_legit + n_fraud, 1) AS share
    FROM forest_nodes SEMI JOIN current_run USING (run_id)),
steps AS (
    SELECT request_id, [{FEATURES}] AS inputs, tree_no, node_no, -1 AS credited, share AS credit
    FROM valid_requests, nodes WHERE node_no = 0
    UNION ALL
    SELECT request_id, inputs, child.tree_no, child.node_no, parent.feature_no,
        child.share - parent.share
    FROM steps JOIN nodes parent USING (tree_no, node_no)
    JOIN nodes child ON child.tree_no = parent.tree_no AND child.node_no
        = if(inputs[parent.feature_no + 1] <= parent.threshold, parent.left_no, parent.right_no))
SELECT request_id, fsum(credit) / count(DISTINCT tree_no) AS score,
    favg(credit) FILTER (credited = -1) AS base_score,
    fsum(if(credited = 0, credit, 0)) / count(DISTINCT tree_no) AS from_amount,
    fsum(if(credited = 1, credit, 0)) / count(DISTINCT tree_no) AS from_hour,
    fsum(if(credited = 2, credit, 0)) / count(DISTINCT tree_no) AS from_standing,
    fsum(if(credited = 3, credit, 0)) / count(DISTINCT tree_no) AS from_key_type
FROM steps GROUP BY request_id
"""
