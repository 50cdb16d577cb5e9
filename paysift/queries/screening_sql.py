"""Plain SQL equivalents of the exact screening queries."""

from paysift.queries.inputs_sql import (
    EDGES_CTE,
    FLAGS_CTE,
    VALID_PAYMENTS_CTE,
    round_half_even_sql,
)

_SCORES_CTE = (
    "scores AS (SELECT DISTINCT * FROM screening_scores WHERE isfinite(score))"
)

_METRICS_CTE = f"""{VALID_PAYMENTS_CTE}, {_SCORES_CTE},
cases AS (SELECT model, score, is_laundering = 1 AS positive FROM scores JOIN valid USING (tx_id)),
counts AS (
    SELECT model, count(*) FILTER (positive AND score > 0.5) AS tp,
        count(*) FILTER (NOT positive AND score > 0.5) AS fp,
        count(*) FILTER (positive AND score <= 0.5) AS fn, count(*) FILTER (NOT positive AND score <= 0.5) AS tn,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_one, if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn)) AS f1_zero
    FROM cases GROUP BY model
), confusion AS (
    SELECT model, tp, fp, fn, tn, {round_half_even_sql("(tp + tn) / (tp + fp + fn + tn)", 4)} AS accuracy,
        {round_half_even_sql("tp / (tp + fp + 1e-9)", 4)} AS "precision", {round_half_even_sql("tp / (tp + fn + 1e-9)", 4)} AS recall,
        {round_half_even_sql("f1_one", 4)} AS f1_positive,
        {round_half_even_sql("(f1_one * (tp + fn) + f1_zero * (tn + fp)) / (tp + fp + fn + tn)", 4)} AS f1_weighted
    FROM counts
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY score) + (count(*) OVER (PARTITION BY model, score) - 1) / 2
            AS mid_rank,
        avg(positive::INT) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here
    FROM cases
), areas AS (
    SELECT model, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
        (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY model
)"""

CONFUSION_METRICS = f"WITH {_METRICS_CTE} SELECT * FROM confusion"

EXACT_AUC = f"WITH {_METRICS_CTE} SELECT * FROM areas"

BEST_MODEL = f"""
WITH {_METRICS_CTE}
SELECT model, {round_half_even_sql("auc", 4)} AS auc, f1_weighted AS f1, "precision", recall
FROM areas JOIN confusion USING (model) WHERE areas.auc IS NOT NULL
UNION ALL SELECT 'N/A', NULL, NULL, NULL, NULL
ORDER BY auc DESC NULLS LAST, model LIMIT 1"""

THRESHOLD_SWEEP = f"""
WITH {_METRICS_CTE}
SELECT model, threshold::INT AS threshold_pct, count(*) FILTER (positive AND score > threshold / 100) AS tp,
    count(*) FILTER (NOT positive AND score > threshold / 100) AS fp, count(*) FILTER (positive) - tp AS fn,
    tp / (tp + fp + 1e-9) AS "precision", tp / (tp + fn + 1e-9) AS recall
FROM (SELECT *, unnest(range(100)) AS threshold FROM cases) GROUP BY model, threshold"""

AVERAGE_PRECISION = f"""
WITH {_METRICS_CTE}
SELECT model, count(*) AS cases, count(*) FILTER (positive) AS positives, avg(positive::INT) AS base_rate,
    avg(precision_here) FILTER (positive) AS average_precision
FROM ranked GROUP BY model"""

DAILY_ALERT_QUEUE = f"""
WITH {_SCORES_CTE}
SELECT model, tx_ts::DATE AS tx_date,
    (row_number() OVER (PARTITION BY model, tx_ts::DATE ORDER BY score DESC, tx_id))::INT AS queue_rank,
    tx_id, score, from_account, to_account, is_laundering
FROM scores JOIN payments USING (tx_id) WHERE isfinite(amount_paid) AND amount_paid > 0 AND tx_ts IS NOT NULL
QUALIFY queue_rank <= 20"""

TWO_LAYER_ALERTS = f"""
WITH RECURSIVE {EDGES_CTE}, {FLAGS_CTE}, {_SCORES_CTE}, by_model AS (
    SELECT account, count(DISTINCT tx_id) FILTER (score > 0.5) AS alerted_payments, max(score) AS max_score
    FROM (SELECT tx_id, unnest([from_account, to_account]) AS account FROM valid
          WHERE from_account IS NOT NULL AND to_account IS NOT NULL)
    LEFT JOIN scores USING (tx_id) GROUP BY account
)
SELECT account,
    CASE WHEN alerted_payments = 0 THEN 'graph' WHEN is_fan_out OR is_fan_in OR on_cycle THEN 'both' ELSE 'model' END
        AS layer,
    alerted_payments, max_score
FROM flags JOIN by_model USING (account) WHERE is_fan_out OR is_fan_in OR on_cycle OR alerted_payments > 0"""
