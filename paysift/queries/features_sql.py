"""Reference SQL for the exact feature queries."""

from paysift.queries.inputs_sql import (
    CYCLES_CTE,
    EDGES_CTE,
    NODES_CTE,
    PARSED_LINES_CTE,
    VALID_PAYMENTS_CTE,
)
from paysift.schema import FEATURE_COLUMNS


def _build_features_sql(payments_table: str) -> str:
    return f"""(
    SELECT tx_id, amount_paid, amount_received, amount_received / (amount_paid + 1e-9) AS amount_ratio,
        (payment_currency <> receiving_currency)::DOUBLE AS is_cross_currency,
        (hour(tx_ts) IN (23, 0, 1, 2, 3, 4, 5))::DOUBLE AS is_night,
        (dense_rank() OVER (ORDER BY payment_format NULLS FIRST))::DOUBLE AS payment_format_idx,
        count(*) OVER sender AS from_tx_count, avg(amount_paid) OVER sender AS from_tx_avg_amt,
        max(amount_paid) OVER sender AS from_tx_max_amt,
        count(DISTINCT to_account) OVER sender AS from_unique_destinations,
        count(*) OVER receiver AS to_tx_count, avg(amount_received) OVER receiver AS to_tx_avg_amt,
        count(DISTINCT from_account) OVER receiver AS to_unique_sources,
        count(DISTINCT payment_currency) OVER sender AS from_currency_diversity,
        is_laundering, hour(tx_ts)::INT AS hour
    FROM {payments_table} WINDOW sender AS (PARTITION BY from_account), receiver AS (PARTITION BY to_account)
)"""


_FEATURES_CTE = f"{VALID_PAYMENTS_CTE}, features AS {_build_features_sql('valid')}"

EXACT_FEATURES = f"WITH {_FEATURES_CTE} SELECT * EXCLUDE (hour) FROM features"

ROW_FEATURES = f"WITH {_FEATURES_CTE} SELECT tx_id, is_cross_currency, amount_ratio, hour, is_night FROM features"

FORMAT_CODES = f"""
WITH {VALID_PAYMENTS_CTE}
SELECT payment_format, (row_number() OVER (ORDER BY payment_format NULLS FIRST))::DOUBLE AS payment_format_idx,
    count(*) AS payment_count
FROM valid GROUP BY payment_format"""

SENDER_PROFILES = f"""
WITH {VALID_PAYMENTS_CTE}
SELECT from_account, count(*) AS from_tx_count, avg(amount_paid) AS from_tx_avg_amt,
    max(amount_paid) AS from_tx_max_amt,
    count(DISTINCT to_account) AS from_unique_destinations, count(DISTINCT payment_currency) AS from_currency_diversity
FROM valid GROUP BY from_account"""

RECEIVER_PROFILES = f"""
WITH {VALID_PAYMENTS_CTE}
SELECT to_account, count(*) AS to_tx_count, avg(amount_received) AS to_tx_avg_amt,
    count(DISTINCT from_account) AS to_unique_sources
FROM valid GROUP BY to_account"""

IMPUTED_FEATURES = f"""
WITH {_FEATURES_CTE}
SELECT tx_id,
    coalesce(amount_received, avg(amount_received) OVER (), 0) AS amount_received,
    coalesce(amount_ratio, avg(amount_ratio) OVER (), 0) AS amount_ratio,
    coalesce(is_cross_currency, avg(is_cross_currency) OVER (), 0) AS is_cross_currency,
    coalesce(is_night, avg(is_night) OVER (), 0) AS is_night,
    coalesce(to_tx_avg_amt, avg(to_tx_avg_amt) OVER (), 0) AS to_tx_avg_amt,
    (5 - list_count([amount_received, amount_ratio, is_cross_currency, is_night, to_tx_avg_amt]))::INT AS filled_count
FROM features"""

POINT_IN_TIME_PROFILES = f"""
WITH {VALID_PAYMENTS_CTE}
SELECT tx_id, count(*) OVER sender AS from_tx_count, avg(amount_paid) OVER sender AS from_tx_avg_amt,
    max(amount_paid) OVER sender AS from_tx_max_amt, count(DISTINCT to_account) OVER sender AS from_unique_destinations,
    count(DISTINCT payment_currency) OVER sender AS from_currency_diversity, count(*) OVER receiver AS to_tx_count,
    avg(amount_received) OVER receiver AS to_tx_avg_amt, count(DISTINCT from_account) OVER receiver AS to_unique_sources
FROM valid WHERE tx_ts IS NOT NULL
WINDOW sender AS (PARTITION BY from_account ORDER BY epoch_us(tx_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    receiver AS (PARTITION BY to_account ORDER BY epoch_us(tx_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SENDER_VELOCITY = f"""
WITH {VALID_PAYMENTS_CTE}
SELECT tx_id,
    count(*) OVER (PARTITION BY from_account ORDER BY epoch_us(tx_ts) RANGE 86399999999 PRECEDING) AS payments_24h,
    sum(amount_paid) OVER (
        PARTITION BY from_account, payment_currency ORDER BY epoch_us(tx_ts) RANGE 86399999999 PRECEDING
    ) AS paid_24h
FROM valid WHERE tx_ts IS NOT NULL AND from_account IS NOT NULL"""

GRAPH_FEATURES = f"""
WITH RECURSIVE {EDGES_CTE}, {CYCLES_CTE}, {NODES_CTE}, on_cycles AS (
    SELECT DISTINCT unnest(members) AS src, unnest(list_append(members[2:], members[1])) AS dst FROM cycles
)
SELECT tx_id,
    if(from_account IS NULL, NULL, coalesce(s.out_degree, 0)) AS from_out_degree,
    if(from_account IS NULL, NULL, coalesce(s.in_degree, 0)) AS from_in_degree,
    if(to_account IS NULL, NULL, coalesce(r.out_degree, 0)) AS to_out_degree,
    if(to_account IS NULL, NULL, coalesce(r.in_degree, 0)) AS to_in_degree,
    coalesce(back.src <> back.dst, false) AS has_reverse_edge, c.src IS NOT NULL AS on_cycle
FROM valid
LEFT JOIN nodes s ON s.account = from_account
LEFT JOIN nodes r ON r.account = to_account
LEFT JOIN edges back ON back.src = to_account AND back.dst = from_account
LEFT JOIN on_cycles c ON c.src = from_account AND c.dst = to_account"""

# Delivered rows get a null label here to distinguish them from historical rows.
FEATURE_DRIFT = f"""
WITH {_FEATURES_CTE}, {PARSED_LINES_CTE}, scored AS (
    SELECT line_id AS tx_id, * EXCLUDE (is_laundering) FROM parsed WHERE reason IS NULL OR reason = 'missing_label'
), codes AS (
    SELECT DISTINCT payment_format, payment_format_idx AS code FROM valid JOIN features USING (tx_id)
), sides AS (
    SELECT * FROM features UNION ALL
    SELECT f.* REPLACE (code AS payment_format_idx)
    FROM {_build_features_sql("(FROM valid UNION ALL BY NAME FROM scored)")} f JOIN scored s USING (tx_id)
    LEFT JOIN codes ON codes.payment_format IS NOT DISTINCT FROM s.payment_format
    WHERE f.is_laundering IS NULL
), stacked AS MATERIALIZED (
    SELECT is_laundering IS NOT NULL AS in_history, feature, if(isfinite(value), round_even(value, 6), NULL) AS value
    FROM (SELECT COLUMNS(*)::DOUBLE FROM sides) UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURE_COLUMNS)}))
), cuts AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted
        FROM stacked WHERE in_history AND value IS NOT NULL GROUP BY ALL
    )
), totals AS (
    SELECT feature, count(*) FILTER (in_history) AS history_rows, count(*) FILTER (NOT in_history) AS delivery_rows,
        count(*) FILTER (in_history AND value IS NULL) AS history_missing,
        count(*) FILTER (NOT in_history AND value IS NULL) AS delivery_missing
    FROM unnest({list(FEATURE_COLUMNS)}) names(feature) LEFT JOIN stacked USING (feature) GROUP BY ALL
), shares AS (
    SELECT feature, if(value IS NULL, -1, coalesce(len([cut FOR cut IN cuts IF cut < value]), 0)) AS bin,
        greatest(count(*) FILTER (in_history) / any_value(history_rows), 0.0001) AS h,
        greatest(count(*) FILTER (NOT in_history) / any_value(delivery_rows), 0.0001) AS d
    FROM stacked LEFT JOIN cuts USING (feature) JOIN totals USING (feature)
    WHERE history_rows > 0 AND delivery_rows > 0 GROUP BY feature, bin
)
SELECT *, (SELECT sum((d - h) * ln(d / h)) FROM shares WHERE shares.feature = totals.feature) AS psi FROM totals"""
