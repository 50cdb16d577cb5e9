"""Plain SQL equivalents of the exact streaming jobs' results after all input has been processed."""

from paysift.queries.inputs_sql import (
    CYCLES_CTE,
    EDGES_CTE,
    RELAYS_CTE,
    PARSED_LINES_CTE,
    TRANSFERS_CTE,
    VALID_PAYMENTS_CTE,
)

FILE_RECONCILIATION = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, count(*) AS line_count, count(tx_id) AS accepted_lines,
    count(*) FILTER (line_no <> 1 AND tx_id IS NULL) AS rejected_lines,
    count(*) FILTER (is_laundering = 1) AS laundering_lines, min(tx_ts) AS first_ts, max(tx_ts) AS last_ts
FROM payment_lines LEFT JOIN delivered ON tx_id = line_id GROUP BY file_name"""

HOURLY_TOTALS = f"""
WITH {VALID_PAYMENTS_CTE}
SELECT date_trunc('hour', tx_ts) AS hour_start, count(*) AS total_transactions,
    count(*) FILTER (is_laundering = 1) AS laundering_transactions,
    100 * avg((is_laundering = 1)::INT) AS laundering_pct
FROM valid GROUP BY ALL"""

FAN_ALERTS = f"""
WITH {EDGES_CTE}
SELECT account, pattern, tx_id, tx_ts, counterparty
FROM (SELECT src AS account, 'FAN_OUT' AS pattern, dst AS counterparty, first_tx_id AS tx_id FROM edges
      UNION ALL SELECT dst, 'FAN_IN', src, first_tx_id FROM edges)
JOIN valid USING (tx_id)
QUALIFY row_number() OVER (PARTITION BY account, pattern ORDER BY tx_id) = 5"""

PASS_THROUGH_PAIRS = f"""
WITH {TRANSFERS_CTE}, {RELAYS_CTE}
SELECT after_id AS in_tx_id, tx_id AS out_tx_id, src AS account,
    date_sub('minute', after_ts, tx_ts)::INT AS held_minutes
FROM followers WHERE shrinks"""

CYCLE_ALERTS = f"WITH RECURSIVE {EDGES_CTE}, {CYCLES_CTE} SELECT accounts, length, last_tx_id AS closing_tx_id FROM cycles"
