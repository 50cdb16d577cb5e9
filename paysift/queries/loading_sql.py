"""Reference SQL for the loading queries."""

from paysift.queries.inputs_sql import (
    PARSED_LINES_CTE,
    VALID_PAYMENTS_CTE,
    round_half_even_sql,
)

DELIVERY_TOTALS_CTE = f"""
totals AS (
    SELECT count(*) AS total_transactions, count(*) FILTER (is_laundering = 1) AS laundering_transactions,
        {round_half_even_sql("100 * laundering_transactions / nullif(total_transactions, 0)", 2)} AS laundering_pct
    FROM delivered
)"""

_MERGED_PAYMENTS_CTE = f"""{VALID_PAYMENTS_CTE}, {PARSED_LINES_CTE},
merged AS (SELECT 0 AS origin, * FROM valid UNION ALL BY NAME SELECT 1 AS origin, * FROM delivered)"""

ACCEPTED_LINES = (
    f"WITH {PARSED_LINES_CTE} SELECT tx_id AS line_id, * EXCLUDE (tx_id) FROM delivered"
)

REJECTED_LINES = f"""
WITH {PARSED_LINES_CTE} SELECT line_id, file_name, line_no, raw_line, reason FROM parsed WHERE reason IS NOT NULL"""

LOADED_ACCOUNTS = """
SELECT nullif(account, '') AS account, nullif(bank, '') AS bank, entity_id, nullif(entity_name, '') AS entity_name,
    nullif(entity_type, '') AS entity_type
FROM accounts"""

LOADING_TOTALS = f"""
WITH {PARSED_LINES_CTE}, {DELIVERY_TOTALS_CTE}
SELECT *, (SELECT count(reason) FROM parsed) AS rejected_lines, (SELECT count(*) FROM accounts) AS account_rows
FROM totals"""

PAYMENT_STATUSES = """
SELECT tx_id,
    CASE WHEN amount_paid IS NULL THEN 'missing_amount' WHEN NOT isfinite(amount_paid) THEN 'amount_not_finite'
         WHEN amount_paid <= 0 THEN 'amount_not_positive' WHEN is_laundering IS NULL THEN 'missing_label'
         ELSE 'valid' END AS status
FROM payments"""

REPEATED_PAYMENTS = """
SELECT first_tx_id, last_tx_id, copies, from_account, to_account, is_laundering
FROM (
    SELECT * EXCLUDE (tx_id), min(tx_id) AS first_tx_id, max(tx_id) AS last_tx_id, count(*) AS copies
    FROM payments GROUP BY ALL
) WHERE copies > 1"""

UNREGISTERED_ACCOUNTS = f"""
WITH {VALID_PAYMENTS_CTE}, named AS (
    SELECT account, bank, count(*) FILTER (sends) AS sent, count(*) FILTER (NOT sends) AS received
    FROM (SELECT from_account AS account, from_bank AS bank, true AS sends FROM valid
          UNION ALL SELECT to_account, to_bank, false FROM valid)
    WHERE account IS NOT NULL AND bank IS NOT NULL GROUP BY ALL
)
SELECT account, bank, if(account IN (SELECT account FROM accounts), 'other_bank', 'unknown_account') AS problem,
    sent, received
FROM named ANTI JOIN accounts USING (account, bank)"""

STORED_ROWS_BY_DAY = f"""
WITH {_MERGED_PAYMENTS_CTE}
SELECT tx_ts::DATE AS tx_date, count(*) FILTER (origin = 0) AS history_rows,
    count(*) FILTER (origin = 1) AS delivered_rows, count(*) FILTER (is_laundering = 1) AS laundering_rows
FROM merged GROUP BY ALL"""

MERGED_EDGES = f"""
WITH {_MERGED_PAYMENTS_CTE}
SELECT from_account AS src, to_account AS dst, amount_paid AS amount, payment_currency AS currency, is_laundering,
    count(*) OVER pair AS payment_count,
    CASE WHEN origin = 0 THEN 'kept' WHEN min(origin) OVER pair = 0 THEN 'updated' ELSE 'inserted' END AS merge_action
FROM merged WHERE from_account IS NOT NULL AND to_account IS NOT NULL
WINDOW pair AS (PARTITION BY from_account, to_account)
QUALIFY row_number() OVER (PARTITION BY from_account, to_account ORDER BY origin DESC, tx_id DESC) = 1"""

MERGED_PROFILES = f"""
WITH {_MERGED_PAYMENTS_CTE}, sides AS (
    SELECT from_account AS account, amount_paid, to_account AS payee, payment_currency FROM merged
    UNION ALL BY NAME SELECT to_account AS account, amount_received, from_account AS payer FROM merged
)
SELECT account, count(amount_paid) AS from_tx_count, avg(amount_paid) AS from_tx_avg_amt,
    max(amount_paid) AS from_tx_max_amt, count(DISTINCT payee) AS from_unique_destinations,
    count(DISTINCT payment_currency) AS from_currency_diversity, count(*) - count(amount_paid) AS to_tx_count,
    avg(amount_received) AS to_tx_avg_amt, count(DISTINCT payer) AS to_unique_sources
FROM sides WHERE account IS NOT NULL GROUP BY account"""
