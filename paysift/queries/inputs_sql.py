"""Common table expressions (CTEs) shared by the `*_sql` modules.

The SQL uses the DuckDB dialect and runs on views named after the input tables. It favours simplicity
over scalability because it serves as the reference implementation for testing the Spark jobs.
"""

VALID_PAYMENTS_CTE = """
valid AS (
    SELECT * REPLACE (CASE WHEN isfinite(amount_received) THEN amount_received END AS amount_received)
    FROM payments
    WHERE isfinite(amount_paid) AND amount_paid > 0 AND is_laundering IS NOT NULL
)"""

PARSED_LINES_CTE = r"""
split AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
    FROM payment_lines WHERE line_no <> 1
), unquoted AS (
    SELECT *,
        [nullif(if(starts_with(p, '"'), replace(p[2:-2], '""', '"'), p), '') FOR p IN parts] AS f,
        len([p FOR p IN parts IF starts_with(p, '"') AND NOT regexp_full_match(p, '"(?:[^"]|"")*"')]) AS unclosed
    FROM split
), typed AS (
    SELECT line_id, file_name, line_no, raw_line, f, unclosed,
        if(regexp_full_match(f[1], '\d{4}/\d\d/\d\d ([01]\d|2[0-3]):\d\d'), try_strptime(f[1], '%Y/%m/%d %H:%M'), NULL)
            AS tx_ts,
        f[2] AS from_bank, f[3] AS from_account, f[4] AS to_bank, f[5] AS to_account,
        if(regexp_full_match(f[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(f[6] AS DOUBLE), NULL)
            AS amount_received,
        f[7] AS receiving_currency,
        if(regexp_full_match(f[8], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(f[8] AS DOUBLE), NULL)
            AS amount_paid,
        f[9] AS payment_currency, f[10] AS payment_format,
        if(regexp_full_match(f[11], '[+-]?\d+'), try_cast(f[11] AS INTEGER), NULL) AS is_laundering
    FROM unquoted
), parsed AS MATERIALIZED (
    SELECT * EXCLUDE (f, unclosed),
        CASE WHEN len(f) <> 11 OR unclosed > 0 THEN 'bad_shape'
             WHEN f[1] IS NOT NULL AND tx_ts IS NULL THEN 'bad_timestamp'
             WHEN f[6] IS NOT NULL AND isfinite(amount_received) IS NOT TRUE THEN 'bad_amount'
             WHEN f[8] IS NOT NULL AND isfinite(amount_paid) IS NOT TRUE THEN 'bad_amount'
             WHEN f[11] IS NOT NULL AND is_laundering IS NULL THEN 'bad_label'
             WHEN coalesce(amount_paid, 0) <= 0 THEN 'amount_not_positive'
             WHEN is_laundering IS NULL THEN 'missing_label' END AS reason
    FROM typed
), delivered AS (
    SELECT line_id AS tx_id, * EXCLUDE (line_id, file_name, line_no, raw_line, reason) FROM parsed WHERE reason IS NULL
)"""


def build_edges_cte(payments_table: str) -> str:
    """Build the `edges` CTE over a table of valid payments."""
    return f"""
edges AS MATERIALIZED (
    SELECT from_account AS src, to_account AS dst, (arg_max(is_laundering, tx_id) = 1)::INT AS laundering,
        bool_or(is_laundering = 1) AS any_laundering, min(tx_id) AS first_tx_id
    FROM {payments_table} WHERE from_account IS NOT NULL AND to_account IS NOT NULL GROUP BY ALL
)"""


def round_half_even_sql(expr: str, scale: int) -> str:
    """Build SQL that rounds `expr` half-even to `scale` decimal places, ignoring floating-point error in ties."""
    return f"round_even(round(({expr}) * 1e{scale}, 7), 0) / 1e{scale}"


EDGES_CTE = f"{VALID_PAYMENTS_CTE}, {build_edges_cte('valid')}"

# Requires the `edges` CTE and a WITH RECURSIVE clause.
CYCLES_CTE = """
paths(members, tip, laundering, last_tx_id) AS (
    SELECT [src], dst, laundering, first_tx_id FROM edges WHERE src < dst
    UNION ALL
    SELECT list_append(members, tip), e.dst, p.laundering + e.laundering, greatest(last_tx_id, e.first_tx_id)
    FROM paths p JOIN edges e ON e.src = p.tip
    WHERE tip <> members[1] AND len(members) < 10 AND e.dst <> tip
        AND (e.dst = members[1] OR (e.dst > members[1] AND NOT list_contains(members, e.dst)))
), cycles AS MATERIALIZED (
    SELECT array_to_string(members, '>') AS accounts, len(members)::INT AS length, members, laundering, last_tx_id
    FROM paths WHERE tip = members[1]
)"""

# Requires the `edges` CTE.
NODES_CTE = """
nodes AS (
    SELECT account, sum(outgoing)::BIGINT AS out_degree, sum(1 - outgoing)::BIGINT AS in_degree,
        bool_or(any_laundering) AS launders
    FROM (
        SELECT src AS account, 1 AS outgoing, any_laundering FROM edges
        UNION ALL SELECT dst, 0, any_laundering FROM edges
    )
    GROUP BY account
)"""

# Requires the `edges` CTE and a WITH RECURSIVE clause.
FLAGS_CTE = f"""{CYCLES_CTE}, {NODES_CTE},
flags AS (
    SELECT *, out_degree >= 5 AS is_fan_out, in_degree >= 5 AS is_fan_in,
        account IN (SELECT unnest(members) FROM cycles) AS on_cycle
    FROM nodes
), graph_counts AS (
    SELECT count(*) AS nodes, (SELECT count(*) FROM edges) AS edges, count(*) FILTER (is_fan_out) AS fan_out_count,
        count(*) FILTER (is_fan_in) AS fan_in_count, (SELECT count(*) FROM cycles) AS cycle_count,
        count(*) FILTER (is_fan_out OR is_fan_in OR on_cycle) AS flagged_accounts
    FROM flags
)"""

TRANSFERS_CTE = f"""{VALID_PAYMENTS_CTE},
transfers AS MATERIALIZED (
    SELECT tx_id, from_account AS src, to_account AS dst, tx_ts, amount_paid, payment_currency, is_laundering
    FROM valid WHERE tx_ts IS NOT NULL AND from_account <> to_account
)"""

# Requires the `transfers` CTE. Each row is an onward transfer made within 24 hours after transfer `after_id`.
RELAYS_CTE = """
followers AS MATERIALIZED (
    SELECT a.tx_id AS after_id, a.src AS after_src, a.tx_ts AS after_ts, b.*,
        a.payment_currency = b.payment_currency AND b.amount_paid < a.amount_paid
            AND b.amount_paid >= 0.9::DOUBLE * a.amount_paid AS shrinks
    FROM transfers a JOIN transfers b ON b.src = a.dst AND b.tx_ts > a.tx_ts AND b.tx_ts <= a.tx_ts + INTERVAL 24 HOUR
)"""
