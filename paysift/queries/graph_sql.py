"""Reference SQL for the exact graph queries."""

from paysift.queries.inputs_sql import (
    CYCLES_CTE,
    EDGES_CTE,
    FLAGS_CTE,
    NODES_CTE,
    PARSED_LINES_CTE,
    VALID_PAYMENTS_CTE,
    build_edges_cte,
)

_FANS_CTE = """
fans AS (
    SELECT account, pattern, count(*) AS degree, sum(laundering)::BIGINT AS laundering_edges
    FROM (SELECT src AS account, 'FAN_OUT' AS pattern, laundering FROM edges
          UNION ALL SELECT dst, 'FAN_IN', laundering FROM edges)
    GROUP BY ALL HAVING degree >= 5
)"""

EDGE_TABLE = f"""
WITH {VALID_PAYMENTS_CTE}
SELECT from_account AS src, to_account AS dst, arg_max(amount_paid, tx_id) AS amount,
    arg_max_null(payment_currency, tx_id) AS currency, arg_max(is_laundering, tx_id) AS is_laundering,
    bool_or(is_laundering = 1)::INT AS any_laundering, count(*) AS payment_count, sum(amount_paid) AS total_paid
FROM valid WHERE from_account IS NOT NULL AND to_account IS NOT NULL GROUP BY from_account, to_account"""

GRAPH_COUNTS = f"WITH RECURSIVE {EDGES_CTE}, {FLAGS_CTE} SELECT * FROM graph_counts"

DEGREE_DISTRIBUTION = f"""
WITH {EDGES_CTE}, {NODES_CTE}
SELECT direction, degree, count(*) AS account_count,
    (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS accounts_at_least
FROM (SELECT 'OUT' AS direction, out_degree AS degree FROM nodes UNION ALL SELECT 'IN', in_degree FROM nodes)
GROUP BY direction, degree"""

FAN_OUTS = f"WITH {EDGES_CTE}, {_FANS_CTE} SELECT * FROM fans WHERE pattern = 'FAN_OUT'"

FAN_INS = f"WITH {EDGES_CTE}, {_FANS_CTE} SELECT * FROM fans WHERE pattern = 'FAN_IN'"

OWNER_FANS = f"""
WITH {EDGES_CTE}, owners AS (SELECT account, min(entity_id) AS entity_id FROM accounts GROUP BY account), kept AS (
    SELECT src, dst, s.entity_id AS payer, d.entity_id AS payee
    FROM edges JOIN owners s ON s.account = src JOIN owners d ON d.account = dst WHERE payer <> payee
), ends AS (
    SELECT *, count(*) OVER (PARTITION BY pattern, account) AS account_degree
    FROM (SELECT payer AS entity_id, 'FAN_OUT' AS pattern, src AS account, payee AS other FROM kept
          UNION ALL SELECT payee, 'FAN_IN', dst, payer FROM kept)
)
SELECT entity_id, pattern, count(DISTINCT other) AS degree, count(DISTINCT account) AS accounts_used,
    max(account_degree) AS max_account_degree
FROM ends GROUP BY ALL HAVING degree >= 5"""

LABELLED_CYCLES = f"""
WITH RECURSIVE {EDGES_CTE}, {CYCLES_CTE}
SELECT accounts, 'CYCLE' AS pattern, length, laundering AS laundering_edges FROM cycles"""

CYCLES_BY_LENGTH = f"""
WITH RECURSIVE {EDGES_CTE}, {CYCLES_CTE}
SELECT lengths.length::INT AS length, count(accounts) AS cycle_count,
    count(*) FILTER (laundering > 0) AS laundering_cycles,
    coalesce(sum(laundering), 0)::BIGINT AS laundering_edges,
    len(list_distinct(flatten(list(coalesce(members, []))))) AS account_count
FROM range(2, 11) lengths(length) LEFT JOIN cycles ON cycles.length = lengths.length GROUP BY lengths.length"""

CROSS_BORDER_CYCLES = f"""
WITH RECURSIVE {EDGES_CTE}, {CYCLES_CTE}
SELECT c.accounts, length, count(DISTINCT country)::INT AS country_count,
    string_agg(DISTINCT country, '|' ORDER BY country) AS countries
FROM (SELECT accounts, length, unnest(members) AS account FROM cycles) c
JOIN accounts register USING (account) JOIN banks USING (bank)
GROUP BY c.accounts, length HAVING country_count >= 2"""

NEW_CYCLES = f"""
WITH RECURSIVE {VALID_PAYMENTS_CTE}, {PARSED_LINES_CTE}, merged AS (FROM valid UNION ALL BY NAME FROM delivered),
    {build_edges_cte("merged")}, {CYCLES_CTE}
SELECT accounts, length, count(*)::INT AS new_edges
FROM (SELECT accounts, length, unnest(members) AS src, unnest(list_append(members[2:], members[1])) AS dst FROM cycles)
ANTI JOIN valid ON from_account = src AND to_account = dst GROUP BY ALL"""

FLAGGED_ACCOUNTS = f"""
WITH RECURSIVE {EDGES_CTE}, {FLAGS_CTE}
SELECT account, is_fan_out, is_fan_in, on_cycle FROM flags WHERE is_fan_out OR is_fan_in OR on_cycle"""

LARGEST_PATTERNS = f"""
WITH RECURSIVE {EDGES_CTE}, {CYCLES_CTE}, {_FANS_CTE}
SELECT pattern, (row_number() OVER (PARTITION BY pattern ORDER BY edge_count DESC, accounts))::INT AS sample_rank,
    accounts, edge_count, laundering_edges
FROM (SELECT pattern, account AS accounts, degree AS edge_count, laundering_edges FROM fans
      UNION ALL SELECT 'CYCLE', accounts, length, laundering FROM cycles)
QUALIFY sample_rank <= 20"""

PATTERN_SEVERITY = f"""
WITH RECURSIVE {EDGES_CTE}, {FLAGS_CTE}
SELECT pattern, pattern_count,
    CASE WHEN pattern_count <= 5 THEN 'low' WHEN pattern_count <= 10 THEN 'medium' ELSE 'high' END AS severity,
    flagged_accounts
FROM (SELECT unnest(['FAN_OUT', 'FAN_IN', 'CYCLE']) AS pattern,
          unnest([fan_out_count, fan_in_count, cycle_count]) AS pattern_count, flagged_accounts FROM graph_counts)"""

FLAG_QUALITY = f"""
WITH RECURSIVE {EDGES_CTE}, {FLAGS_CTE}, verdicts AS (
    SELECT unnest(['FAN_OUT', 'FAN_IN', 'CYCLE', 'ANY']) AS pattern, launders,
        unnest([is_fan_out, is_fan_in, on_cycle, is_fan_out OR is_fan_in OR on_cycle]) AS is_flagged
    FROM flags
)
SELECT pattern, count(*) FILTER (is_flagged) AS flagged, count(*) FILTER (is_flagged AND launders) AS hits,
    count(*) FILTER (launders) AS laundering_accounts,
    hits / (flagged + 1e-9) AS "precision", hits / (laundering_accounts + 1e-9) AS recall
FROM (SELECT unnest(['FAN_OUT', 'FAN_IN', 'CYCLE', 'ANY']) AS pattern) LEFT JOIN verdicts USING (pattern)
GROUP BY pattern"""

SCATTER_GATHER_PAIRS = f"""
WITH {EDGES_CTE}
SELECT a.src, b.dst, count(*) AS intermediaries, sum(a.laundering + b.laundering)::BIGINT AS laundering_edges
FROM edges a JOIN edges b ON a.dst = b.src WHERE a.src <> a.dst AND b.src <> b.dst AND a.src <> b.dst
GROUP BY ALL HAVING intermediaries >= 2"""

CIRCULAR_FLOW_GROUPS = f"""
WITH RECURSIVE {EDGES_CTE}, relays AS (
    SELECT src, dst FROM edges WHERE src <> dst AND dst IN (SELECT src FROM edges WHERE src <> dst)
), reaches(src, dst) AS (
    FROM relays UNION SELECT r.src, e.dst FROM reaches r JOIN relays e ON e.src = r.dst
), members AS (
    SELECT a.src AS account, min(a.dst) AS group_id, count(*) AS group_size
    FROM reaches a JOIN reaches b ON a.src = b.dst AND a.dst = b.src GROUP BY a.src
), inside AS (
    SELECT s.group_id, count(*) AS inner_edges, sum(laundering)::BIGINT AS laundering_edges
    FROM edges JOIN members s ON s.account = src JOIN members d ON d.account = dst
    WHERE src <> dst AND s.group_id = d.group_id GROUP BY s.group_id
)
SELECT * FROM members JOIN inside USING (group_id)"""
