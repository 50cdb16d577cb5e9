"""Reference SQL for the exact temporal flow queries."""

from paysift.queries.inputs_sql import RELAYS_CTE, TRANSFERS_CTE, VALID_PAYMENTS_CTE

FAN_BURSTS = f"""
WITH {TRANSFERS_CTE}, counted AS (
    SELECT account, pattern, tx_ts,
        count(DISTINCT other) OVER (PARTITION BY account, pattern ORDER BY epoch_us(tx_ts) RANGE 86399999999 PRECEDING)
            AS degree
    FROM (SELECT src AS account, 'FAN_OUT' AS pattern, dst AS other, tx_ts FROM transfers
          UNION ALL SELECT dst, 'FAN_IN', src, tx_ts FROM transfers)
)
SELECT account, pattern, min(tx_ts) AS first_ts, max(degree) AS peak_degree,
    first(tx_ts ORDER BY degree DESC, tx_ts) AS peak_ts
FROM counted WHERE degree >= 5 GROUP BY ALL"""

GATHER_SCATTER_TURNS = f"""
WITH {TRANSFERS_CTE}, counted AS (
    SELECT account, tx_ts AS turn_ts, payee,
        count(DISTINCT payer) OVER (by_time RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS sources,
        count(DISTINCT payee) OVER (by_time RANGE BETWEEN CURRENT ROW AND 86399999999 FOLLOWING) AS destinations
    FROM (SELECT src AS account, dst AS payee, tx_ts FROM transfers
          UNION ALL BY NAME SELECT dst AS account, src AS payer, tx_ts FROM transfers)
    WINDOW by_time AS (PARTITION BY account ORDER BY epoch_us(tx_ts))
)
SELECT DISTINCT ON (account) account, turn_ts, sources, destinations
FROM counted WHERE payee IS NOT NULL AND sources >= 5 AND destinations >= 5 ORDER BY account, turn_ts"""

STACK_CHAINS = f"""
WITH RECURSIVE {TRANSFERS_CTE}, {RELAYS_CTE}, chains(ids, accounts, laundering_hops, first_amount, last_amount) AS (
    SELECT [tx_id], [src, dst], (is_laundering = 1)::INT, amount_paid, amount_paid FROM transfers
    UNION ALL
    SELECT list_append(ids, tx_id), list_append(accounts, dst), laundering_hops + (is_laundering = 1)::INT,
        first_amount, amount_paid
    FROM chains JOIN followers ON after_id = ids[-1] WHERE shrinks AND NOT list_contains(accounts, dst)
), long_chains AS (FROM chains WHERE len(ids) >= 3)
SELECT array_to_string(ids, '>') AS tx_ids, len(ids)::INT AS hops, laundering_hops, accounts[1] AS src,
    accounts[-1] AS dst, first_amount, last_amount
FROM long_chains
ANTI JOIN (SELECT ids[2:] AS ids FROM long_chains UNION SELECT ids[:-2] FROM long_chains) USING (ids)"""

RELAY_STARTS = f"""
WITH RECURSIVE {TRANSFERS_CTE}, {RELAYS_CTE}, chains(first_id, hops, last_id) AS (
    SELECT tx_id, 1, tx_id FROM transfers
    UNION SELECT first_id, hops + 1, tx_id FROM chains JOIN followers ON after_id = last_id WHERE hops < 10
)
SELECT DISTINCT ON (tx_id) tx_id, src AS from_account, is_laundering, hops, last_id AS last_tx_id
FROM chains JOIN transfers ON tx_id = first_id WHERE hops >= 3 ORDER BY tx_id, hops DESC, last_id"""

TIME_ORDERED_CYCLES = f"""
WITH RECURSIVE {TRANSFERS_CTE}, tours(senders, tip, arrived) AS (
    SELECT [src], dst, tx_ts FROM transfers
    UNION
    SELECT list_append(senders, src), dst, tx_ts
    FROM tours JOIN transfers ON src = tip AND tx_ts > arrived AND tx_ts <= arrived + INTERVAL 24 HOUR
    WHERE len(senders) < 10 AND NOT list_contains(senders, tip)
), closed AS (
    SELECT senders, list_position(senders, list_min(senders)) AS smallest, arrived FROM tours WHERE tip = senders[1]
)
SELECT array_to_string((senders || senders)[smallest:smallest + len(senders) - 1], '>') AS accounts,
    len(senders)::INT AS length, min(arrived) AS first_closed_ts
FROM closed GROUP BY ALL"""

EXPOSED_ACCOUNTS = f"""
WITH RECURSIVE {TRANSFERS_CTE}, receipts(account, received, is_direct) AS (
    SELECT dst, tx_ts, true FROM transfers WHERE is_laundering = 1
    UNION SELECT dst, tx_ts, false FROM receipts JOIN transfers ON src = account AND tx_ts > received
)
SELECT account, min(received) AS first_exposed_ts, bool_or(is_direct) AS is_direct FROM receipts GROUP BY account"""

LAUNDERING_CASES = f"""
WITH RECURSIVE {VALID_PAYMENTS_CTE}, sides AS MATERIALIZED (
    SELECT tx_id, tx_ts, payment_currency, unnest([from_account, to_account]) AS account,
        unnest([to_account, from_account]) AS other, unnest([from_bank, to_bank]) AS bank
    FROM valid WHERE is_laundering = 1 AND from_account IS NOT NULL AND to_account IS NOT NULL
), linked(account, tx_id) AS (
    SELECT account, min(tx_id) FROM sides GROUP BY account
    UNION SELECT other, linked.tx_id FROM linked JOIN sides USING (account)
)
SELECT case_id, count(DISTINCT tx_id) AS payment_count, count(DISTINCT account) AS account_count,
    count(DISTINCT bank) AS bank_count, count(DISTINCT payment_currency) AS currency_count,
    min(tx_ts) AS first_ts, max(tx_ts) AS last_ts
FROM sides JOIN (SELECT account, min(tx_id) AS case_id FROM linked GROUP BY account) USING (account) GROUP BY case_id"""
