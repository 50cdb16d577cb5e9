"""Plain SQL equivalents of the exact report queries."""

from paysift.queries.inputs_sql import VALID_PAYMENTS_CTE, round_half_even_sql

_RANGES_CTE = f"""{VALID_PAYMENTS_CTE},
ranges AS (
    SELECT is_laundering, count(*) AS payment_count, min(amount_paid) AS min_amount,
        quantile_cont(amount_paid, 0.99) AS p99_amount, max(amount_paid) AS max_amount
    FROM valid WHERE is_laundering IN (0, 1) GROUP BY is_laundering
)"""

CLASS_DISTRIBUTION = f"""
WITH {VALID_PAYMENTS_CTE}
SELECT class_name, count(tx_id) AS payment_count,
    {round_half_even_sql("100 * count(tx_id) / nullif(sum(count(tx_id)) OVER (), 0)", 2)} AS share_pct
FROM (VALUES ('Legitimate', false), ('Laundering', true)) classes(class_name, launders)
LEFT JOIN valid ON (is_laundering = 1) = launders GROUP BY class_name"""

AMOUNT_RANGES = f"WITH {_RANGES_CTE} SELECT * FROM ranges"

AMOUNT_HISTOGRAM = f"""
WITH {_RANGES_CTE}, scales AS (
    SELECT *, if(min_amount = p99_amount, 0.5, 0) AS padding, min_amount - padding AS low,
        (p99_amount + padding - low) / 50 AS width
    FROM ranges
), bins AS (
    SELECT *, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM scales)
)
SELECT bins.is_laundering, bin, bin_low, bin_high, count(tx_id) AS payment_count,
    count(tx_id) / any_value(bins.payment_count) / any_value(width) AS density
FROM bins LEFT JOIN valid ON valid.is_laundering = bins.is_laundering AND least(amount_paid, p99_amount) >= bin_low
    AND (least(amount_paid, p99_amount) < bin_high OR bin = 49)
GROUP BY bins.is_laundering, bin, bin_low, bin_high"""

SEGMENT_RATES = f"""
WITH {VALID_PAYMENTS_CTE}
SELECT *, laundering_rate / nullif(sum(laundering_count) OVER () / sum(payment_count) OVER (), 0) AS lift
FROM (
    SELECT payment_format, payment_currency <> receiving_currency AS is_cross_currency,
        hour(tx_ts) IN (23, 0, 1, 2, 3, 4, 5) AS is_night, count(*) AS payment_count,
        count(*) FILTER (is_laundering = 1) AS laundering_count, avg((is_laundering = 1)::INT) AS laundering_rate
    FROM valid GROUP BY ALL
)"""

COUNTRY_CORRIDORS = f"""
WITH {VALID_PAYMENTS_CTE}
SELECT sender.country AS from_country, receiver.country AS to_country, payment_currency, count(*) AS payment_count,
    sum(amount_paid) AS total_paid, count(*) FILTER (is_laundering = 1) AS laundering_count,
    coalesce(sum(amount_paid) FILTER (is_laundering = 1), 0) AS laundering_paid
FROM valid LEFT JOIN banks sender ON sender.bank = from_bank LEFT JOIN banks receiver ON receiver.bank = to_bank
GROUP BY ALL"""

ACCOUNT_TURNOVER = f"""
WITH {VALID_PAYMENTS_CTE}, base AS (
    SELECT first(payment_currency ORDER BY uses DESC, payment_currency) AS name
    FROM (SELECT payment_currency, count(*) AS uses FROM valid WHERE payment_currency IS NOT NULL GROUP BY ALL)
), rates AS (
    SELECT currency, quantile_cont(quote, 0.5) AS rate FROM (
        SELECT receiving_currency AS currency, amount_paid / amount_received AS quote
        FROM valid JOIN base ON payment_currency = name AND receiving_currency <> name WHERE amount_received > 0
        UNION ALL SELECT payment_currency, amount_received / amount_paid
        FROM valid JOIN base ON receiving_currency = name AND payment_currency <> name WHERE amount_received > 0
        UNION ALL SELECT name, 1 FROM base
    ) GROUP BY currency
), valued AS (
    SELECT *, amount_paid * rate AS value, unnest(list_distinct([from_account, to_account])) AS account
    FROM valid LEFT JOIN rates ON currency = payment_currency
)
SELECT account, (SELECT name FROM base) AS base_currency,
    coalesce(sum(value) FILTER (account = from_account), 0) AS value_sent,
    coalesce(sum(value) FILTER (account = to_account), 0) AS value_received,
    count(*) FILTER (value IS NULL) AS unvalued_payments
FROM valued GROUP BY account"""
