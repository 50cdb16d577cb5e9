"""Exchange rates inferred from payments, and per-account turnover in a base currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numbers import zero_if_null
from paysift.functions.payment import finite_amount_received
from paysift.functions.rows import explode_rows
from paysift.operators.distributed.joins import salted_join
from paysift.operators.distributed.quantiles import exact_quantile
from paysift.sources.scratch import materialize


def get_most_common_currency(payments: DataFrame) -> str | None:
    """Return the most common non-null payment currency, or None if there is none. Ties are broken by byte order."""
    counts_df = (
        payments.dropna(subset="payment_currency").groupBy("payment_currency").count()
    )
    top_row = counts_df.orderBy(F.desc("count"), "payment_currency").first()
    return top_row.payment_currency if top_row else None


def exchange_rates(payments: DataFrame, base: str | None) -> DataFrame:
    """Return the `rate` of each other `currency` in units of `base`, as the exact median over payments between them."""
    paid = F.col("amount_paid")
    received = finite_amount_received()
    is_from_base = F.col("payment_currency") == _string_literal(base)
    exchanges_df = payments.filter(
        (is_from_base != (F.col("receiving_currency") == _string_literal(base)))
        & (received > 0)
    )
    quotes_df = exchanges_df.select(
        F.when(is_from_base, F.col("receiving_currency"))
        .otherwise(F.col("payment_currency"))
        .alias("currency"),
        F.when(is_from_base, paid / received).otherwise(received / paid).alias("quote"),
    )
    return exact_quantile(
        materialize(quotes_df), ["currency"], "quote", 0.5
    ).selectExpr("currency", "quantile AS rate")


def account_turnover(payments: DataFrame) -> DataFrame:
    """Aggregate valid payments into `value_sent` and `value_received` per `account`.

    Amounts are converted to the most common currency, `base_currency`. A payment with no exchange rate is excluded
    from the totals and counted once in `unvalued_payments` for each account involved. A self-transfer counts as
    both sent and received.
    """
    base = get_most_common_currency(payments)
    rates_df = materialize(
        exchange_rates(payments, base).withColumnRenamed("currency", "payment_currency")
    )
    amounts_df = payments.select(
        "tx_id", "from_account", "to_account", "amount_paid", "payment_currency"
    )
    base_amount = F.col("amount_paid") * F.when(
        F.col("payment_currency") == _string_literal(base), 1.0
    ).otherwise(F.col("rate"))
    is_cross_account = ~F.col("to_account").eqNullSafe(F.col("from_account"))
    payment_legs = explode_rows(
        {
            "account": F.col("from_account"),
            "sent": base_amount,
            "received": 0.0,
            "unvalued": base_amount.isNull(),
        },
        {
            "account": F.col("to_account"),
            "sent": 0.0,
            "received": base_amount,
            "unvalued": base_amount.isNull() & is_cross_account,
        },
    )
    return (
        salted_join(amounts_df, rates_df, ["payment_currency"], "left")
        .select(payment_legs)
        .dropna(subset="account")
        .groupBy("account", _string_literal(base).alias("base_currency"))
        .agg(
            zero_if_null(F.sum("sent")).alias("value_sent"),
            zero_if_null(F.sum("received")).alias("value_received"),
            F.count_if("unvalued").alias("unvalued_payments"),
        )
    )


def _string_literal(value: str | None) -> Column:
    return F.lit(value).cast("string")
