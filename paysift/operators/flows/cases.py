"""Group labelled laundering payments into investigation cases by shared accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.rows import explode_rows
from paysift.functions.validity import is_laundering
from paysift.operators.graph.components import find_connected_components
from paysift.operators.graph.edges import to_payment_edges, join_endpoints
from paysift.sources.scratch import materialize


def build_laundering_cases(payments: DataFrame) -> DataFrame:
    """Return one row per connected component of laundering payments, with summary counts and its time range."""
    endpoints = explode_rows(
        {"account": F.col("src"), "bank": F.col("from_bank"), "is_sender": True},
        {"account": F.col("dst"), "bank": F.col("to_bank"), "is_sender": False},
    )
    return (
        with_connected_components(filter_laundering_payments(payments))
        .select("*", endpoints)
        .groupBy("group")
        .agg(
            F.min("tx_id").alias("case_id"),
            F.count_if("is_sender").alias("payment_count"),
            F.count_distinct("account").alias("account_count"),
            F.count_distinct("bank").alias("bank_count"),
            F.count_distinct("payment_currency").alias("currency_count"),
            F.min("tx_ts").alias("first_ts"),
            F.max("tx_ts").alias("last_ts"),
        )
        .drop("group")
    )


def filter_laundering_payments(payments: DataFrame) -> DataFrame:
    """Return labelled laundering payments that have both accounts set, materialized for reuse."""
    return materialize(to_payment_edges(payments.filter(is_laundering())))


def with_connected_components(payments: DataFrame) -> DataFrame:
    """Add the component ID (`group`) and endpoint parities (`src_is_odd`, `dst_is_odd`) to materialized payments."""
    components = materialize(
        find_connected_components(materialize(payments.select("src", "dst").distinct()))
    )
    return materialize(
        join_endpoints(payments, components)
        .withColumnRenamed("src_group", "group")
        .drop("dst_group")
    )
