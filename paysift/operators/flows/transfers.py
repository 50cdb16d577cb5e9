"""Transfers: payments between two different accounts with a non-null timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.clock import to_micros
from paysift.operators.graph.edges import to_payment_edges, drop_self_loops


def to_timed_transfers(payments: DataFrame) -> DataFrame:
    """Convert payments to transfers with tx_id, src, dst, at (in microseconds), amount, currency and is_laundering."""
    return (
        drop_self_loops(to_payment_edges(payments))
        .filter(F.col("tx_ts").isNotNull())
        .select(
            "tx_id",
            "src",
            "dst",
            to_micros(F.col("tx_ts")).alias("at"),
            F.col("amount_paid").alias("amount"),
            F.col("payment_currency").alias("currency"),
            "is_laundering",
        )
    )
