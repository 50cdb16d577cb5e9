"""Account profiles aggregated over the full history. Null accounts form one group; currencies are not converted.

Profiles use aggregations rather than window functions, so map-side partial aggregation mitigates account skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.payment import finite_amount_received

PROFILE_FEATURES = (
    "from_tx_count",
    "from_tx_avg_amt",
    "from_tx_max_amt",
    "from_unique_destinations",
    "from_currency_diversity",
    "to_tx_count",
    "to_tx_avg_amt",
    "to_unique_sources",
)

# Profile features that default to 0 instead of null for an account with no payments.
COUNT_FEATURES = (
    "from_tx_count",
    "to_tx_count",
    "from_unique_destinations",
    "from_currency_diversity",
    "to_unique_sources",
)


def sender_profiles(payments: DataFrame, *, exact: bool = True) -> DataFrame:
    """Compute each sender's payment count, mean and max amount, and distinct receiver and currency counts.

    If `exact` is False, distinct counts are HyperLogLog estimates with 5% standard error. The sketches are
    fixed-size and mergeable, so this mode also works as a streaming aggregation.
    """
    return payments.groupBy("from_account").agg(
        F.count("*").alias("from_tx_count"),
        F.avg("amount_paid").alias("from_tx_avg_amt"),
        F.max("amount_paid").alias("from_tx_max_amt"),
        _count_distinct("to_account", exact).alias("from_unique_destinations"),
        _count_distinct("payment_currency", exact).alias("from_currency_diversity"),
    )


def receiver_profiles(payments: DataFrame, *, exact: bool = True) -> DataFrame:
    """Compute each receiver's payment count, mean finite amount received and distinct sender count."""
    return payments.groupBy("to_account").agg(
        F.count("*").alias("to_tx_count"),
        F.avg(finite_amount_received()).alias("to_tx_avg_amt"),
        _count_distinct("from_account", exact).alias("to_unique_sources"),
    )


def counterparty_estimates(payments: DataFrame) -> DataFrame:
    """Return exact payment counts and approximate distinct receivers, currencies and senders per non-null account."""
    senders = sender_profiles(payments, exact=False).withColumnRenamed(
        "from_account", "account"
    )
    receivers = receiver_profiles(payments, exact=False).withColumnRenamed(
        "to_account", "account"
    )
    accounts = senders.join(receivers, "account", "full").filter(
        F.col("account").isNotNull()
    )
    return accounts.select("account", *COUNT_FEATURES).fillna(0)


def _count_distinct(column: str, exact: bool) -> Column:
    return (
        F.count_distinct(column) if exact else F.approx_count_distinct(column, rsd=0.05)
    )
