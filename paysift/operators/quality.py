"""Data quality checks for typed payments: validity, duplicates and references to unregistered accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.rows import explode_rows
from paysift.functions.validity import VALID, is_valid_payment, payment_status
from paysift.schema import PAYMENT_FIELDS


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Return labelled payments with a finite, positive amount, as downstream stages require."""
    return payments.filter(is_valid_payment())


def filter_invalid_payments(payments: DataFrame) -> DataFrame:
    """Return invalid payments unchanged, with the failed validation rule added as `status`."""
    return payments.withColumn("status", payment_status()).filter(
        F.col("status") != VALID
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return one row per group of payments that are identical except for tx_id."""
    return (
        payments.groupBy(*PAYMENT_FIELDS.names)
        .agg(
            F.min("tx_id").alias("first_tx_id"),
            F.max("tx_id").alias("last_tx_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_tx_id",
            "last_tx_id",
            "copies",
            "from_account",
            "to_account",
            "is_laundering",
        )
    )


def find_unregistered_accounts(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the (account, bank) pairs in `payments` that are missing from `accounts`, with their payment counts."""
    endpoints = explode_rows(
        {"account": F.col("from_account"), "bank": F.col("from_bank"), "sends": True},
        {"account": F.col("to_account"), "bank": F.col("to_bank"), "sends": False},
    )
    referenced_pairs = (
        payments.select(endpoints)
        .dropna()
        .groupBy("account", "bank")
        .agg(
            F.count_if("sends").alias("sent"),
            F.count_if(~F.col("sends")).alias("received"),
        )
    )
    registered_pairs = accounts.select("account", "bank").distinct()
    known_accounts = (
        accounts.select("account").distinct().withColumn("is_listed", F.lit(True))
    )
    mismatch_reason = F.when(F.col("is_listed"), "other_bank").otherwise(
        "unknown_account"
    )
    return (
        referenced_pairs.join(registered_pairs, ["account", "bank"], "left_anti")
        .join(known_accounts, "account", "left")
        .select("account", "bank", mismatch_reason.alias("problem"), "sent", "received")
    )
