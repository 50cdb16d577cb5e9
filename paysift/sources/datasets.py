"""Readers for the input tables, each stored as `<name>.parquet` in the data directory and read with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession

from paysift import schema


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment history, which is typed but not validated."""
    return spark.read.schema(schema.PAYMENTS_SCHEMA).parquet(
        f"{data_dir}/payments.parquet"
    )


def read_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unparsed lines of the delivered payment files."""
    return spark.read.schema(schema.PAYMENT_LINES_SCHEMA).parquet(
        f"{data_dir}/payment_lines.parquet"
    )


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account register, which has no primary key."""
    return spark.read.schema(schema.ACCOUNTS_SCHEMA).parquet(
        f"{data_dir}/accounts.parquet"
    )


def read_screening_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores logged by external screening systems. Retries appear as duplicate rows."""
    return spark.read.schema(schema.SCREENING_SCORES_SCHEMA).parquet(
        f"{data_dir}/screening_scores.parquet"
    )


def read_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bank lookup table, which has one row per bank code."""
    return spark.read.schema(schema.BANKS_SCHEMA).parquet(f"{data_dir}/banks.parquet")
