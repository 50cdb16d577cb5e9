"""Feature engineering queries over valid payments."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.features import history, imputation, network, profiles, table
from paysift.plans.scoring import delivery_drift
from paysift.plans.stages import run_feature_stage
from paysift.queries.inputs import read_valid_payments
from paysift.sources.datasets import read_payment_lines, read_payments
from paysift.sources.scratch import make_scratch_path, without_leftovers


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the feature stage, writing the 14-feature table with approximate distinct counts."""
    return run_feature_stage(
        read_payments(spark, data_dir), make_scratch_path(spark, "features")
    )


def feature_matrix_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 14-feature table with exact distinct counts, for reproducible training and audits."""
    return run_feature_stage(
        read_payments(spark, data_dir), make_scratch_path(spark, "features"), exact=True
    )


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's cross-currency flag, received-to-paid ratio, hour and night flag."""
    features_df = table.with_row_features(read_valid_payments(spark, data_dir))
    return features_df.select(
        "tx_id", "is_cross_currency", "amount_ratio", "hour", "is_night"
    )


def payment_format_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical index used by the models and the payment count for each payment format."""
    return table.format_codes(read_valid_payments(spark, data_dir))


def sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's payment count, amount statistics, and exact distinct receiver and currency counts."""
    return profiles.sender_profiles(read_valid_payments(spark, data_dir))


def receiver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's payment count, mean amount and exact distinct sender count."""
    return profiles.receiver_profiles(read_valid_payments(spark, data_dir))


def counterparty_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's payment counts and approximate distinct receiver, currency and sender counts."""
    return profiles.counterparty_estimates(read_valid_payments(spark, data_dir))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the five nullable features with their means and count the imputed values per payment."""
    return imputation.imputed_features(read_valid_payments(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's eight account features from strictly earlier payments to prevent data leakage."""
    features_df = history.point_in_time_profiles(read_valid_payments(spark, data_dir))
    return features_df.select("tx_id", *profiles.PROFILE_FEATURES)


def sender_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, compute the sender's payment count and same-currency total over a trailing 24-hour window."""
    return history.sender_velocity(read_valid_payments(spark, data_dir)).toDF(
        "tx_id", "payments_24h", "paid_24h"
    )


@without_leftovers
def payment_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's sender and receiver degrees, reverse-edge flag and cycle membership flag."""
    return network.graph_features(read_valid_payments(spark, data_dir))


@without_leftovers
def delivery_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between historical and delivered payments to indicate when to retrain."""
    return delivery_drift(
        read_payments(spark, data_dir), read_payment_lines(spark, data_dir)
    )
