"""Dashboard metrics and breakdowns of valid payments."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import currencies, reports
from paysift.queries.inputs import read_valid_payments
from paysift.sources.datasets import read_banks
from paysift.sources.scratch import without_leftovers


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts and shares of legitimate and laundering payments."""
    return reports.compute_class_distribution(read_valid_payments(spark, data_dir))


@without_leftovers
def amount_p99_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 99th percentile amount per class, used as the histogram's clipping threshold."""
    return reports.compute_amount_range_by_class(read_valid_payments(spark, data_dir))


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of amounts per class and currency."""
    return reports.compute_amount_quantiles(read_valid_payments(spark, data_dir))


@without_leftovers
def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin density histogram of clipped amounts for each class."""
    return reports.compute_amount_histogram(read_valid_payments(spark, data_dir))


def laundering_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute laundering rates by format, cross-currency flag and night flag to show where they carry signal."""
    return reports.compute_laundering_rate_by_segment(
        read_valid_payments(spark, data_dir)
    )


def country_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment and laundering volume by country pair and currency."""
    return reports.aggregate_country_corridors(
        read_valid_payments(spark, data_dir), read_banks(spark, data_dir)
    )


@without_leftovers
def common_currency_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's inflow and outflow in a common currency, using exchange rates implied by the payments."""
    return currencies.account_turnover(read_valid_payments(spark, data_dir))
