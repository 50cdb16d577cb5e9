"""Shared readers that build query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.flows.transfers import to_timed_transfers
from paysift.operators.graph.edges import aggregate_edges
from paysift.operators.quality import filter_valid_payments
from paysift.operators.screening import join_scores_with_labels
from paysift.sources.datasets import read_payments, read_screening_scores


def read_valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payments with a finite, positive paid amount and a non-null label."""
    return filter_valid_payments(read_payments(spark, data_dir))


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid payments and aggregate them into account graph edges."""
    return aggregate_edges(read_valid_payments(spark, data_dir))


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid payments with a timestamp and distinct sender and receiver accounts."""
    return to_timed_transfers(read_valid_payments(spark, data_dir))


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the screening scores of valid payments, joined with their ground-truth labels."""
    return join_scores_with_labels(
        read_screening_scores(spark, data_dir), read_valid_payments(spark, data_dir)
    )
