"""Queries that run the detection pipeline on the delivered files, with or without the model and graph stages."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.graph.flags import GRAPH_COUNTS
from paysift.plans.detection import HEADLINE_METRICS, run_detection
from paysift.queries.loading import load_accounts_csv
from paysift.sources.datasets import read_payment_lines
from paysift.sources.scratch import make_scratch_path


def detection_run_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the totals, the best classifier with its metrics, and the graph counts."""
    return _run_detection_summary(spark, data_dir)


def detection_run_skip_ml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline without the model stage and return the totals and graph counts."""
    return _run_detection_summary(spark, data_dir, skip_ml=True).drop(*HEADLINE_METRICS)


def detection_run_skip_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline without the graph stage and return the totals and the best classifier."""
    return _run_detection_summary(spark, data_dir, skip_graph=True).drop(*GRAPH_COUNTS)


def _run_detection_summary(
    spark: SparkSession, data_dir: str, **switches: bool
) -> DataFrame:
    lines = read_payment_lines(spark, data_dir)
    accounts = load_accounts_csv(spark, data_dir)
    return run_detection(
        lines,
        accounts,
        make_scratch_path(spark, "detection"),
        dataset=data_dir,
        **switches
    ).as_row(spark)
