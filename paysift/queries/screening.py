"""Evaluation metrics and analyst alert queries for the external screening models."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import screening
from paysift.operators.flows import coverage
from paysift.operators.graph.flags import find_flagged_accounts
from paysift.operators.models import metrics
from paysift.queries.inputs import read_labelled_scores, read_edges, read_valid_payments
from paysift.sources.datasets import read_payments, read_screening_scores
from paysift.sources.scratch import (
    materialize,
    make_scratch_path,
    scratch_scope,
    without_leftovers,
)
from paysift.sources.tables import publish


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts, accuracy, precision, recall, positive-class F1 and weighted F1 per model."""
    return metrics.round_metrics(
        metrics.compute_confusion_metrics(read_labelled_scores(spark, data_dir))
    )


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC per model, counting ties as 0.5."""
    return metrics.evaluate(read_labelled_scores(spark, data_dir)).select(
        "model", "positives", "negatives", "auc"
    )


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model using 1,000 bins, which avoids ranking the scores."""
    return metrics.approximate_auc(read_labelled_scores(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest AUC and its summary metrics."""
    return metrics.best_model(metrics.evaluate(read_labelled_scores(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert volume, precision and recall at each threshold, for choosing an operating point."""
    return metrics.sweep_thresholds(read_labelled_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average precision per model, with the base rate as a random-classifier baseline."""
    return metrics.evaluate(read_labelled_scores(spark, data_dir)).selectExpr(
        "model",
        "positives + negatives AS cases",
        "positives",
        "positives / (positives + negatives) AS base_rate",
        "average_precision",
    )


def daily_alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring payments per model and day."""
    return screening.build_daily_alert_queue(
        read_screening_scores(spark, data_dir), read_payments(spark, data_dir)
    )


@scratch_scope()
def two_layer_account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return alerts for accounts flagged by model scores, graph patterns or both."""
    scores = read_screening_scores(spark, data_dir)
    flagged_accounts = find_flagged_accounts(read_edges(spark, data_dir))
    alerts = screening.build_two_layer_alerts(
        scores, read_valid_payments(spark, data_dir), flagged_accounts
    )
    return publish(alerts, make_scratch_path(spark, "account-alerts"))


@without_leftovers
def detection_coverage_by_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's coverage of laundering cases by pattern type, and publish the cases both layers miss."""
    scores = read_screening_scores(spark, data_dir)
    flagged_accounts = find_flagged_accounts(read_edges(spark, data_dir))
    detections = materialize(
        coverage.case_detections(
            read_valid_payments(spark, data_dir), scores, flagged_accounts
        )
    )
    publish(
        coverage.filter_missed_cases(detections),
        make_scratch_path(spark, "missed-cases"),
    )
    return coverage.coverage_by_pattern(detections)
