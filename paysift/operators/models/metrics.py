"""Classifier evaluation metrics, computed for any number of models at once.

The `predictions` input has the columns `model`, `score` (must be finite) and `is_positive`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numbers import safe_divide, zero_if_null
from paysift.operators.distributed.running import with_range_partitioned_prior_totals

# Scores above this threshold are classified as laundering.
DECISION_THRESHOLD = 0.5
METRIC_DECIMAL_PLACES = 4
NO_MODEL = "N/A"

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
_RATIO_COLUMNS = (
    "auc",
    "accuracy",
    "precision",
    "recall",
    "f1_positive",
    "f1_weighted",
)


def compute_confusion_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and both F1 scores per model in one aggregation.

    `f1_weighted` weights the two classes by support, so it stays near 1 when laundering is rare;
    `f1_positive` covers only the laundering class.
    """
    return _with_ratios(
        _to_class_counts(predictions)
        .groupBy("model")
        .agg(*_build_confusion_aggregates())
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return the `compute_confusion_metrics` columns, class counts, exact `auc` and `average_precision` per model.

    Predictions are aggregated by distinct score, then ranked across multiple tasks. Ties count as 0.5 in the AUC.
    """
    score_counts = (
        _to_class_counts(predictions)
        .groupBy("model", "score")
        .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    )
    ranked = with_range_partitioned_prior_totals(
        score_counts,
        ["model"],
        [F.desc("score")],
        {"positive": F.sum, "negative": F.sum},
    )

    # Cast to double because the product of two counts can overflow a bigint.
    positive = F.col("positive").cast("double")
    negative = F.col("negative").cast("double")
    positive_above = zero_if_null("positive_before")
    negative_above = zero_if_null("negative_before")
    concordant_pairs = F.sum(negative * (positive_above + positive / 2))
    precision_at_score = (positive_above + positive) / (
        positive_above + positive + negative_above + negative
    )
    return _with_ratios(
        ranked.groupBy("model").agg(
            F.sum("positive").alias("positives"),
            F.sum("negative").alias("negatives"),
            F.try_divide(concordant_pairs, F.sum(positive) * F.sum(negative)).alias(
                "auc"
            ),
            F.try_divide(F.sum(positive * precision_at_score), F.sum(positive)).alias(
                "average_precision"
            ),
            *_build_confusion_aggregates(),
        )
    )


def approximate_auc(predictions: DataFrame, steps: int = 1000) -> DataFrame:
    """Compute class counts and the area under a ROC curve with `steps` steps per model, in a single pass.

    A quantile sketch reduces each class to steps / 2 evenly spaced quantiles, and the AUC is computed from these
    two samples. The error is at most 2.2 / steps, regardless of the score distribution or ties.
    """
    num_points = steps // 2
    midpoints = F.expr(
        f"array({', '.join(f'{(index + 0.5) / num_points}D' for index in range(num_points))})"
    )

    def approximate_quantiles(in_class: Column) -> Column:
        return F.percentile_approx(
            F.when(in_class, F.col("score")), midpoints, 10 * steps
        )

    def count_concordant(score: Column) -> Column:
        return F.aggregate(
            "negative_scores",
            F.lit(0.0),
            lambda acc, x: acc + (F.signum(score - x) + 1) / 2,
        )

    sketches = predictions.groupBy("model").agg(
        F.count_if("is_positive").alias("positives"),
        F.count_if(~F.col("is_positive")).alias("negatives"),
        approximate_quantiles(F.col("is_positive")).alias("positive_scores"),
        approximate_quantiles(~F.col("is_positive")).alias("negative_scores"),
    )
    auc = (
        F.aggregate(
            "positive_scores",
            F.lit(0.0),
            lambda acc, score: acc + count_concordant(score),
        )
        / num_points**2
    )
    return sketches.select("model", "positives", "negatives", auc.alias("auc"))


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Compute tp, fp, fn, precision and recall per model at each alert threshold from 0% to 99%.

    Each prediction is bucketed once, at the highest threshold it exceeds, and counts accumulate for lower thresholds.
    """
    score = F.col("score")
    nearest_pct = F.rint(
        F.least(F.greatest(score, F.lit(0.0)), F.lit(0.99)) * 100
    ).cast("int")
    highest_exceeded = F.when(score > nearest_pct / 100.0, nearest_pct).otherwise(
        nearest_pct - 1
    )
    counts = (
        _to_class_counts(predictions)
        .groupBy("model", highest_exceeded.alias("highest_exceeded"))
        .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    )
    is_alerted = F.col("highest_exceeded") >= F.col("threshold_pct")
    threshold_counts = (
        counts.withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(99))))
        .groupBy("model", "threshold_pct")
        .agg(*_build_confusion_aggregates(is_alerted))
    )
    return _with_ratios(threshold_counts).select(
        "model", "threshold_pct", "tp", "fp", "fn", "precision", "recall"
    )


def round_metrics(metrics: DataFrame) -> DataFrame:
    """Round the ratio metrics half-even to four decimal places for reporting."""
    return metrics.withColumns(
        {
            name: F.bround(name, METRIC_DECIMAL_PLACES)
            for name in _RATIO_COLUMNS
            if name in metrics.columns
        }
    )


def best_model(metrics: DataFrame) -> DataFrame:
    """Return one row for the model with the highest rounded AUC in the output of `evaluate`.

    Ties are broken by model name. The model is NO_MODEL if none has an AUC.
    """
    summary = F.struct(
        "model", "auc", F.col("f1_weighted").alias("f1"), "precision", "recall"
    )
    sort_key = F.struct(-F.col("auc"), "model")
    best = (
        round_metrics(metrics)
        .filter(F.col("auc").isNotNull())
        .agg(F.min_by(summary, sort_key).alias("best"))
    )
    return best.select("best.*").fillna(NO_MODEL, ["model"])


def _to_class_counts(predictions: DataFrame) -> DataFrame:
    positive = F.col("is_positive").cast("long")
    return predictions.select(
        "model", "score", positive.alias("positive"), (1 - positive).alias("negative")
    )


def _build_confusion_aggregates(is_alerted: Column | None = None) -> list[Column]:
    if is_alerted is None:
        is_alerted = F.col("score") > DECISION_THRESHOLD
    cells = {
        "tp": (is_alerted, "positive"),
        "fp": (is_alerted, "negative"),
        "fn": (~is_alerted, "positive"),
        "tn": (~is_alerted, "negative"),
    }
    return [
        F.sum(F.when(cond, F.col(column)).otherwise(0)).alias(name)
        for name, (cond, column) in cells.items()
    ]


def _with_ratios(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(name) for name in CONFUSION_COUNTS)
    total = tp + fp + fn + tn
    f1_positive = zero_if_null(F.try_divide(2 * tp, 2 * tp + fp + fn))
    f1_negative = zero_if_null(F.try_divide(2 * tn, 2 * tn + fp + fn))
    return counts.withColumns(
        {
            "accuracy": (tp + tn) / total,
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1_positive": f1_positive,
            "f1_weighted": (f1_positive * (tp + fn) + f1_negative * (tn + fp)) / total,
        }
    )
