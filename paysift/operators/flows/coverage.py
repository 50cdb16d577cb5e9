"""Detection coverage: which laundering cases are detected by the screening models, the graph patterns, or neither."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.numbers import is_finite
from paysift.functions.rows import create_literal_df
from paysift.operators.flows.cases import (
    filter_laundering_payments,
    with_connected_components,
)
from paysift.operators.flows.shapes import classify_group_shapes
from paysift.operators.graph.edges import explode_edge_endpoints
from paysift.operators.models.metrics import DECISION_THRESHOLD
from paysift.schema import NO_PATTERN, PATTERNS


def case_detections(
    payments: DataFrame, scores: DataFrame, flagged_accounts: DataFrame
) -> DataFrame:
    """Return `case_id`, `pattern`, `payment_count`, `is_screened`, `by_model` and `by_graph` per laundering case.

    A case is detected by a model if any of its payments scores above 0.5, and by the graph if any of its accounts
    is flagged. A case whose edges match no single shape gets the pattern OTHER.
    """
    case_payments = with_connected_components(
        filter_laundering_payments(payments)
    ).selectExpr("*", "src AS from_account", "dst AS to_account")
    max_scores = (
        scores.filter(is_finite(F.col("score")))
        .groupBy("tx_id")
        .agg(F.max("score").alias("score"))
    )
    cases = (
        case_payments.join(max_scores, "tx_id", "left")
        .groupBy("group")
        .agg(
            F.min("tx_id").alias("case_id"),
            F.count("*").alias("payment_count"),
            (F.count("score") > 0).alias("is_screened"),
            (F.count_if(F.col("score") > DECISION_THRESHOLD) > 0).alias("by_model"),
        )
    )
    case_accounts = (
        explode_edge_endpoints(case_payments).select("account", "group").distinct()
    )
    graph_detections = (
        case_accounts.join(flagged_accounts, "account", "left_semi")
        .selectExpr("group", "true AS by_graph")
        .distinct()
    )
    return (
        cases.join(classify_group_shapes(case_payments), "group", "left")
        .join(graph_detections, "group", "left")
        .withColumn("pattern", F.coalesce("shape", F.lit(NO_PATTERN)))
        .select(
            "case_id", "pattern", "payment_count", "is_screened", "by_model", "by_graph"
        )
        .fillna(False)
    )


def filter_missed_cases(detections: DataFrame) -> DataFrame:
    """Filter `case_detections` output to the cases that neither the models nor the graph detected."""
    return detections.filter("NOT by_model AND NOT by_graph").drop(
        "by_model", "by_graph"
    )


def coverage_by_pattern(detections: DataFrame) -> DataFrame:
    """Count the `case_detections` rows detected by each layer, for each of the eight patterns and OTHER."""
    conditions = {
        "case_count": "true",
        "screened_cases": "is_screened",
        "model_cases": "by_model",
        "graph_cases": "by_graph",
        "both_cases": "by_model AND by_graph",
        "missed_cases": "NOT by_model AND NOT by_graph",
    }
    count_aggs = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    counts = detections.groupBy("pattern").agg(*count_aggs)
    patterns = create_literal_df(
        detections.sparkSession,
        *({"pattern": name} for name in (*PATTERNS, NO_PATTERN)),
    )
    return patterns.join(counts, "pattern", "left").fillna(0)
