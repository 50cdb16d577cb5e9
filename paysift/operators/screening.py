"""Join logged screening model scores to payments to build labelled predictions and alerts for review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.numbers import is_finite, zero_if_null
from paysift.functions.validity import has_valid_amount, is_laundering
from paysift.operators.graph.edges import to_payment_edges
from paysift.operators.models.metrics import DECISION_THRESHOLD

QUEUE_LENGTH = 20


def clean_scores(scores: DataFrame) -> DataFrame:
    """Keep finite scores and remove duplicates caused by retries."""
    return (
        scores.filter(is_finite(F.col("score")))
        .select("tx_id", "model", "score")
        .distinct()
    )


def join_scores_with_labels(scores: DataFrame, payments: DataFrame) -> DataFrame:
    """Join scores to the true labels of valid payments, producing the input for the `metrics` functions."""
    return clean_scores(scores).join(
        payments.select("tx_id", is_laundering().alias("is_positive")), "tx_id"
    )


def build_daily_alert_queue(
    scores: DataFrame, payments: DataFrame, queue_length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top-scoring payments per model and day. Takes all payments, since unlabelled ones need review too.

    Spark applies the rank limit in each map task before the shuffle, so no single task has to collect a full day.
    """
    reviewable = payments.filter(has_valid_amount() & F.col("tx_ts").isNotNull())
    rank_window = Window.partitionBy("model", "tx_date").orderBy(
        F.desc("score"), "tx_id"
    )
    return (
        clean_scores(scores)
        .join(reviewable.withColumn("tx_date", F.col("tx_ts").cast("date")), "tx_id")
        .withColumn("queue_rank", F.row_number().over(rank_window))
        .filter(F.col("queue_rank") <= queue_length)
        .select(
            "model",
            "tx_date",
            "queue_rank",
            "tx_id",
            "score",
            "from_account",
            "to_account",
            "is_laundering",
        )
    )


def build_two_layer_alerts(
    scores: DataFrame, payments: DataFrame, flagged_accounts: DataFrame
) -> DataFrame:
    """Return accounts that have a high-scoring valid payment or are in `flagged_accounts`, with the alert `layer`."""
    max_scores = (
        scores.filter(is_finite(F.col("score")))
        .groupBy("tx_id")
        .agg(F.max("score").alias("score"))
    )
    account_scores = (
        to_payment_edges(payments)
        .join(max_scores, "tx_id")
        .select(
            F.explode(F.array_distinct(F.array("src", "dst"))).alias("account"), "score"
        )
        .groupBy("account")
        .agg(
            F.count_if(F.col("score") > DECISION_THRESHOLD).alias("alerts"),
            F.max("score").alias("max_score"),
        )
    )
    has_graph_alert = F.col("is_flagged").isNotNull()
    has_model_alert = zero_if_null("alerts") > 0
    layer = (
        F.when(has_graph_alert & has_model_alert, "both")
        .when(has_graph_alert, "graph")
        .otherwise("model")
    )
    return (
        account_scores.join(
            flagged_accounts.select("account", F.lit(True).alias("is_flagged")),
            "account",
            "full",
        )
        .filter(has_graph_alert | has_model_alert)
        .select(
            "account",
            layer.alias("layer"),
            zero_if_null("alerts").alias("alerted_payments"),
            "max_score",
        )
    )
