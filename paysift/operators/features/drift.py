"""Feature drift between an incoming delivery and the models' training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.numbers import finite_or_null, zero_if_null
from paysift.functions.rows import explode_rows, create_literal_df, union_all
from paysift.operators.distributed.running import with_range_partitioned_prior_totals
from paysift.schema import FEATURE_COLUMNS
from paysift.sources.scratch import materialize

# Lower bound on a bin's fraction, which keeps the PSI finite when a bin is empty.
MIN_BIN_FRACTION = 1e-4
VALUE_DECIMAL_PLACES = 6

_DATASETS = ("history", "delivery")
# Log-scale buckets about 0.4% wide. The bucket index is non-decreasing in the value and does not affect results.
_RANGE_BUCKET_EXPR = "bigint(signum(value) * log1p(abs(value)) * 256)"


def feature_drift(
    history: DataFrame,
    delivery: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (`psi`) and each dataset's row and missing counts per `feature`.

    Bins are exact quantiles of `history` (deciles by default), with a separate bin for null and non-finite values.
    A value's bin is derived from the fraction of `history` below it, so only the output of `_build_value_histogram`
    is ranked and no bin edge lookup is needed. The PSI is null if either dataset is empty. As a rule of thumb,
    a PSI above 0.25 calls for retraining.
    """
    unpivot_expr = explode_rows(
        *(
            {"feature": name, "value": finite_or_null(F.col(name).cast("double"))}
            for name in features
        )
    )
    datasets = dict(zip(_DATASETS, (history, delivery)))
    combined_df = union_all(
        *(
            df.select(F.lit(dataset).alias("side"), unpivot_expr)
            for dataset, df in datasets.items()
        )
    )
    # Skip rounding for whole numbers: it is slow, and most features are integer-valued.
    rounded = F.expr(
        f"if(value = rint(value), value, bround(value, {VALUE_DECIMAL_PLACES}))"
    )
    histogram_df = materialize(
        _build_value_histogram(combined_df.withColumn("value", rounded), bins)
    )
    totals_df = histogram_df.groupBy("feature").agg(
        *(F.expr(f"sum({dataset}) AS {dataset}_rows") for dataset in _DATASETS),
        *(
            F.expr(f"sum(if(value IS NULL, {dataset}, 0)) AS {dataset}_missing")
            for dataset in _DATASETS
        ),
    )

    non_null_counts_df = histogram_df.withColumn(
        "present", F.expr("if(value IS NULL, 0, history)")
    )
    ranked_df = with_range_partitioned_prior_totals(
        non_null_counts_df, ["feature"], ["value"], {"present": F.sum}
    )
    num_edges_below = F.expr(
        f"{bins} * present_before DIV greatest(history_rows - history_missing, 1)"
    )
    bin_index = F.when(
        F.col("value").isNotNull(),
        F.least(zero_if_null(num_edges_below), F.lit(bins - 1)),
    )
    bin_fractions = [
        F.expr(
            f"greatest(try_divide(sum({dataset}), {dataset}_rows), {MIN_BIN_FRACTION}D) AS {dataset}"
        )
        for dataset in _DATASETS
    ]
    psi_expr = "if(least(history_rows, delivery_rows) > 0, sum((delivery - history) * ln(delivery / history)), NULL)"
    drift_df = (
        ranked_df.join(F.broadcast(totals_df), "feature")
        .groupBy(*totals_df.columns, bin_index)
        .agg(*bin_fractions)
        .groupBy(*totals_df.columns)
        .agg(F.expr(psi_expr).alias("psi"))
    )
    feature_names_df = create_literal_df(
        history.sparkSession, *({"feature": name} for name in features)
    )
    return feature_names_df.join(drift_df, "feature", "left").fillna(
        0, totals_df.columns[1:]
    )


def _build_value_histogram(df: DataFrame, bins: int) -> DataFrame:
    """Count each dataset's rows per `feature` and `value`, collapsing buckets with no bin edge to their minimum.

    Buckets are counted first to find exactly which contain a bin edge, so only their distinct values are shuffled.
    """
    bucketed_df = df.withColumn("range", F.expr(_RANGE_BUCKET_EXPR))
    window = Window.partitionBy("feature")
    edge_buckets_df = (
        bucketed_df.groupBy("feature", "range")
        .agg(F.expr("count_if(side = 'history' AND value IS NOT NULL) AS size"))
        .withColumns(
            {
                "reached": F.sum("size").over(window.orderBy("range")),
                "total": F.sum("size").over(window),
            }
        )
        .filter(
            f"{bins} * (reached - size) DIV greatest(total, 1) < {bins} * reached DIV greatest(total, 1)"
        )
        .selectExpr("feature", "range", "true AS has_cut")
    )
    counts = [
        F.count_if(F.col("side") == dataset).alias(dataset) for dataset in _DATASETS
    ]
    return (
        bucketed_df.join(F.broadcast(edge_buckets_df), ["feature", "range"], "left")
        .groupBy("feature", "range", F.when(F.col("has_cut"), F.col("value")))
        .agg(F.min("value").alias("value"), *counts)
        .select("feature", "value", *_DATASETS)
    )
