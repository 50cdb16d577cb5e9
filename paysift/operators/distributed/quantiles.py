"""Exact quantiles for groups of any size. Spark's `percentile` would collect each group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numbers import zero_if_null
from paysift.operators.distributed.joins import null_safe_join
from paysift.operators.distributed.running import with_range_partitioned_prior_totals
from paysift.sources.scratch import ScratchTable

# The sketch's relative rank error is at most 1 / accuracy. The bounds allow a margin of ten times that error.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 10 / _SKETCH_ACCURACY


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, probability: float
) -> DataFrame:
    """Compute `size`, `minimum`, `maximum` and the linearly interpolated `quantile` per key.

    `value_col` must be a non-null double column. A sketch first finds bounds around the target rank. Clamping
    values to these bounds preserves the quantile, so only the few distinct values within them are shuffled and ranked.
    """
    probability_bounds = [
        max(probability - _BRACKET_MARGIN, 0.0),
        min(probability + _BRACKET_MARGIN, 1.0),
    ]
    stats_df = ScratchTable(
        df.groupBy(*keys).agg(
            F.count("*").alias("size"),
            F.min(value_col).alias("minimum"),
            F.max(value_col).alias("maximum"),
            F.percentile_approx(value_col, probability_bounds, _SKETCH_ACCURACY).alias(
                "bracket"
            ),
        )
    ).broadcast_if_few()

    # In small groups the margin is less than one row, so rank all values.
    clamped = F.when(F.col("size") < _SKETCH_ACCURACY, F.col(value_col)).otherwise(
        F.least(F.greatest(value_col, F.col("bracket")[0]), F.col("bracket")[1])
    )
    group_cols = [*keys, "size", "minimum", "maximum"]
    histogram_df = (
        null_safe_join(df, stats_df, keys)
        .groupBy(*group_cols, clamped.alias("level"))
        .count()
    )
    ranked_df = with_range_partitioned_prior_totals(
        histogram_df, keys, ["level"], {"count": F.sum}
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(zero_if_null("count_before") <= rank, F.col("level")))

    position = (F.col("size") - 1) * probability
    lower = get_value_at_rank(F.floor(position))
    upper = get_value_at_rank(F.ceil(position))
    return ranked_df.groupBy(*group_cols).agg(
        (lower + (upper - lower) * (position - F.floor(position))).alias("quantile")
    )
