"""Deterministic data splits. Rows are assigned by a hash of tx_id, because `randomSplit` depends on partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.clock import ONE_DAY, block_start, to_micros
from paysift.functions.numbers import zero_if_null, hash_to_uniform
from paysift.operators.distributed.joins import null_safe_join
from paysift.operators.distributed.quantiles import exact_quantile
from paysift.operators.distributed.running import with_prior_totals
from paysift.sources.scratch import ScratchTable

SEED = 42
TEST_SHARE = 0.2


def random_split(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `is_test` without a shuffle. A row's assignment is stable when other rows are added or removed."""
    return df.withColumn(
        "is_test", hash_to_uniform(F.col("tx_id"), seed) < test_fraction
    )


def stratified_split(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `is_test` so that each label matches `test_fraction` to within one row.

    Each label is split at the exact quantile of its hash values; ranking by label would sort it in a single task.
    """
    hashed_df = df.withColumn("_draw", hash_to_uniform(F.col("tx_id"), seed))
    cutoffs = exact_quantile(
        hashed_df.select("is_laundering", "_draw"),
        ["is_laundering"],
        "_draw",
        test_fraction,
    )
    lookup = ScratchTable(
        cutoffs.select("is_laundering", F.col("quantile").alias("_cut"))
    ).broadcast_if_few()
    is_test = F.col("_draw") < F.col("_cut")
    return (
        null_safe_join(hashed_df, lookup, ["is_laundering"])
        .withColumn("is_test", is_test)
        .drop("_draw", "_cut")
    )


def assign_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a `fold` index from 0 to num_folds - 1, giving folds of roughly equal size."""
    return df.withColumn(
        "fold", F.floor(hash_to_uniform(F.col("tx_id"), seed) * num_folds).cast("int")
    )


def compute_time_cutoff(df: DataFrame, train_pct: int = 80) -> int | None:
    """Return the earliest tx_ts, in microseconds, with `train_pct` percent of timestamped rows at or before it."""
    counts = df.filter(F.col("tx_ts").isNotNull()).groupBy("tx_ts").count()
    ts_micros = to_micros(F.col("tx_ts"))
    ts_counts = ScratchTable(
        counts.select(
            ts_micros.alias("at"),
            block_start(ts_micros, ONE_DAY).alias("block"),
            "count",
        ),
        total=zero_if_null(F.sum("count")),
    )
    meets_pct = (
        zero_if_null("count_before") + F.col("count")
    ) * 100 >= train_pct * ts_counts.measures["total"]
    return (
        with_prior_totals(ts_counts.rows, [], ["at"], {"count": F.sum})
        .filter(meets_pct)
        .agg(F.min("at"))
        .first()[0]
    )
