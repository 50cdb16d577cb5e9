"""Joins for nullable or skewed keys.

Adaptive query execution (AQE) only splits a hot key from 256 MB of compressed input, and ignores skew in join output.
These joins detect skew by counting keys instead. Salts are a hash of all columns, so rows should be distinct.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import estimate_size_bytes, get_conf_bytes
from paysift.sources.scratch import ScratchTable, materialize, task_count

# Keys with fewer rows than this need no skew handling.
HOT_KEY_ROWS = 10_000
# A key outside the top N accounts for at most 1/N of the work.
MAX_HOT_KEYS = 10_000

_SLICE_ROWS = 1_000
_SLICES_PER_PARTITION = 16
_COUNT_BUCKETS = 2**15


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti `null_safe_join` to a table with few rows per key, salting hot keys in `df`.

    Keys are counted in `df`, which should be materialized, or in `counted`, the materialized table it derives from.
    Counting is skipped if Spark will broadcast `table`.
    """
    if _is_broadcastable(table):
        return null_safe_join(df, table, keys, how)
    counts_df = (
        _find_hot_key_candidates(df if counted is None else counted, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("_left"))
    )
    return _join_with_salts(
        df, table, keys, counts_df.withColumn("_right", F.lit(1)), how
    )


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner `null_safe_join` of two materialized tables that may both be skewed.

    Hot keys are salted on both sides, and each pair of salts is joined independently.
    """
    keys_df = left.selectExpr(*keys, "true AS _is_left").unionByName(
        right.selectExpr(*keys, "false AS _is_left")
    )
    counts_df = keys_df.groupBy(*keys).agg(
        F.expr("count_if(_is_left) AS _left"),
        F.expr("count_if(NOT _is_left) AS _right"),
    )
    return _join_with_salts(left, right, keys, counts_df, "inner")


def broadcast_or_grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join directly if Spark will broadcast `right`; otherwise materialize `left` and use `grid_join`."""
    if _is_broadcastable(right):
        return null_safe_join(left, right, keys)
    return grid_join(materialize(left), right, keys)


@contextmanager
def pinned_join(
    table: ScratchTable, *keys: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare a table for repeated inner joins on the same keys, and yield a function that joins a DataFrame to it.

    The table is partitioned, sorted and cached, so each iteration shuffles only the other side. Keys with more
    than a quarter of a partition's rows are salted, and their matching rows are replicated for each salt.
    """
    num_partitions = task_count(table.rows.sparkSession, table.count)
    rows_per_salt = max(table.count // (4 * num_partitions), HOT_KEY_ROWS)
    salt_counts_df = table.rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_slices")
    )
    hot_keys = (
        ScratchTable(salt_counts_df.filter(F.col("_slices") > 1))
        if num_partitions > 1
        else None
    )
    is_salted = hot_keys is not None and hot_keys.count > 0
    num_salts = F.coalesce("_slices", F.lit(1))

    df, join_keys = table.rows, list(keys)
    if is_salted:
        salt = F.pmod(F.xxhash64(*df.columns), num_salts)
        df = (
            df.join(hot_keys.broadcast_if_few(), list(keys), "left")
            .withColumn("_slice", salt)
            .drop("_slices")
        )
        join_keys.append("_slice")
    cached_df = (
        df.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(other: DataFrame) -> DataFrame:
        if is_salted:
            all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
            other = other.join(
                hot_keys.broadcast_if_few(), list(keys), "left"
            ).withColumn("_slice", all_salts)
        if num_partitions > 1:
            # If this side had more partitions, Spark would reshuffle the cached table to match it.
            other = other.repartition(num_partitions, *join_keys)
        return cached_df.join(other, join_keys).drop("_slice", "_slices")

    try:
        yield join
    finally:
        cached_df.unpersist()


def _is_broadcastable(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def _find_hot_key_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of rows in hash buckets large enough to contain a hot key. Only bucket counts are shuffled."""
    bucketed_df = df.select(
        *keys, F.pmod(F.hash(*keys), F.lit(_COUNT_BUCKETS)).alias("_bucket")
    )
    hot_buckets_df = (
        bucketed_df.groupBy("_bucket").count().filter(F.col("count") > HOT_KEY_ROWS)
    )
    return bucketed_df.join(F.broadcast(hot_buckets_df), "_bucket", "left_semi")


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    counts_df: DataFrame,
    how: str,
) -> DataFrame:
    """Join with hot keys salted. `counts_df` holds the keys and each side's row count in `_left` and `_right`."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_pairs = F.expr("double(greatest(_left, 1)) * greatest(_right, 1)")
    is_hot = (F.greatest("_left", "_right") > HOT_KEY_ROWS) | (
        num_pairs > _SLICE_ROWS**2
    )
    hot_keys = ScratchTable(
        counts_df.filter(is_hot).orderBy(num_pairs.desc()).limit(MAX_HOT_KEYS)
    )
    if not hot_keys.count:
        return null_safe_join(left, right, keys, how)

    salted_keys = [*keys, "_left_slice", "_right_slice"]

    def add_salts(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_salts, num_other_salts = (
            F.expr(
                f"least(greatest(ceil({side} / {_SLICE_ROWS}), 1), {_SLICES_PER_PARTITION * num_partitions})"
            )
            for side in (this_side, other_side)
        )
        salted_df = null_safe_join(df, F.broadcast(hot_keys.rows), keys, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), num_salts).alias(f"{this_side}_slice"),
            F.explode(F.sequence(F.lit(0), num_other_salts - 1)).alias(
                f"{other_side}_slice"
            ),
        )
        # A fixed partition count stops AQE from coalescing partitions with small input but large join output.
        return salted_df.withColumn("_place", F.struct(*salted_keys)).repartition(
            num_partitions, "_place"
        )

    joined_df = add_salts(left, "_left", "_right").join(
        add_salts(right, "_right", "_left").drop(*salted_keys), "_place", how
    )
    return joined_df.drop("_place", "_left_slice", "_right_slice")
