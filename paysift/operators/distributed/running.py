"""Running totals over groups that are too large for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.sources.scratch import ScratchTable

Aggregate = Callable[[Column], Column]


def with_prior_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Add `<name>_before`, a column's aggregate over the preceding rows with the same key (null for the first row).

    `df` must have a `block` column that is non-decreasing in `order_by` order. Each block is scanned by its own
    task, starting with an extra carry-in row that holds the totals of all preceding blocks. The aggregates must
    be able to merge their own partial results, like `sum`, `min` and `max`.
    """
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        df.groupBy(*keys, "block")
        .agg(
            *(
                agg_func(F.col(name)).alias(name)
                for name, agg_func in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(F.col(name)).over(prior_blocks_window)
                for name, agg_func in aggregates.items()
            }
        )
    )
    combined_df = df.withColumn("_is_step", F.lit(True)).unionByName(
        carry_in_df.withColumn("_is_step", F.lit(False)), allowMissingColumns=True
    )
    return (
        _prefix_scan_blocks(combined_df, keys, ["_is_step", *order_by], aggregates)
        .filter("_is_step")
        .drop("_is_step")
    )


def with_range_partitioned_prior_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Apply `with_prior_totals` using range partitions as blocks, for orderings with no natural blocks.

    Range bounds are sampled, so block assignments are materialized once to keep them consistent across reads.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "block", F.spark_partition_id()
    )
    table = ScratchTable(
        partitioned_df, has_several_blocks=F.min("block") < F.max("block")
    )
    if table.measures["has_several_blocks"]:
        return with_prior_totals(table.rows, keys, order_by, aggregates)
    return _prefix_scan_blocks(table.rows, keys, order_by, aggregates)


def _prefix_scan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = {
        f"{name}_before": agg_func(F.col(name)).over(window)
        for name, agg_func in aggregates.items()
    }
    return df.withColumns(prior_totals).drop("block")
