"""Sliding time windows that avoid self-joins and never load a key's full history into one task.

Time is divided into blocks of the window's length, so each window spans the end of one block and the start of
the next. A task processes two blocks of a key, pre-aggregated to distinct timestamps. The `at` column holds
timestamps in microseconds.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.clock import block_start, span_micros
from paysift.functions.numbers import zero_if_null
from paysift.functions.rows import explode_rows
from paysift.operators.distributed.running import Aggregate


def over_trailing_window(
    df: DataFrame, span: timedelta, **aggregates: Column
) -> DataFrame:
    """Add `trailing_sum` and `trailing_min` columns, evaluated over the window (at - span, at] for each row."""
    start = block_start(F.col("at"), span)
    replicated_df = df.select(
        "*",
        (F.col("at") - start).alias("_offset"),
        explode_rows(
            {"_block": start, "_is_own": True},
            {"_block": start + span_micros(span), "_is_own": False},
        ),
    )
    return (
        replicated_df.withColumns(aggregates)
        .filter("_is_own")
        .drop("_offset", "_block", "_is_own")
    )


def trailing_sum(value_col: str, keys: Sequence[str]) -> Column:
    """Return the window's sum. No subtraction is used, so large values outside the window cause no precision loss."""
    current_block_sum, previous_block_sum = _aggregate_window_halves(
        F.sum, value_col, keys
    )
    return zero_if_null(current_block_sum) + zero_if_null(previous_block_sum)


def trailing_min(value_col: str, keys: Sequence[str]) -> Column:
    """Return the window's minimum, or null if it has no values."""
    return F.least(*_aggregate_window_halves(F.min, value_col, keys))


def compute_presence_deltas(
    events: DataFrame,
    keys: Sequence[str],
    span: timedelta,
    num_partitions: int | None = None,
) -> DataFrame:
    """Reduce events to the timestamps at which their key enters (`change` = 1) or leaves (-1) the window.

    An event keeps its key active during [at, at + span). Within a `block`, the running sum of `change` ordered
    by `at` gives the exact active count for any set of keys. Only a key's last event in the previous block and
    its first in the current block matter, so events can be pre-aggregated.
    If `num_partitions` is set, events are repartitioned first to limit the number of keys per task.
    """
    event_time = F.col("at")
    start = block_start(F.col("at"), span)
    window_micros = span_micros(span)
    replicated_df = events.select(
        *keys,
        explode_rows(
            {"block": start, "enters": event_time, "leaves": None},
            {
                "block": start + window_micros,
                "enters": None,
                "leaves": event_time + window_micros,
            },
        ),
    )
    partitioned_df = (
        replicated_df.repartition(num_partitions, *keys, "block")
        if num_partitions
        else replicated_df
    )
    presence_df = partitioned_df.groupBy(*keys, "block").agg(
        F.min("enters").alias("enters"), F.max("leaves").alias("leaves")
    )
    entry_time = F.col("enters")
    exit_time = F.col("leaves")
    has_gap = F.coalesce(exit_time < entry_time, F.lit(True))
    deltas = explode_rows(
        {"at": F.when(exit_time.isNotNull(), F.col("block")), "change": 1},
        {"at": F.when(has_gap, exit_time), "change": -1},
        {"at": F.when(has_gap, entry_time), "change": 1},
    )
    return presence_df.select(*keys, "block", deltas).filter(event_time.isNotNull())


def _aggregate_window_halves(
    agg_func: Aggregate, value_col: str, keys: Sequence[str]
) -> tuple[Column, Column]:
    block_window = Window.partitionBy(*keys, "_block")
    up_to_offset = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    after_offset = block_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        agg_func(F.when(F.col("_is_own"), F.col(value_col))).over(up_to_offset),
        agg_func(F.when(~F.col("_is_own"), F.col(value_col))).over(after_offset),
    )
