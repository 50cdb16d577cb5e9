"""Detect fan-in and fan-out bursts using exact distinct counts over a sliding window."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.clock import ONE_DAY, block_start, from_micros, span_micros
from paysift.operators.distributed.joins import salted_join
from paysift.operators.distributed.sliding import compute_presence_deltas
from paysift.operators.graph.edges import compute_degrees, explode_edge_endpoints
from paysift.operators.graph.fans import FAN_THRESHOLD, get_fan_pattern
from paysift.sources.scratch import materialize

# Each transfer produces up to six deltas, and a task holds all of its deltas in memory.
_TRANSFERS_PER_TASK = 150_000
_CARRY_BUCKETS = 64


def find_fan_bursts(
    transfers: DataFrame,
    threshold: int = FAN_THRESHOLD,
    window_size: timedelta = ONE_DAY,
) -> DataFrame:
    """Find accounts with at least `threshold` distinct payees or payers within `window_size`.

    Reports when each account first reached the threshold and when it peaked. The transfers are counted up front
    so that the partition count, rather than the partition size, grows with the input.
    """
    fan_keys = ["account", "is_outgoing"]
    transfer_count = transfers.count()
    num_partitions = max(
        transfers.sparkSession.sparkContext.defaultParallelism,
        math.ceil(transfer_count / _TRANSFERS_PER_TASK),
    )
    # Salt to avoid skew: all counterparties that a hub carries over from the previous block share one timestamp.
    salt = F.when(
        F.col("at") == F.col("block"),
        F.pmod(F.hash("counterparty"), F.lit(_CARRY_BUCKETS)),
    )
    running_window = Window.partitionBy(*fan_keys, "block").orderBy("at")
    return (
        explode_edge_endpoints(
            compute_presence_deltas(
                transfers, ["src", "dst"], window_size, num_partitions
            )
        )
        .select(*fan_keys, "at", salt.alias("lane"), "change")
        .repartition(num_partitions, *fan_keys, "at", "lane")
        .groupBy(*fan_keys, "at", "lane")
        .agg(F.sum("change").alias("change"))
        .select(
            *fan_keys,
            block_start(F.col("at"), window_size).alias("block"),
            "at",
            "change",
        )
        .repartition(num_partitions, *fan_keys, "block")
        .withColumn("degree", F.sum("change").over(running_window))
        .filter(F.col("degree") >= threshold)
        .groupBy(*fan_keys)
        .agg(
            F.min("at").alias("first_at"),
            F.max("degree").alias("peak_degree"),
            F.min_by("at", F.struct(-F.col("degree"), "at")).alias("peak_at"),
        )
        .select(
            "account",
            get_fan_pattern(),
            from_micros(F.col("first_at")).alias("first_ts"),
            "peak_degree",
            from_micros(F.col("peak_at")).alias("peak_ts"),
        )
    )


def find_gather_scatter(
    transfers: DataFrame,
    threshold: int = FAN_THRESHOLD,
    window_size: timedelta = ONE_DAY,
) -> DataFrame:
    """Find accounts with a fan-in followed by a fan-out, and report the first transition for each.

    A transition is an outgoing payment at time t with at least `threshold` sources in [t - window_size, t) and at
    least `threshold` destinations in [t, t + window_size). Few accounts meet both thresholds even over their full
    history, so transfers are prefiltered to those accounts before sorting by time.
    """
    candidate_accounts = compute_degrees(
        transfers.select("src", "dst").distinct()
    ).filter(F.least("out_degree", "in_degree") >= threshold)
    endpoints = explode_edge_endpoints(transfers).select(
        "account", "is_outgoing", "counterparty", "at"
    )
    endpoints = materialize(
        salted_join(
            endpoints,
            materialize(candidate_accounts.select("account")),
            ["account"],
            "left_semi",
        )
    )

    event_time = F.col("at")
    is_outgoing = F.col("is_outgoing")
    # A payer counts toward transitions from just after its payment; a payee from just under one window before it.
    valid_from = (
        F.when(is_outgoing, event_time - span_micros(window_size)).otherwise(event_time)
        + 1
    )
    deltas = compute_presence_deltas(
        endpoints.withColumn("at", valid_from),
        ["account", "is_outgoing", "counterparty"],
        window_size,
    )
    candidate_transitions = endpoints.filter(is_outgoing).select(
        "account", block_start(event_time, window_size).alias("block"), "at"
    )

    running_window = Window.partitionBy("account", "block").orderBy("at")
    return (
        deltas.unionByName(
            candidate_transitions.withColumn("is_turn", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("account", "block", "at")
        .agg(
            F.bool_or("is_turn").alias("is_turn"),
            F.sum(F.sum(F.when(~is_outgoing, F.col("change"))))
            .over(running_window)
            .alias("sources"),
            F.sum(F.sum(F.when(is_outgoing, F.col("change"))))
            .over(running_window)
            .alias("destinations"),
        )
        .filter(
            F.col("is_turn")
            & (F.col("sources") >= threshold)
            & (F.col("destinations") >= threshold)
        )
        .groupBy("account")
        .agg(
            from_micros(F.min("at")).alias("turn_ts"),
            F.min_by("sources", "at").alias("sources"),
            F.min_by("destinations", "at").alias("destinations"),
        )
    )
