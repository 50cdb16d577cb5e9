"""Test the shuffle volume of searches and reports with auto-broadcast joins and adaptive execution disabled."""

import math
import uuid
from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.operators.distributed.joins import pinned_join, salted_join
from paysift.operators.features.drift import MIN_BIN_FRACTION, feature_drift
from paysift.operators.flows.bursts import find_fan_bursts
from paysift.operators.graph.trimming import trim_dead_ends
from paysift.sources.scratch import ScratchTable
from tests.brute_force import make_ring_graph
from tests.support import assert_rows_equal, create_edges_df


@pytest.fixture
def shuffled(spark, configure) -> Callable:
    """A function that runs a job, and returns its result with the number of shuffled rows that each task has read."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    sc = spark.sparkContext

    def run_with_shuffle_metrics(job: Callable) -> tuple[object, list[int]]:
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        jvm_sc = sc._jsc.sc()
        records_read = []
        sc.setJobGroup(job_group, "shuffled rows")
        try:
            result = job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        for stage in {
            stage
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job_id).stageIds
        }:
            tasks = jvm_sc.statusStore().taskList(stage, 0, 1_000)
            records_read += [
                tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
                for i in range(tasks.size())
            ]
        return result, records_read

    return run_with_shuffle_metrics


def test_trimming_removes_wide_acyclic_layer_between_narrow_layers(spark):
    chain_edges = [("a", "b"), ("b", "c"), ("x", "y"), ("y", "z")]
    wide_layer = [f"m{i}" for i in range(40)]
    acyclic_edges = dict.fromkeys(
        [
            *chain_edges,
            *(("c", node) for node in wide_layer),
            *((node, "x") for node in wide_layer),
        ],
        0,
    )
    remaining_edges = trim_dead_ends(
        create_edges_df(spark, acyclic_edges | make_ring_graph(3, "r")).select(
            "src", "dst"
        )
    )
    assert_rows_equal(
        remaining_edges.rows.select("src", "dst"), make_ring_graph(3, "r")
    )


def test_pinned_table_is_not_reshuffled_when_other_side_has_more_partitions(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr("paysift.operators.distributed.joins.task_count", lambda *_: 2)
    with pinned_join(ScratchTable(spark.range(20_000)), "id") as join:
        counts_df = spark.range(100).groupBy((F.col("id") % 10).alias("id")).count()
        assert len(join(counts_df).collect()) == 10
        actual, records_read = shuffled(join(counts_df).collect)
    assert len(actual) == 10 and sum(records_read) < 1_000


def test_fan_bursts_stay_parallel_with_one_configured_shuffle_partition(
    spark, configure, shuffled
):
    configure({"spark.sql.shuffle.partitions": "1"})
    transfers_df = spark.range(310_000).selectExpr(
        "'s' || (id DIV 5) AS src", "'r' || id AS dst", "id * 1000000 AS at"
    )
    actual, records_read = shuffled(
        find_fan_bursts(transfers_df).groupBy("pattern", "peak_degree").count().collect
    )
    assert_rows_equal(actual, [("FAN_OUT", 5, 62_000)])
    assert max(records_read) < sum(records_read) / 6


def test_hot_key_detection_does_not_shuffle_rare_keys(spark, shuffled):
    keys_df = spark.range(400_000, numPartitions=2).selectExpr(
        "id", "if(id % 10 = 0, -1, id) AS key"
    )
    joined_df, records_read = shuffled(
        lambda: salted_join(keys_df, spark.range(-1, 2).toDF("key"), ["key"])
    )
    assert joined_df.count() == 40_001
    assert sum(records_read) < 100_000


def test_drift_is_exact_without_shuffling_every_distinct_value(spark, shuffled):
    history_df = spark.range(60_000, numPartitions=2).selectExpr(
        "if(id % 50 = 0, NULL, (id - 20000) / 8) AS x"
    )
    delivery_df = spark.range(9_000, numPartitions=1).selectExpr(
        "if(id % 9 = 0, 0, (id * 7 - 9000) / 8) AS x"
    )
    actual, records_read = shuffled(
        lambda: feature_drift(history_df, delivery_df, ["x"]).collect()
    )

    samples = [
        np.array([row.x for row in df.collect()], float)
        for df in (history_df, delivery_df)
    ]
    history_values = np.sort(samples[0][~np.isnan(samples[0])])
    bin_edges = history_values[
        [math.ceil(len(history_values) * decile / 10) - 1 for decile in range(1, 10)]
    ]
    bin_counts = (
        np.bincount(np.where(np.isnan(x), 10, bin_edges.searchsorted(x)), minlength=11)
        for x in samples
    )
    baseline, current = (
        np.maximum(counts / counts.sum(), MIN_BIN_FRACTION) for counts in bin_counts
    )
    assert_rows_equal(
        actual,
        [
            (
                "x",
                60_000,
                9_000,
                1_200,
                0,
                float(((current - baseline) * np.log(current / baseline)).sum()),
            )
        ],
    )
    assert sum(records_read) < 60_000
