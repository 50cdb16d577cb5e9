"""Test properties that only matter on a cluster: skew handling, scan pruning and no single-partition stages."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.operators.distributed.joins import grid_join, pinned_join, salted_join
from paysift.operators.distributed.lookups import Lookup
from paysift.operators.distributed.quantiles import exact_quantile
from paysift.operators.distributed.running import with_range_partitioned_prior_totals
from paysift.operators.graph.edges import (
    build_degree_lookup,
    compute_degrees,
    join_endpoints,
    look_up_endpoints,
)
from paysift.queries import features, flows, graph, screening
from paysift.sources.datasets import read_payment_lines
from paysift.sources.payment_csv import parse_valid_payments
from paysift.sources.scratch import ScratchTable
from tests.support import assert_rows_equal, table

NUM_ROWS = 240_000


@pytest.fixture
def like_a_cluster(configure):
    """Prevent Spark from auto-broadcasting small test tables or coalescing their partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN CAST(id DIV 10 AS STRING) END AS key"
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr("id", key_expr)


def get_max_partition_fraction(df):
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("weight").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        / NUM_ROWS
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_join_spreads_hot_keys_across_partitions(skewed):
    weights_df = skewed.groupBy("key").agg(F.count("*").alias("weight"))
    joined_df = Lookup.store(weights_df, "key", "weight").attach_to(
        skewed, spread_by="id"
    )
    assert_rows_equal(
        joined_df.groupBy("key", "weight").count(),
        [(key, weight, weight) for key, weight in weights_df.collect()],
    )
    assert get_max_partition_fraction(joined_df) < 0.15


@pytest.mark.parametrize(
    ("byte_limit", "joins"), [(1_048, 1), (1_047, 2)], ids=["whole", "hot keys only"]
)
def test_lookup_is_fully_broadcast_only_within_size_threshold(
    spark, configure, capsys, byte_limit, joins
):
    configure({"spark.sql.autoBroadcastJoinThreshold": str(byte_limit)})
    weights_df = table(
        spark, [("é" * 500, 1), (None, 20_000)], "key string, weight bigint"
    )
    lookup = Lookup.store(weights_df, "key", "weight")
    assert (
        lookup.size_in_bytes
        == Lookup.measure(weights_df, "key", "weight").size_in_bytes
        == 1_048
    )

    joined_df = lookup.attach_to(
        table(spark, [(1, "é" * 500), (2, None), (3, "")], "id int, key string"),
        spread_by="id",
    )
    assert get_query_plan(joined_df, capsys).count("Join type") == joins
    assert_rows_equal(joined_df.drop("key"), [(1, 1), (2, 20_000), (3, None)])


@pytest.mark.usefixtures("like_a_cluster")
def test_join_endpoints_spreads_hub_edges_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    edges_df = skewed.dropna().selectExpr("CAST(id AS STRING) AS src", "key AS dst")
    joined_df = join_endpoints(edges_df, compute_degrees(edges_df)).selectExpr(
        "if(src != dst, dst_in_degree, NULL) AS weight"
    )
    assert get_max_partition_fraction(joined_df) < 0.15


@pytest.mark.usefixtures("like_a_cluster")
def test_degree_lookup_spreads_hub_edges_without_aqe(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    edges_df = skewed.dropna().selectExpr("concat('payer', id) AS src", "key AS dst")
    joined_df = look_up_endpoints(
        edges_df, build_degree_lookup(compute_degrees(edges_df))
    )
    assert_rows_equal(
        joined_df.filter("dst = 'hot'").groupBy("src_degree", "dst_degree").count(),
        [(1, NUM_ROWS // 3, NUM_ROWS // 3)],
    )
    assert (
        get_max_partition_fraction(joined_df.selectExpr("dst_degree AS weight")) < 0.15
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("how", "rows"),
    [("inner", NUM_ROWS // 6), ("left", NUM_ROWS), ("left_anti", NUM_ROWS * 5 // 6)],
)
def test_salted_join_is_null_safe_and_does_not_duplicate_rows(spark, skewed, how, rows):
    joined_df = salted_join(
        skewed, table(spark, [(None,), ("absent",)], "key string"), ["key"], how
    )
    assert_rows_equal(
        joined_df.agg(F.count("*"), F.count_distinct("id")), [(rows, rows)]
    )


def test_grid_join_spreads_hot_key_output_across_partitions(spark):
    left_df, right_df = (
        spark.range(3_000).selectExpr("'hot' AS key", f"id AS {name}")
        for name in ("weight", "other")
    )
    partition_sizes = [
        row[1]
        for row in grid_join(left_df, right_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 3_000**2
        and max(partition_sizes) <= sum(partition_sizes) / 3
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_pinned_join_spreads_hot_keys_across_partitions(skewed, monkeypatch):
    monkeypatch.setattr("paysift.operators.distributed.joins.task_count", lambda *_: 32)
    weights_df = skewed.dropna().groupBy("key").agg(F.count("*").alias("weight"))
    with pinned_join(ScratchTable(skewed), "key") as join:
        joined_df = join(weights_df)
        assert_rows_equal(
            joined_df.groupBy("key", "weight").count(),
            [(key, n, n) for key, n in weights_df.collect()],
        )
        assert get_max_partition_fraction(joined_df) < 0.15


@pytest.mark.usefixtures("like_a_cluster")
def test_running_totals_carry_across_range_partitions(spark):
    df = spark.range(2_000).selectExpr(
        "if(id < 1500, NULL, 'b') AS key", "id", "1 AS one"
    )
    totals_df = with_range_partitioned_prior_totals(
        df, ["key"], [F.desc("id")], {"one": F.sum}
    ).select("id", "one_before")
    assert_rows_equal(
        totals_df, [(n, (1499 if n < 1500 else 1999) - n or None) for n in range(2_000)]
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.99, 1.0])
def test_exact_quantile_matches_numpy(spark, fraction):
    rng = random.Random(2)
    groups = {
        "heavy tail": [rng.paretovariate(0.5) for _ in range(60_000)],
        "ties": [float(rng.randrange(3)) for _ in range(20_000)],
        "step": [1.0] * 9_900 + [2.0] * 100,
        "few": [float(n) for n in range(1, 11)],
        None: [7.0],
    }
    df = table(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    expected = [
        (key, len(x), min(x), max(x), float(np.quantile(x, fraction)))
        for key, x in groups.items()
    ]
    assert_rows_equal(exact_quantile(df, ["key"], "x", fraction), expected)


@pytest.mark.parametrize(
    "query",
    [
        features.point_in_time_features,
        features.sender_velocity_24h,
        flows.fan_bursts,
        flows.gather_scatter,
    ],
    ids=lambda query: query.__name__,
)
def test_time_window_plans_avoid_single_partitions_nested_loops_and_python_udfs(
    spark, sample_dir, capsys, query
):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


def test_fan_out_scan_prunes_columns_and_pushes_down_filters(spark, sample_dir, capsys):
    plan = get_query_plan(graph.fan_out_accounts(spark, sample_dir), capsys)
    assert (
        "struct<tx_id:bigint,from_account:string,to_account:string,amount_paid:double,is_laundering:int>"
        in plan
    )
    assert "GreaterThan(amount_paid,0.0)" in plan and "SortAggregate" not in plan


def test_alert_queue_applies_window_group_limit_before_shuffle(
    spark, sample_dir, capsys
):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_query_plan(screening.daily_alert_queue(spark, sample_dir), capsys),
    )


def test_csv_parsing_splits_each_line_once_without_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(
        parse_valid_payments(read_payment_lines(spark, sample_dir)), capsys
    )
    assert plan.count("split(") == 1 and "Exchange" not in plan
