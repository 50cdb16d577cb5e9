"""Test end-to-end searches over hub accounts for task skew, with auto-broadcast joins and adaptive execution disabled."""

import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import functions as F

from paysift.operators.flows.layering import find_stack_chains
from paysift.operators.flows.relays import find_pass_through_pairs
from paysift.operators.graph.circular import find_circular_flow_groups
from paysift.operators.graph.components import compute_account_components
from paysift.operators.graph.cycle_search import find_cycles
from paysift.sources.scratch import materialize
from tests.support import assert_rows_equal, table

NUM_SPOKES = 60_000
TRANSFERS_SCHEMA = "tx_id bigint, src string, dst string, at bigint, amount double, currency string, is_laundering int"


@pytest.fixture
def largest_task_share(spark, configure, monkeypatch) -> Iterator[Callable[[], float]]:
    """Yields a function that gives the largest share of a big stage's shuffled rows that one task has read so far."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr("paysift.operators.distributed.joins.task_count", lambda *_: 8)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "task sizes")

    def get_max_task_fraction() -> float:
        tracker = sc.statusTracker()
        jvm_sc = sc._jsc.sc()
        fractions = []
        jvm_sc.listenerBus().waitUntilEmpty()
        for stage in {
            stage
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job_id).stageIds
        }:
            tasks = jvm_sc.statusStore().taskList(stage, 0, 1_000)
            task_metrics = (
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            )
            records_read = [
                metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
            ]
            if sum(records_read) >= NUM_SPOKES:
                fractions.append(max(records_read) / sum(records_read))
        return max(fractions)

    yield get_max_task_fraction
    sc.setLocalProperty("spark.jobGroup.id", None)


def create_hub_graph(spark, *edge_exprs: str, fixed: list[tuple[str, str]]):
    """Build a graph from the `fixed` edges and `edge_exprs`, SQL "src, dst" pairs evaluated for each `spoke` account."""
    spokes_df = spark.range(NUM_SPOKES).selectExpr("'spoke' || id AS spoke")
    edges_df = spokes_df.selectExpr(
        f"stack({len(edge_exprs)}, {', '.join(edge_exprs)}) AS (src, dst)"
    )
    return materialize(
        edges_df.union(table(spark, fixed, "src string, dst string")).withColumn(
            "is_laundering", F.lit(0)
        )
    )


def test_cycle_search_avoids_skew_with_sink_hub(spark, largest_task_share):
    edges_df = create_hub_graph(
        spark, "spoke, 'shop'", fixed=[("spoke1", "spoke2"), ("spoke2", "spoke1")]
    )
    assert_rows_equal(find_cycles(edges_df).select("accounts"), [("spoke1>spoke2",)])
    assert largest_task_share() < 0.3


def test_cycle_search_avoids_skew_with_two_linked_hubs(spark, largest_task_share):
    edges_df = create_hub_graph(
        spark, "'payer', spoke", "spoke, 'shop'", fixed=[("shop", "payer")]
    )
    assert_rows_equal(
        find_cycles(edges_df, max_length=4).groupBy("length").count(), [(3, NUM_SPOKES)]
    )
    assert largest_task_share() < 0.3


def test_component_searches_avoid_skew_with_giant_component(spark, largest_task_share):
    edges_df = create_hub_graph(
        spark, "'hub', spoke", "spoke, 'hub'", fixed=[("hub", "outsider")]
    )
    assert_rows_equal(
        find_circular_flow_groups(edges_df).groupBy("group_id").count(),
        [("hub", NUM_SPOKES + 1)],
    )
    assert_rows_equal(
        compute_account_components(edges_df).groupBy("component_id").count(),
        [("hub", NUM_SPOKES + 2)],
    )
    assert largest_task_share() < 0.3


def test_pass_through_search_avoids_all_pairs_comparison_of_equal_amounts(spark):
    # All timestamps are distinct, and an all-pairs join would take 40 billion comparisons.
    endpoint_exprs = (
        "if(id % 2 = 0, 'shop', 'customer' || id)",
        "if(id % 2 = 0, 'supplier' || id, 'shop')",
    )
    hub_transfers_df = spark.range(400_000).selectExpr(
        "id", *endpoint_exprs, "id * 200000", "9.99D", "'Crown'", "0"
    )
    boundary_transfers = [
        (
            -1,
            "shop",
            "late",
            200_000 + 86_400_000_000 + 399_998 * 200_000,
            9.5,
            "Crown",
            0,
        )
    ]
    transfers_df = materialize(
        table(spark, boundary_transfers, TRANSFERS_SCHEMA).union(hub_transfers_df)
    )
    assert_rows_equal(
        find_pass_through_pairs(transfers_df, transfers_df),
        [(399_999, -1, "shop", 1_440)],
    )


def test_stack_chain_search_avoids_skew_with_duplicate_middle_hops(
    spark, largest_task_share
):
    outer_hops_df = table(
        spark,
        [(-1, "A", "B", 0, 100.0, "Crown", 1), (-2, "C", "D", 2, 90.0, "Crown", 0)],
        TRANSFERS_SCHEMA,
    )
    duplicates_df = spark.range(NUM_SPOKES).selectExpr(
        "id", "'B'", "'C'", "1", "95D", "'Crown'", "0"
    )
    chains_df = find_stack_chains(materialize(outer_hops_df.union(duplicates_df)))
    assert_rows_equal(
        chains_df.groupBy("hops", "laundering_hops").agg(F.count_distinct("tx_ids")),
        [(3, 1, NUM_SPOKES)],
    )
    assert largest_task_share() < 0.3
