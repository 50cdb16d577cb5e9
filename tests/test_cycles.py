"""Test cycle search against brute force and on graphs where naive path expansion would not scale."""

import pytest
from pyspark.sql import functions as F

from paysift.operators.graph import cycle_search
from tests.brute_force import make_random_graph, make_ring_graph
from tests.support import assert_rows_equal, create_edges_df

GRAPH = (
    make_random_graph(1, 40, 85)
    | make_random_graph(2, 6, 30, "dense")
    | make_ring_graph(9, "a")
    | make_ring_graph(10, "b")
    | make_ring_graph(11, "c")
)
# Small, dense subgraphs cover the many ways paths can diverge and reconverge.
for seed in range(25):
    GRAPH |= make_random_graph(seed, 11, 26, f"tangle{seed}.")


def test_bidirectional_hub_does_not_cause_path_explosion(spark):
    # Enumerating paths through the hub would produce 2.5 billion rows.
    inbound_df = spark.range(50_000).select(
        F.col("id").cast("string").alias("src"), F.lit("hub").alias("dst")
    )
    edges_df = inbound_df.union(inbound_df.select("dst", "src"))
    assert_rows_equal(
        cycle_search.find_cycles(edges_df).groupBy("length").count(), [(2, 50_000)]
    )


def test_finds_cycle_edges_without_enumerating_cycles(spark):
    clique = {(str(a), str(b)): 0 for a in range(40) for b in range(40) if a != b}
    assert_rows_equal(
        cycle_search.find_cycle_edges(
            create_edges_df(spark, clique | {("0", "out"): 0})
        ),
        clique,
    )
