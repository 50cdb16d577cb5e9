"""Test edges, fan patterns, groups, risk and communities against hand-computed and brute-force results."""

import random
from collections import defaultdict

import pytest

from paysift.operators.graph.circular import find_circular_flow_groups
from paysift.operators.graph.communities import rank_communities
from paysift.operators.graph.components import (
    compute_account_components,
    find_bipartite_groups,
)
from paysift.operators.graph.edges import aggregate_edges
from paysift.operators.graph.fans import find_fan_ins, find_fan_outs
from paysift.operators.graph.flags import classify_pattern_severity
from paysift.operators.graph.risk import propagate_risk
from paysift.operators.graph.scatter import find_scatter_gather_pairs
from tests import brute_force
from tests.brute_force import make_random_graph, make_ring_graph
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    make_payment,
    create_payments_df,
    table,
)

# Sparse enough to be disconnected, with long even- and odd-length cycles, an isolated self-loop and edge-case IDs.
DISCONNECTED_GRAPH = (
    make_random_graph(3, 300, 190)
    | make_ring_graph(200, "even")
    | make_ring_graph(201, "odd")
    | {("x", "x"): 1, ("", "\U0001f600"): 0}
)


def test_edge_attributes_come_from_last_payment(spark):
    payments = [
        make_payment("A", "B", hours=9, amount=5.0, is_laundering=1),
        make_payment("A", "B", hours=1, amount=7.0, payment_currency=None),
        make_payment("A", None),
    ]
    assert_rows_equal(
        aggregate_edges(create_payments_df(spark, payments)),
        [("A", "B", 7.0, None, 0, 1, 2, 12.0, 1, 2)],
    )


def test_fan_patterns_require_five_distinct_counterparties(spark):
    payments = [
        make_payment("five", counterparty, is_laundering=1)
        for counterparty in ("a", "b", "c", "d", "five")
    ]
    payments += [make_payment("five", "a")] + [
        make_payment("four", counterparty) for counterparty in "abcd" * 3
    ]
    payments += [make_payment(counterparty, "a") for counterparty in "xyz"]
    edges_df = aggregate_edges(create_payments_df(spark, payments))
    assert_rows_equal(find_fan_outs(edges_df), [("five", "FAN_OUT", 5, 4)])
    assert_rows_equal(find_fan_ins(edges_df), [("a", "FAN_IN", 5, 0)])


@pytest.mark.parametrize(
    ("counts", "levels"),
    [((5, 6, 10), "low medium medium"), ((0, 11, 99), "low high high")],
)
def test_severity_boundaries(spark, counts, levels):
    counts_df = table(
        spark,
        [(*counts, 1)],
        "fan_out_count long, fan_in_count long, cycle_count long, flagged_accounts long",
    )
    assert [
        pattern.severity for pattern in classify_pattern_severity(counts_df).collect()
    ] == levels.split()


@pytest.mark.parametrize("graph", [DISCONNECTED_GRAPH, {}], ids=["scattered", "empty"])
def test_components_match_brute_force(spark, graph):
    assert_rows_equal(
        compute_account_components(create_edges_df(spark, graph)),
        brute_force.build_component_rows(graph),
    )


@pytest.mark.parametrize("graph", [DISCONNECTED_GRAPH, {}], ids=["scattered", "empty"])
def test_bipartite_groups_match_brute_force(spark, graph):
    assert_rows_equal(
        find_bipartite_groups(create_edges_df(spark, graph)),
        brute_force.build_bipartite_rows(graph),
    )


def test_circular_flow_groups_match_brute_force(spark):
    graph = make_random_graph(4, 150, 210) | make_ring_graph(120, "long")
    for ring_id in range(12):
        graph |= make_ring_graph(3, f"link{ring_id}.") | {
            (f"link{ring_id}.000", f"link{ring_id + 1}.001"): 1
        }
    expected = []
    for component in brute_force.find_strongly_connected_components(graph):
        inner_labels = [
            label
            for (src, dst), label in graph.items()
            if src != dst and {src, dst} <= component
        ]
        expected += [
            (
                account,
                min(component),
                len(component),
                len(inner_labels),
                inner_labels.count(1),
            )
            for account in component
        ]
    assert_rows_equal(
        find_circular_flow_groups(create_edges_df(spark, graph)), expected
    )


@pytest.mark.parametrize("busy_degree", [0, 3, 1000])
def test_scatter_gather_is_independent_of_high_degree_threshold(spark, busy_degree):
    graph = make_random_graph(5, 40, 170)
    laundering_counts_by_pair = defaultdict(list)
    for (src, via), first_label in graph.items():
        for (second_src, dst), second_label in graph.items():
            if second_src == via and len({src, via, dst}) == 3:
                laundering_counts_by_pair[src, dst].append(
                    (first_label == 1) + (second_label == 1)
                )
    expected = [
        (*pair, len(counts), sum(counts))
        for pair, counts in laundering_counts_by_pair.items()
        if len(counts) >= 2
    ]
    assert_rows_equal(
        find_scatter_gather_pairs(
            create_edges_df(spark, graph), busy_degree=busy_degree
        ),
        expected,
    )


def test_scatter_gather_counts_hub_without_enumerating_its_paths(spark):
    # 2.5 billion paths pass through the hub alone.
    spokes_df = spark.range(50_000).selectExpr(
        "concat('in', id) AS payer", "concat('out', id) AS payee"
    )
    hub_edges_df = spokes_df.selectExpr("payer", "'hub'", "0").union(
        spokes_df.selectExpr("'hub'", "payee", "0")
    )
    mule_edges_df = create_edges_df(
        spark, {("in7", "mule"): 1, ("mule", "out9"): 1}
    ).select("src", "dst", "is_laundering")
    assert_rows_equal(
        find_scatter_gather_pairs(mule_edges_df.union(hub_edges_df)),
        [("in7", "out9", 2, 2)],
    )


@pytest.mark.parametrize(
    "graph",
    [
        make_random_graph(6, 60, 80) | make_ring_graph(4, "clean"),
        make_ring_graph(3, "a") | {("x", "x"): 1},
    ],
    ids=["seeded", "no seeds"],
)
def test_risk_propagation_matches_brute_force(spark, graph):
    assert_rows_equal(
        propagate_risk(create_edges_df(spark, graph)),
        brute_force.compute_risks(graph, iterations=20),
    )


def test_planted_communities_are_recovered_and_ranked(spark):
    rng = random.Random(7)
    graph = {("x", "x"): 0}
    for group in range(10):
        pairs = [
            (f"{group}.{a}", f"{group}.{b}")
            for a in range(12)
            for b in range(12)
            if rng.random() < 0.6
        ]
        graph |= {pair: int(group == 4) for pair in pairs} | {
            (f"{group}.0", f"{(group + 1) % 10}.5"): 0
        }
    rows = rank_communities(create_edges_df(spark, graph)).collect()

    assignments = {row.account: row.community_id for row in rows}
    ground_truth = {
        account: account.split(".")[0] for edge in graph for account in edge
    }
    assert len(rows) == len(ground_truth)
    assert brute_force.compute_modularity(
        graph, assignments
    ) >= 0.97 * brute_force.compute_modularity(graph, ground_truth)

    communities = sorted(
        {row.community_id: row for row in rows}.values(),
        key=lambda row: row.community_rank,
    )
    assert [row.community_rank for row in communities] == list(
        range(1, len(communities) + 1)
    )
    assert communities[0].community_id == "4.0"
    for row in communities:
        members = {
            account
            for account in assignments
            if assignments[account] == row.community_id
        }
        inner_edges = {
            edge: label for edge, label in graph.items() if set(edge) <= members
        }
        outer_edges = [
            edge for edge in graph if (edge[0] in members) != (edge[1] in members)
        ]
        assert (row.account_count, row.inner_edges, row.outer_edges) == (
            len(members),
            len(inner_edges),
            len(outer_edges),
        )
        assert row.laundering_share == sum(inner_edges.values()) / len(inner_edges)
        assert [
            set(component) for component in brute_force.find_components(inner_edges)
        ] == [members]


def test_community_merges_from_final_iteration_are_applied(spark):
    edges_df = create_edges_df(spark, {("a", "b"): 0, ("c", "d"): 0})
    communities_df = rank_communities(edges_df, tolerance=1.0).select(
        "account", "community_id"
    )
    assert_rows_equal(communities_df, [("a", "a"), ("b", "a"), ("c", "c"), ("d", "c")])


def test_empty_graph_has_no_communities(spark):
    assert_rows_equal(rank_communities(create_edges_df(spark, {})), [])
