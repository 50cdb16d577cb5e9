"""Check graph queries with no plain SQL equivalent end to end against brute force on sample, edge-case and empty data."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from paysift.queries import flows, graph
from tests import brute_force
from tests.support import assert_rows_equal, running

QUERIES = (
    graph.account_components,
    graph.bipartite_groups,
    graph.account_risk_propagation,
    graph.account_communities,
    flows.laundering_typologies,
    flows.typology_summary,
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows_of(spark, data_dir):
    with running(QUERIES, spark, data_dir) as get_rows:
        yield get_rows


@pytest.fixture(scope="module")
def payments(data_dir):
    """Return valid payments between non-null accounts as (tx_id, edge, label), in arrival order."""
    return sorted(
        (row["tx_id"], (row["from_account"], row["to_account"]), row["is_laundering"])
        for row in pq.read_table(f"{data_dir}/payments.parquet").to_pylist()
        if 0 < (row["amount_paid"] or 0) < math.inf
        and None not in (row["from_account"], row["to_account"], row["is_laundering"])
    )


@pytest.fixture(scope="module")
def last_labels(payments):
    return {edge: label for _, edge, label in payments}


def test_account_components_match_brute_force(rows_of, last_labels):
    assert_rows_equal(
        rows_of(graph.account_components), brute_force.build_component_rows(last_labels)
    )


def test_bipartite_groups_match_brute_force(rows_of, last_labels):
    assert_rows_equal(
        rows_of(graph.bipartite_groups), brute_force.build_bipartite_rows(last_labels)
    )


def test_risk_propagation_is_seeded_by_any_laundering_payment(
    rows_of, payments, last_labels
):
    seed_labels = last_labels | {edge: 1 for _, edge, label in payments if label == 1}
    assert_rows_equal(
        rows_of(graph.account_risk_propagation),
        brute_force.compute_risks(seed_labels, iterations=20),
    )


def test_communities_partition_connected_components(rows_of, last_labels):
    component_by_account = {
        row[0]: row[1] for row in brute_force.build_component_rows(last_labels)
    }
    rows = rows_of(graph.account_communities)
    assert sorted(row.account for row in rows) == sorted(component_by_account)
    assert all(
        component_by_account[row.account] == component_by_account[row.community_id]
        for row in rows
    )


def test_each_laundering_payment_belongs_to_one_connected_scheme(rows_of, payments):
    rows = rows_of(flows.laundering_typologies)
    assert sorted(row.tx_id for row in rows) == [
        tx_id for tx_id, _, label in payments if label == 1
    ]

    rows_by_scheme = defaultdict(list)
    for row in rows:
        rows_by_scheme[row.scheme_id].append(row)
    for scheme_id, members in rows_by_scheme.items():
        (accounts,) = brute_force.find_components(
            {(row.from_account, row.to_account): 1 for row in members}
        )
        assert scheme_id == min(row.tx_id for row in members)
        assert {(row.scheme_payments, row.scheme_accounts) for row in members} == {
            (len(members), len(accounts))
        }

    summary = {
        row.typology: row.payment_count for row in rows_of(flows.typology_summary)
    }
    assert summary == Counter(row.typology if row.is_match else "OTHER" for row in rows)
