"""Test approximations against exact results, and train/test splits against their target ratios."""

import bisect
import math
import random
from collections import defaultdict

import pytest

from paysift.operators.models import metrics, splits
from paysift.queries import features, graph, graph_sql, reports, streams
from paysift.queries.features_sql import RECEIVER_PROFILES, SENDER_PROFILES
from paysift.queries.inputs import read_valid_payments
from tests.support import assert_rows_equal, run_duckdb_query, table

ESTIMATED_COLUMNS = [
    "from_unique_destinations",
    "from_currency_diversity",
    "to_unique_sources",
]


def assert_close_counts(pairs):
    """Assert that (estimate, exact) pairs are within the error bounds of a sketch with 5% standard error."""
    pairs = list(pairs)
    assert sum(
        abs(estimate - exact) <= max(1, 0.15 * exact) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)
    assert all(
        abs(estimate - exact) <= 0.25 * exact
        for estimate, exact in pairs
        if exact >= 100
    )
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)


def index_by_key(rows):
    return {row[0]: tuple(row[1:]) for row in rows}


@pytest.fixture(params=["larger_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_counterparty_estimates(spark, data_dir):
    senders = defaultdict(
        lambda: (0, None, None, 0, 0),
        index_by_key(run_duckdb_query(SENDER_PROFILES, data_dir).fetchall()),
    )
    receivers = defaultdict(
        lambda: (0, None, 0),
        index_by_key(run_duckdb_query(RECEIVER_PROFILES, data_dir).fetchall()),
    )
    rows = features.counterparty_counts_approx(spark, data_dir).collect()
    accounts = (senders.keys() | receivers.keys()) - {None}
    assert_rows_equal(
        [row[:3] for row in rows],
        [(account, senders[account][0], receivers[account][0]) for account in accounts],
    )
    assert_close_counts(
        (row.from_unique_destinations, senders[row.account][3]) for row in rows
    )
    assert_close_counts(
        (row.from_currency_diversity, senders[row.account][4]) for row in rows
    )
    assert_close_counts(
        (row.to_unique_sources, receivers[row.account][2]) for row in rows
    )


def test_streamed_sender_profiles(spark, data_dir):
    exact_rows = run_duckdb_query(SENDER_PROFILES, data_dir).fetchall()
    rows = streams.stream_sender_profiles(spark, data_dir).collect()
    exact_by_account = index_by_key(exact_rows)
    assert_rows_equal([row[:4] for row in rows], [row[:4] for row in exact_rows])
    assert_close_counts(
        (row.from_unique_destinations, exact_by_account[row.from_account][3])
        for row in rows
    )
    assert_close_counts(
        (row.from_currency_diversity, exact_by_account[row.from_account][4])
        for row in rows
    )


def test_estimated_feature_table_differs_only_in_distinct_counts(spark, odd_dir):
    estimated_df = features.build_feature_table(spark, odd_dir)
    exact_df = features.feature_matrix_exact(spark, odd_dir)
    assert estimated_df.dtypes == exact_df.dtypes
    assert_rows_equal(
        estimated_df.drop(*ESTIMATED_COLUMNS),
        exact_df.drop(*ESTIMATED_COLUMNS).collect(),
    )
    pairs = list(
        zip(
            estimated_df.orderBy("tx_id").collect(),
            exact_df.orderBy("tx_id").collect(),
            strict=True,
        )
    )
    for column in ESTIMATED_COLUMNS:
        assert_close_counts(
            (estimated_row[column], exact_row[column])
            for estimated_row, exact_row in pairs
        )


def test_graph_size_estimate(spark, data_dir):
    node_count, edge_count, *_ = run_duckdb_query(
        graph_sql.GRAPH_COUNTS, data_dir
    ).fetchall()[0]
    estimate = graph.graph_size_approx(spark, data_dir).first()
    assert estimate.payment_count == sum(
        edge[6] for edge in run_duckdb_query(graph_sql.EDGE_TABLE, data_dir).fetchall()
    )
    assert (estimate.nodes, estimate.edges) == pytest.approx(
        (node_count, edge_count), rel=0.05
    )


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in (
        read_valid_payments(spark, data_dir)
        .filter("is_laundering IN (0, 1)")
        .orderBy("amount_paid")
        .collect()
    ):
        groups[row.is_laundering, row.payment_currency].append(row.amount_paid)
    rows = reports.amount_quantiles_approx(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(amounts)) for key, amounts in groups.items()],
    )
    for label, currency, size, *estimates in rows:
        amounts, tolerance = groups[label, currency], 0.001 * size + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect.bisect_left(amounts, estimate) + 1
            max_rank = bisect.bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_approximate_auc_is_accurate_for_edge_case_distributions(spark):
    rng = random.Random(1)
    transforms = {
        "narrow": lambda value: 0.5 + 1e-9 * value,
        "heavy tail": lambda value: -math.exp(-20 * value),
        "ties": lambda value: float(value > 0.7),
        "constant": lambda value: 0.0,
    }
    labels = [rng.random() < 0.02 for _ in range(20_000)]
    rows = [
        (model, transform(rng.gauss(label, 1)), label)
        for model, transform in transforms.items()
        for label in labels
    ]
    rows += [
        ("one class", 0.1, False),
        ("tiny", 0.1, False),
        ("tiny", 0.2, True),
        ("tiny", 0.3, False),
    ]
    scores_df = table(spark, rows, "model string, score double, is_positive boolean")
    exact = index_by_key(
        metrics.evaluate(scores_df)
        .select("model", "positives", "negatives", "auc")
        .collect()
    )
    estimated = index_by_key(metrics.approximate_auc(scores_df).collect())
    assert estimated == {
        model: pytest.approx(model_metrics, abs=0.0022)
        for model, model_metrics in exact.items()
    }
    assert (exact["constant"][2], exact["tiny"][2], exact["one class"][2]) == (
        0.5,
        0.5,
        None,
    )


def test_stratified_split_is_exact_in_every_stratum(spark):
    sizes = {0: 30_000, 1: 503, 2: 16, 3: 2, -1: 1}
    labels = [label for label, size in sizes.items() for _ in range(size)]
    labeled_df = table(
        spark, list(enumerate(labels)), "tx_id bigint, is_laundering int"
    )
    rows = sorted(splits.stratified_split(labeled_df).collect())
    assert [row.is_laundering for row in rows] == labels
    for label, size in sizes.items():
        assert (
            abs(
                sum(row.is_test for row in rows if row.is_laundering == label)
                - 0.2 * size
            )
            <= 1
        )
    assert sum(row.is_test for row in rows[:15_000]) == pytest.approx(3_000, rel=0.1)
    assert sorted(splits.stratified_split(labeled_df.repartition(7)).collect()) == rows
