"""Test the full-size model queries on synthetic payments labeled by a known rule, plus edge-case rows."""

import math
import random

import pytest
from paysift.queries import detection, streams
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    csv_line,
    make_payment_lines,
    assign_tx_ids,
    make_payment,
    running,
)

QUERIES = (
    detection.detection_run_full,
    detection.detection_run_skip_graph,
    streams.stream_score_payments,
)
MIN_AUC = 0.9


def generate_labeled_payments(seed, count):
    """Generate payments with amounts over 850 labeled as laundering, plus 5% edge-case rows with arbitrary labels."""
    rng = random.Random(seed)
    rows = [
        make_payment(
            f"s{rng.randrange(60)}",
            f"r{rng.randrange(60)}",
            rng.randrange(120),
            rng.uniform(1, 1000),
        )
        for _ in range(count)
    ]
    labeled_rows = [
        row | {"is_laundering": int(row["amount_paid"] > 850)} for row in rows
    ]
    return assign_tx_ids(
        labeled_rows + generate_edge_case_tables(seed)["payments"][: count // 20]
    )


def compute_auc(labels_and_scores):
    positives = [score for label, score in labels_and_scores if label == 1]
    negatives = [score for label, score in labels_and_scores if label not in (1, None)]
    u_statistic = sum(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in positives
        for neg_score in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


HISTORY = generate_labeled_payments(seed=1, count=2_000)
VALID_IDS = {
    row["tx_id"]
    for row in HISTORY
    if 0 < (row["amount_paid"] or 0) < math.inf and row["is_laundering"] is not None
}


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    lines = make_payment_lines(
        {
            "a.csv": [
                csv_line(row) for row in generate_labeled_payments(seed=2, count=1_000)
            ]
        }
    )
    data_dir = write_tables(
        {"payments": HISTORY, "payment_lines": lines},
        tmp_path_factory.mktemp("planted"),
    )
    with running(QUERIES, spark, data_dir) as get_rows:
        yield get_rows


@pytest.mark.parametrize(
    ("query", "column", "row_count"),
    [
        (detection.detection_run_full, "auc", 1),
    ],
)
def test_every_experiment_meets_min_auc(rows_of, query, column, row_count):
    assert [row[column] >= MIN_AUC for row in rows_of(query)] == [True] * row_count


def test_skipping_graph_stage_preserves_model_metrics(rows_of):
    (full,), (without_graph,) = rows_of(detection.detection_run_full), rows_of(
        detection.detection_run_skip_graph
    )
    assert full[: len(without_graph)] == without_graph
