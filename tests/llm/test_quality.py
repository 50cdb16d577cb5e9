"""Test text statistics against a Python reference and the robust covariance fit against known distributions."""

import re
from collections import Counter

import numpy as np
import pytest

from paysift.llm import queries
from paysift.llm.corpus import read_documents, read_labels
from paysift.llm.quality import evaluate_quality
from paysift.llm.robust_covariance import fit_mcd, with_mahalanobis_distance
from paysift.sources.scratch import materialize
from tests.llm.texts import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows_equal, table


def compute_expected_base_columns(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def corrupt_with_symbols(text: str) -> str:
    """Simulate corrupted text by inserting a pipe before every space."""
    return text.replace(" ", "| ")


def test_detects_outliers_per_language_and_source(spark):
    unique_words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:16],
    ]
    inliers = [make_document(i, make_prose(i, 80 + 5 * i)) for i in range(100)]
    inliers += [
        make_document(
            100 + i, corrupt_with_symbols(make_prose(i, 80 + 9 * i)), source="tables"
        )
        for i in range(40)
    ]
    inliers += [
        make_document(200 + i, make_prose(i, 90 + 9 * i, "east"), "east", f"s{i}")
        for i in range(40)
    ]
    inliers += [
        make_document(300, corrupt_with_symbols(make_prose(1, 90)), "rare", None)
    ]
    corrupted_texts = [
        corrupt_with_symbols(make_prose("a", 200)),
        make_prose("b", 200).upper(),
        re.sub(r" (\w+) ", r"\1 ", make_prose("c", 400)),
    ]
    outliers = [make_document(400 + i, corrupted_texts[i % 3]) for i in range(210)]
    outliers += [
        make_document(700, make_prose(2, 200), source="tables"),
        make_document(701, corrupted_texts[0], "east", "s1"),
    ]
    rows = (
        inliers
        + outliers
        + make_edge_case_documents()
        + [
            make_document(800 + i, " ".join(words))
            for i, words in enumerate(boundary_cases)
        ]
    )

    actual = evaluate_quality(
        create_documents_df(spark, rows, ("words", "kept", "pool", "x0", "row"))
    ).collect()
    assert_rows_equal(
        [row[:7] for row in actual],
        [(row[0], *compute_expected_base_columns(row[1])) for row in rows],
    )
    kept_ids = {row.doc_id for row in actual if row.kept}
    assert kept_ids >= {row[0] for row in inliers} and not kept_ids & {
        row[0] for row in outliers
    }
    assert not any(row.kept and row.base_failed for row in actual)
    assert [row.distance for row in actual if row.doc_id == 300] == [None]


def test_mcd_fit_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(4)
    true_params = {1: ([0, 0], [[1, 0.9], [0.9, 1]]), 2: ([50, -3], [[4, -1], [-1, 1]])}
    rows = []
    for pool, (mean, covariance) in true_params.items():
        inliers = rng.multivariate_normal(mean, covariance, 4_000)
        points = np.vstack(
            [inliers, rng.normal(np.add(mean, [9, -9]), 0.3, (1_000, 2))]
        )
        rows += [(pool, *point) for point in points.tolist()]
    points = materialize(table(spark, rows, "pool bigint, x0 double, x1 double"))
    fits = fit_mcd(points, [0.01, 0.01], support=0.6)

    for fit in with_mahalanobis_distance(
        points.dropDuplicates(["pool"]), fits, 2, "x0"
    ).collect():
        mean, covariance = map(np.array, true_params[fit.pool])
        cholesky_factor = np.array([[fit.l0_0, 0], [fit.l1_0, fit.l1_1]])
        offset = np.array([fit.x0 - fit.m0, fit.x1 - fit.m1])
        fitted_covariance = cholesky_factor @ cholesky_factor.T
        assert [fit.m0, fit.m1] == pytest.approx(mean, abs=0.15)
        assert fitted_covariance / fitted_covariance.trace() == pytest.approx(
            covariance / covariance.trace(), abs=0.04
        )
        assert 1 < fitted_covariance.trace() / covariance.trace() < 1.6
        assert fit.squared_distance == pytest.approx(
            offset @ np.linalg.inv(fitted_covariance) @ offset
        )


def test_query_agrees_with_quality_labels(spark, larger_sample_dir):
    rows = queries.quality_verdicts(spark, larger_sample_dir).collect()
    documents = read_documents(spark, larger_sample_dir).collect()
    assert_rows_equal(
        [row[:7] for row in rows],
        [(row.doc_id, *compute_expected_base_columns(row.text)) for row in documents],
    )
    labels = {
        row.doc_id: row.quality
        for row in read_labels(spark, larger_sample_dir).collect()
    }
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(evaluate_quality(create_documents_df(spark, [])), [])
