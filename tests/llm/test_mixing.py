"""Test that sampling probabilities fitted by raking match the target marginals."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paysift.llm import queries, recipes
from paysift.llm.mixing import sample_mixture, fit_mixture
from tests.llm.texts import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    split_words_reference,
)
from tests.support import assert_rows_equal, table

PROFILES_SCHEMA = (
    "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
)


def compute_token_shares(rows, group_col: str, weight_col: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[group_col]] += row.n_tokens * row[weight_col]
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def collect_cell_probabilities(mixture) -> dict:
    return dict(mixture.cells.rows.select("cell", "probability").collect())


def compute_sampling_probabilities(spark, rows, targets, token_share):
    profiles = table(spark, rows, PROFILES_SCHEMA)
    result = sample_mixture(profiles, fit_mixture(profiles, targets, token_share))
    return [row.probability for row in result.orderBy("doc_id").collect()]


def test_expected_and_sampled_token_shares_match_all_marginals(spark):
    rng = random.Random(3)
    sources = rng.choices(["crawl", "books", None], [6, 2, 2], k=30_000)
    rows = [
        (
            i,
            source,
            rng.choice("aab" if source == "crawl" else "abb"),
            rng.randrange(3),
            rng.randint(1, 400),
        )
        for i, source in enumerate(sources)
    ]
    targets = {
        "source": {"crawl": 0.3, "books": 0.4, None: 0.3},
        "lang": 0.0,
        "topic": {0: 0.25, 1: 0.25, 2: 0.5},
    }
    profiles = table(spark, rows, PROFILES_SCHEMA).withColumns(
        dict.fromkeys(["tokens", "probability", "sampled"], F.lit("x"))
    )
    mixture = fit_mixture(profiles, targets, token_share=0.35)
    actual = sample_mixture(profiles, mixture).collect()

    assert mixture.deviation < 1e-5 and max(row.probability for row in actual) == 1
    assert sum(row.n_tokens * row.probability for row in actual) == pytest.approx(
        0.35 * sum(r[4] for r in rows), 1e-4
    )
    for column, expected_shares in (targets | {"lang": {"a": 0.5, "b": 0.5}}).items():
        assert compute_token_shares(actual, column, "probability") == pytest.approx(
            expected_shares, abs=1e-5
        )
        assert compute_token_shares(actual, column, "sampled") == pytest.approx(
            expected_shares, abs=0.015
        )
    assert_rows_equal(sample_mixture(profiles.repartition(5), mixture), actual)


def test_undersized_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    rows = [
        (1, "rare", "a", 0, 10),
        (2, "big", "a", 0, 400),
        (3, "huge", "a", 0, 500),
        (4, "unlisted", "a", 0, 90),
    ]
    probabilities = compute_sampling_probabilities(
        spark,
        rows,
        {"source": {"rare": 1, "big": 1, "huge": 1, "absent": 1}},
        token_share=0.21,
    )
    assert probabilities == pytest.approx([1, 0.25, 0.2, 0])


def test_tokenless_and_duplicate_rows_use_their_cell_probability(spark):
    rows = [
        (1, "s", None, None, 10),
        (1, "s", None, None, 10),
        (2, "s", None, None, None),
        (3, "s", None, None, -5),
    ]
    assert compute_sampling_probabilities(
        spark, rows, recipes.MIXTURE_TARGETS, token_share=0.5
    ) == pytest.approx([0.5] * 4)
    assert compute_sampling_probabilities(
        spark, rows[2:], recipes.MIXTURE_TARGETS, token_share=0.5
    ) == [0, 0]
    assert (
        compute_sampling_probabilities(
            spark, [], recipes.MIXTURE_TARGETS, token_share=0.5
        )
        == []
    )


def test_conflicting_or_negative_targets_are_reported(spark, caplog):
    profiles = table(
        spark, [(1, "x", "a", 0, 100), (2, "y", "b", 0, 100)], PROFILES_SCHEMA
    )
    mixture = fit_mixture(
        profiles, {"lang": {"a": 1, "b": 1}, "source": {"x": 3, "y": 1}}
    )
    assert collect_cell_probabilities(mixture) == pytest.approx(
        {'{"lang":"a","source":"x"}': 0.75, '{"lang":"b","source":"y"}': 0.25}
    )
    assert (
        mixture.deviation == pytest.approx(0.25) and "cannot all be met" in caplog.text
    )
    with pytest.raises(ValueError, match="not negative"):
        fit_mixture(profiles, {"source": {"x": -1}})


def test_distributed_raking_and_sampling_match_in_memory_results(spark, configure):
    rng = random.Random(5)
    sources = rng.choices(["hot", "rare", "unlisted", None], [40, 1, 5, 10], k=600)
    rows = [
        (i, source, rng.choice(["a", "a", None]), i % 3, rng.randint(0, 90))
        for i, source in enumerate(sources)
    ]
    profiles = table(spark, [*rows, (600, "wordless", "b", 0, None)], PROFILES_SCHEMA)
    targets = {
        "lang": 0.5,
        "source": {"hot": 1, "rare": 1, "wordless": 1, "absent": 1, None: 0.5},
    }
    in_memory = fit_mixture(profiles, targets, token_share=0.4, max_sweeps=3)
    expected = sample_mixture(profiles, in_memory).drop("probability").collect()

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    distributed = fit_mixture(
        profiles, targets, token_share=0.4, max_sweeps=3, cells_in_memory=0
    )
    assert {0, 1} < set(collect_cell_probabilities(distributed).values())
    assert collect_cell_probabilities(distributed) == pytest.approx(
        collect_cell_probabilities(in_memory), abs=1e-12
    )
    assert distributed.deviation == pytest.approx(in_memory.deviation, abs=1e-12)
    assert_rows_equal(
        sample_mixture(profiles, distributed).drop("probability"), expected
    )


def test_matches_marginal_when_cells_exceed_in_memory_limit(spark):
    profiles = spark.range(240_000).selectExpr(
        "id AS doc_id", "id AS source", "1 + id % 2 * 3 AS n_tokens"
    )
    mixture = fit_mixture(profiles, {"source": 0.0}, token_share=0.2)
    actual = (
        sample_mixture(profiles, mixture)
        .groupBy("n_tokens", F.round("probability", 9))
        .count()
    )
    assert mixture.deviation < 1e-9
    assert_rows_equal(actual, [(1, 0.5, 120_000), (4, 0.125, 120_000)])


def test_profiles_count_words_and_assign_topics_by_vocabulary(spark):
    rows = [
        *make_edge_case_documents(),
        make_document(1, "Glacier glacier, GLACIER and ice"),
        make_document(2, "a glacier"),
    ]
    profiles = recipes.build_mixture_profiles(
        create_documents_df(spark, rows, ("topic", "profile", "row"))
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.n_tokens) for row in profiles],
        [(row[0], len(split_words_reference(row[1]))) for row in rows],
    )
    assert len({row.topic for row in profiles if row.doc_id in (1, 2)}) == 1


def test_query_applies_square_root_smoothing_to_source_shares(spark, larger_sample_dir):
    rows = (
        queries.source_mixture(spark, larger_sample_dir)
        .withColumn("all", F.lit(1))
        .collect()
    )
    sqrt_shares = {
        source: share**0.5
        for source, share in compute_token_shares(rows, "source", "all").items()
    }
    expected_shares = {
        source: sqrt_share / sum(sqrt_shares.values())
        for source, sqrt_share in sqrt_shares.items()
    }
    assert compute_token_shares(rows, "source", "probability") == pytest.approx(
        expected_shares, abs=1e-5
    )
