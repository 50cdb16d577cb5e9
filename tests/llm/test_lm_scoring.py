"""Test cross-entropy difference scores against a brute-force Python implementation."""

import math
import random
from collections import Counter

import pytest

from paysift.llm import lm_scoring, queries
from paysift.llm.corpus import read_labels
from paysift.llm.lm_scoring import cross_entropy_difference
from paysift.sources.scratch import ScratchTable
from tests.llm.texts import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    split_words_reference,
    make_prose,
)
from tests.support import assert_rows_equal, table

CORPUS = [
    make_document(i, make_prose(i, 150, "north" if i % 2 else "south"))
    for i in range(60)
]
TARGET_IDS = range(1, 30, 2)


def brute_force_scores(
    rows: list[tuple], target_ids: range, prior_weight: float = 500.0
) -> list[tuple]:
    word_counts = Counter(
        word for row in rows for word in split_words_reference(row[1])
    )
    tokenized_docs = [
        [
            word if word_counts[word] > 1 else "<unknown>"
            for word in split_words_reference(row[1])
        ]
        for row in rows
    ]
    bigrams = [
        Counter(zip(["<end>", *tokens], [*tokens, "<end>"]) if tokens else [])
        for tokens in tokenized_docs
    ]
    unigrams = [
        Counter([*tokens, "<end>"] if tokens else []) for tokens in tokenized_docs
    ]
    vocabulary_size = sum(count > 1 for count in word_counts.values()) + 2
    in_target = [row[0] in target_ids for row in rows]
    target_size = sum(
        doc_unigrams.total()
        for doc_unigrams, is_target in zip(unigrams, in_target)
        if is_target
    )

    def compute_cross_entropies(training_mask: list[bool]) -> list[float | None]:
        bigram_counts = Counter()
        unigram_counts = Counter()
        entropies = []
        for doc_bigrams, doc_unigrams, in_training in zip(
            bigrams, unigrams, training_mask
        ):
            if in_training:
                bigram_counts.update(doc_bigrams)
                unigram_counts.update(doc_unigrams)
        scale = target_size / unigram_counts.total()
        for doc_bigrams, doc_unigrams, in_training in zip(
            bigrams, unigrams, training_mask
        ):
            bits = 0
            for (context, word), count in doc_bigrams.items():
                prior = (scale * unigram_counts[word] + 1) / (
                    target_size + vocabulary_size
                )
                smoothed_bigram_count = (
                    scale * (bigram_counts[context, word] - in_training * count)
                    + prior_weight * prior
                )
                smoothed_context_count = (
                    scale
                    * (unigram_counts[context] - in_training * doc_unigrams[context])
                    + prior_weight
                )
                bits -= count * math.log2(
                    smoothed_bigram_count / smoothed_context_count
                )
            entropies.append(bits / doc_bigrams.total() if doc_bigrams else None)
        return entropies

    scored_docs = zip(
        rows,
        tokenized_docs,
        compute_cross_entropies(in_target),
        compute_cross_entropies([True] * len(rows)),
    )
    return [
        (row[0], len(tokens), target_ce, corpus_ce, target_ce and target_ce - corpus_ce)
        for row, tokens, target_ce, corpus_ce in scored_docs
    ]


def make_ids_df(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


@pytest.mark.parametrize("is_crowded", [False, True], ids=["one lane", "several lanes"])
def test_scores_match_brute_force(spark, monkeypatch, is_crowded):
    if is_crowded:
        monkeypatch.setattr(lm_scoring, "_lanes", lambda *_: 2)
    rows = CORPUS + make_edge_case_documents()
    documents = create_documents_df(
        spark, rows, ("row", "tokens", "in_target", "score")
    )
    actual = cross_entropy_difference(
        documents, make_ids_df(spark, [*TARGET_IDS, 1, None, 777])
    ).collect()
    expected = brute_force_scores(rows, TARGET_IDS)
    for row, expected_row in zip(
        *(sorted(scores, key=lambda row: str(row[0])) for scores in (actual, expected)),
        strict=True,
    ):
        assert tuple(row) == pytest.approx(expected_row, abs=2e-6)


def test_multi_pass_scoring_matches_brute_force(spark, monkeypatch):
    passes = []
    original_bigram_bits = lm_scoring._bigram_bits
    monkeypatch.setattr(lm_scoring, "_lanes", lambda _, bits: 1 if bits else 3)
    monkeypatch.setattr(
        lm_scoring,
        "_bigram_bits",
        lambda *args: passes.append(args[-2:]) or original_bigram_bits(*args),
    )
    actual = cross_entropy_difference(
        create_documents_df(spark, CORPUS), make_ids_df(spark, TARGET_IDS)
    ).collect()
    assert passes == [(0, 3), (1, 3), (2, 3)]
    for row, expected_row in zip(
        sorted(actual), brute_force_scores(CORPUS, TARGET_IDS), strict=True
    ):
        assert tuple(row) == pytest.approx(expected_row, abs=2e-6)


def test_multi_pass_scoring_bounds_scratch_storage_for_texts_and_counts(
    spark, monkeypatch
):
    live_tables = set()
    stored_text_counts = []
    stored_bigram_counts = []

    class SpyScratchTable(ScratchTable):
        def __init__(self, rows, **measures):
            super().__init__(rows, **measures)
            live_tables.add(self)
            stored_text_counts.append(
                sum(
                    scratch.count
                    for scratch in live_tables
                    if "tokens" in scratch.rows.columns
                )
            )
            stored_bigram_counts.append(
                sum(scratch.measures.get("distinct", 0) for scratch in live_tables)
            )

        def discard(self):
            live_tables.discard(self)
            super().discard()

    monkeypatch.setattr("paysift.sources.scratch.ScratchTable", SpyScratchTable)
    monkeypatch.setattr(lm_scoring, "ScratchTable", SpyScratchTable)
    monkeypatch.setattr(lm_scoring, "_lanes", lambda _, bits: 1 if bits else 4)
    monkeypatch.setattr(lm_scoring, "_HEAD_WORDS", 20)
    monkeypatch.setattr(lm_scoring, "_BIGRAMS_PER_SHARD", 256)
    rows = CORPUS + make_edge_case_documents()
    actual = cross_entropy_difference(
        create_documents_df(spark, rows), make_ids_df(spark, TARGET_IDS)
    ).collect()
    assert max(stored_text_counts) < 1.5 * len(rows) and max(
        stored_bigram_counts
    ) < 0.3 * sum(stored_bigram_counts)
    assert not any("word" in scratch.rows.columns for scratch in live_tables)
    expected = brute_force_scores(rows, TARGET_IDS)
    for row, expected_row in zip(
        *(sorted(scores, key=lambda row: str(row[0])) for scores in (actual, expected)),
        strict=True,
    ):
        assert tuple(row) == pytest.approx(expected_row, abs=2e-6)


def test_scores_are_correct_when_vocabulary_exceeds_16_bit_range(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    phrases = [f"a{i} b{i}" for i in range(36_000) for _ in range(2 + (i % 20 > 0))]
    phrases += [f"once{i}" for i in range(2_000)]
    random.Random(1).shuffle(phrases)
    rows = [make_document(i, " ".join(phrases[i::50])) for i in range(50)] + [
        make_document(50, None)
    ]
    actual = cross_entropy_difference(
        create_documents_df(spark, rows), make_ids_df(spark, TARGET_IDS)
    ).collect()
    for row, expected_row in zip(
        sorted(actual), brute_force_scores(rows, TARGET_IDS), strict=True
    ):
        assert tuple(row) == pytest.approx(expected_row, abs=2e-6)


def test_broadcast_vocabulary_size_does_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_HEAD_WORDS", 20)
    actual = cross_entropy_difference(
        create_documents_df(spark, CORPUS), make_ids_df(spark, TARGET_IDS)
    ).collect()
    for row, expected_row in zip(
        sorted(actual), brute_force_scores(CORPUS, TARGET_IDS), strict=True
    ):
        assert tuple(row) == pytest.approx(expected_row, abs=2e-6)


def test_unlabelled_in_domain_documents_score_lower(spark):
    scores = cross_entropy_difference(
        create_documents_df(spark, CORPUS),
        make_ids_df(spark, TARGET_IDS),
        vocabulary_size=300,
    )
    unlabelled = scores.filter("doc_id >= 30").collect()
    assert max(row.score for row in unlabelled if row.doc_id % 2) < 0
    assert min(row.score for row in unlabelled if not row.doc_id % 2) > 0


def test_empty_target_set_returns_zero_scores(spark):
    scores = cross_entropy_difference(
        create_documents_df(spark, CORPUS[:2]), make_ids_df(spark, [])
    )
    assert_rows_equal(scores.select("score"), [(0,)] * 2)


def test_empty_input_returns_no_scores(spark):
    assert_rows_equal(
        cross_entropy_difference(
            create_documents_df(spark, []), make_ids_df(spark, TARGET_IDS)
        ),
        [],
    )


def test_query_scores_high_quality_documents_lower(spark, larger_sample_dir):
    scores = queries.target_likeness(spark, larger_sample_dir).join(
        read_labels(spark, larger_sample_dir), "doc_id"
    )
    mean_score_by_quality = dict(scores.groupBy("quality").avg("score").collect())
    assert mean_score_by_quality[1] < mean_score_by_quality[0]
