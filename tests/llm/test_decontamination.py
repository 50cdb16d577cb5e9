"""Decontamination tests covering injected leaks, hard negatives, and latent search recall against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from paysift.llm import queries
from paysift.llm.corpus import read_benchmark, read_documents
from paysift.llm.decontamination import (
    BenchmarkIndex,
    LeakRules,
    drop_contaminated,
    find_leaks,
    index_benchmark,
    lcs_length,
)
from paysift.llm.latent_space import LatentSpace, Passages, fit_latent_space
from paysift.llm.words import split_words
from tests.llm.texts import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    split_words_reference,
    make_prose,
)
from tests.support import assert_rows_equal, table

BENCHMARK_ITEMS = {
    item_id: make_prose(f"item {item_id}", 15 + item_id) for item_id in range(45)
}


def make_benchmark_df(spark, items, answers=None):
    rows = [(item_id, text, (answers or {}).get(item_id)) for item_id, text in items]
    return table(spark, rows, "item_id bigint, text string, answer string")


def wrap_in_filler(seed: int, passage: str) -> str:
    return f"{make_prose(f'before {seed}', seed % 70)} {passage} {make_prose(f'after {seed}', seed % 3 * 40)}"


def make_paraphrase(seed: int, text: str, share: float) -> str:
    """Build a synthetic paraphrase: a fraction `share` of the words is dropped or replaced by one or two others."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), int(share * len(words))):
        words[position] = rng.choice(["", f"other{seed}", f"some{position} thing"])
    return " ".join(words)


def test_detects_injected_leaks_without_false_positives(spark):
    question = make_prose("question", 30).split()
    essay = make_prose("essay", 200)
    items = BENCHMARK_ITEMS | {
        50: " ".join(question),
        51: essay,
        52: "Which zebra outran quixotic jackals?",
        53: None,
        54: "?!",
    }
    paraphrase = " ".join(
        "changed" if position % 5 < 2 else word
        for position, word in enumerate(question)
    )
    injected = {
        i: (i % 45, wrap_in_filler(i, BENCHMARK_ITEMS[i % 45])) for i in range(135)
    } | {
        200: (7, BENCHMARK_ITEMS[7]),
        201: (8, wrap_in_filler(1, BENCHMARK_ITEMS[8].upper().replace(" ", " |\n"))),
        202: (9, make_prose("long", 60_000) + " " + BENCHMARK_ITEMS[9]),
        203: (50, wrap_in_filler(16, f"{paraphrase} It is forty-two.")),
        204: (51, wrap_in_filler(4, " ".join(essay.split()[70:115]))),
        205: (51, wrap_in_filler(7, " ".join(essay.split()[130:150]))),
        206: (52, wrap_in_filler(5, items[52])),
    }
    shuffled = " ".join(random.Random(1).sample(BENCHMARK_ITEMS[40].split(), 55))
    clean_texts = [
        wrap_in_filler(16, paraphrase),
        wrap_in_filler(2, shuffled),
        wrap_in_filler(3, " ".join(BENCHMARK_ITEMS[3].split()[:8])),
    ]
    clean_texts += [make_prose(f"clean {i}", 300) for i in range(300)]
    rows = [make_document(doc_id, text) for doc_id, (_, text) in injected.items()]
    rows += [
        rows[0],
        *make_edge_case_documents(),
        *(make_document(1_000 + i, text) for i, text in enumerate(clean_texts)),
    ]

    benchmark_df = make_benchmark_df(
        spark, [*items.items(), (7, BENCHMARK_ITEMS[7])], {50: "Forty two"}
    )
    leaks = find_leaks(
        create_documents_df(spark, rows, ("leaks", "item_id")), benchmark_df
    ).collect()
    assert_rows_equal(
        [row[:2] for row in leaks],
        [(0, 0), *((doc_id, item_id) for doc_id, (item_id, _) in injected.items())],
    )
    assert all(
        row.lcs_share == 1 and row.answer_found for row in leaks if row.doc_id <= 202
    )


def test_paraphrase_recall_is_close_to_brute_force(spark):
    texts = [
        wrap_in_filler(i, make_paraphrase(i, BENCHMARK_ITEMS[i % 45], share=0.2))
        for i in range(225)
    ]
    doc_words = split_words(pa.array(texts))
    item_words = split_words(pa.array(BENCHMARK_ITEMS.values()))
    expected = {
        (doc_id, item_id)
        for doc_id in range(len(texts))
        for item_id in BENCHMARK_ITEMS
        if lcs_length(item_words.of(item_id), doc_words.of(doc_id))
        >= max(12, 0.7 * len(item_words.of(item_id)))
    }
    documents_df = create_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    actual = {
        row[:2]
        for row in find_leaks(
            documents_df, make_benchmark_df(spark, BENCHMARK_ITEMS.items())
        ).collect()
    }
    assert (
        len(expected) == len(texts)
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


def test_matches_brute_force_on_quotes_short_items_and_repetitive_text(spark):
    items = [
        make_prose(f"task {size}", size) for size in (3, 6, 12, 15, 24, 31, 40, 58, 90)
    ]
    rng, texts, injected = random.Random(1), [], set()
    # The repeated and substituted words are synthetic.
    for doc_id in range(360):
        item_id, variant = doc_id % len(items), doc_id % 4
        words, offset = items[item_id].split(), rng.randrange(
            max(len(items[item_id].split()) - 12, 1)
        )
        passage = [
            items[item_id],
            " ".join(words[offset : offset + 13]),
            make_paraphrase(doc_id, items[item_id], rng.uniform(0.2, 0.5))
            + " yes it is so",
            make_paraphrase(doc_id, " ".join(words[offset : offset + 40]), 0.2),
        ][variant]
        repeated_words = f" echo{doc_id} " * rng.choice([0, 12, 40])
        texts.append(wrap_in_filler(doc_id, repeated_words + passage + repeated_words))
        injected |= {(doc_id, item_id)} if variant < 2 else set()
    documents_df = create_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    [index] = index_benchmark(
        documents_df,
        make_benchmark_df(spark, enumerate(items), {5: "Yes", 6: "It is so"}),
    )

    words, expected = split_words(pa.array(texts)), {}
    doc_passages, item_passages = (
        Passages.of(tokens, 10) for tokens in (words, split_words(pa.array(items)))
    )
    for text_id, text_start in zip(
        doc_passages.text.tolist(), doc_passages.start_word.tolist()
    ):
        for item_id, item_start in zip(
            item_passages.text.tolist(), item_passages.start_word.tolist()
        ):
            if leak := index._check(
                words.of(text_id), text_start, item_id, item_start, 0.0
            ):
                expected[text_id, item_id] = max(
                    expected.get((text_id, item_id), ()),
                    (leak.lcs_words, leak.answer_found),
                )
    leaks = enumerate(index.leaks(pa.array(texts)).to_pylist())
    actual = {
        (text_id, row["item_id"]): (row["lcs_words"], row["answer_found"])
        for text_id, rows in leaks
        for row in rows
    }
    assert len(actual) == len(expected)
    assert actual == expected and injected < actual.keys()


def test_candidates_without_word_overlap_are_pruned_before_verification(monkeypatch):
    # Synthetic latent space in which all passages are close to each other.
    space = LatentSpace(
        np.vstack([np.ones((2**10, 4)), np.zeros(4)]).astype(np.float32)
    )
    items = [
        " ".join(f"item{item_id}word{position}" for position in range(30))
        for item_id in range(20)
    ]
    benchmark = pa.table(
        {"item_id": range(20), "text": items, "answer": pa.nulls(20, pa.string())}
    )
    index = BenchmarkIndex(benchmark, space, LeakRules())
    check_calls = []
    original_check = index._check
    monkeypatch.setattr(
        index,
        "_check",
        lambda *candidate: check_calls.append(candidate) or original_check(*candidate),
    )

    texts = [
        *(make_prose(f"clean {i}", 300) for i in range(50)),
        wrap_in_filler(5, items[7]),
    ]
    expected_leak = {
        "item_id": 7,
        "cosine": 1.0,
        "lcs_words": 30,
        "lcs_share": 1.0,
        "answer_found": True,
    }
    assert index.leaks(pa.array(texts)).to_pylist() == [[]] * 50 + [[expected_leak]]
    assert len(check_calls) < 20
    assert all(cosine is not None for *_, cosine in check_calls)


def test_latent_axes_span_exact_svd_subspace(spark):
    topics = [
        split_words_reference(make_prose(seed, 12, language))
        for seed, language in enumerate(("north", "south", "east"))
    ]
    texts = [" ".join([*topics[i % 3] * 2, f"noise{i}"]) for i in range(60)]
    documents_df = create_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    vectors = fit_latent_space(
        documents_df, documents_df.limit(0), rank=3, feature_bits=10, skipped_axes=0
    ).word_vectors

    features = Passages.of(split_words(pa.array(texts)), 10).features()
    counts = np.array([np.bincount(row, minlength=1025)[:-1] for row in features])
    nonzero_cols = np.flatnonzero(counts.any(axis=0))
    idf = 1 + np.log(61 / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = (counts * idf)[:, nonzero_cols]
    axes = np.linalg.svd(tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True))[2][:3].T
    expected = (
        axes / np.linalg.norm(axes, axis=1, keepdims=True) * idf[nonzero_cols, None]
    )
    assert vectors[nonzero_cols] @ vectors[nonzero_cols].T == pytest.approx(
        expected @ expected.T, abs=0.02
    )


def test_latent_space_is_fitted_on_all_passages(spark):
    # Synthetic texts: each has a unique word, and the last spans many passages of unique words.
    texts = [f"common own{i}" for i in range(9_000)]
    texts.append(" ".join(f"common late{i}" for i in range(500)))
    documents_df = create_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    space = fit_latent_space(
        documents_df, documents_df.limit(0), rank=4, skipped_axes=0
    )
    assert space.rarity(split_words(pa.array(texts)).hashes).min() > 0.99


def test_benchmark_leaks_query_returns_exactly_the_quoted_items(
    spark, larger_sample_dir
):
    documents, items = (
        [
            (row[0], f" {' '.join(split_words_reference(row.text))} ")
            for row in reader(spark, larger_sample_dir).collect()
        ]
        for reader in (read_documents, read_benchmark)
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item_text in items
        if item_text in text
    ]
    assert expected
    assert_rows_equal(
        queries.benchmark_leaks(spark, larger_sample_dir).select("doc_id", "item_id"),
        expected,
    )


def test_empty_benchmark_drops_no_documents(spark):
    rows = make_edge_case_documents()
    assert_rows_equal(
        drop_contaminated(
            create_documents_df(spark, rows), make_benchmark_df(spark, [])
        ),
        rows,
    )


def test_benchmark_exceeding_broadcast_limit_is_searched_in_parts(spark):
    contaminated_docs = [
        make_document(i, wrap_in_filler(i, item_text))
        for i, item_text in BENCHMARK_ITEMS.items()
    ]
    clean_docs = [
        make_document(100 + i, make_prose(f"clean {i}", 200)) for i in range(100)
    ]
    documents_df = create_documents_df(spark, contaminated_docs + clean_docs)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS.items())

    all_items = pa.array([" ".join(BENCHMARK_ITEMS.values())])
    leaks_by_part = [
        index.leaks(all_items)[0].as_py()
        for index in index_benchmark(documents_df, benchmark_df, part_bytes=5_000)
    ]
    sizes_by_part = [
        sorted(len(BENCHMARK_ITEMS[leak["item_id"]].encode()) for leak in leaks)
        for leaks in leaks_by_part
    ]
    assert (
        len(leaks_by_part) > 2
        and sum(map(len, leaks_by_part)) == len(BENCHMARK_ITEMS)
        and all(sum(sizes[:-1]) <= 5_000 for sizes in sizes_by_part)
    )
    assert_rows_equal(
        find_leaks(documents_df, benchmark_df, part_bytes=5_000).select(
            "doc_id", "item_id"
        ),
        zip(BENCHMARK_ITEMS, BENCHMARK_ITEMS),
    )
    assert_rows_equal(
        drop_contaminated(documents_df, benchmark_df, part_bytes=5_000), clean_docs
    )
