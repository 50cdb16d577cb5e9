"""Test SimHash grouping against a brute-force, all-pairs comparison of reference fingerprints."""

import random
import re
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from paysift.llm import queries
from paysift.llm.corpus import read_documents
from paysift.llm.pigeonring import find_spanning_edges
from paysift.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from paysift.sources.scratch import materialize
from tests.llm.texts import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows_equal, table


def fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def compute_component_labels(ids: list[int], fingerprints: list[int]) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= 4
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def make_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster, a chain with 4-bit steps, pairs at Hamming distance 4 or 5, and duplicates."""
    rng = random.Random(5)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << position for position in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    chain = [0]
    isolated = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], 4))
    cluster = [flip_random_bits(centre, rng.randint(1, 7)) for _ in range(700)]
    return (
        cluster
        + chain
        + isolated
        + [flip_random_bits(bits, rng.choice([4, 5])) for bits in isolated]
        + [centre] * 300
    )


@pytest.mark.parametrize(
    "bucket_size", [1024, 200], ids=["whole buckets", "split buckets"]
)
def test_groups_match_all_pairs_comparison(spark, bucket_size):
    fingerprints = make_clustered_fingerprints()
    ids = random.Random(6).sample(range(10_000), len(fingerprints))
    fingerprints_df = table(
        spark, zip(ids, map(signed, fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    actual = group_fingerprints(fingerprints_df, 4, bucket_size).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(actual, zip(ids, compute_component_labels(ids, fingerprints)))


def test_clique_does_not_produce_quadratic_edge_count(spark):
    # All 2,016 fingerprints are within Hamming distance 4 of each other, giving about two million matching pairs.
    clique = [(signed(1 << a | 1 << b),) for a in range(64) for b in range(a)]
    assert find_spanning_edges(
        table(spark, clique, "fingerprint bigint"), 4
    ).count() < 25 * len(clique)


def test_edge_case_fingerprints_and_groups_match_brute_force(spark):
    rows = [row for row in make_edge_case_documents() if row[0] is not None] + [
        make_document(5, make_prose("long", 60_000) + " more")
    ]
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1]) for row in rows]
    actual = find_near_duplicate_groups(
        create_documents_df(spark, rows, ("fingerprint", "component_id", "copies"))
    )
    assert_rows_equal(
        actual,
        zip(
            ids, map(signed, fingerprints), compute_component_labels(ids, fingerprints)
        ),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_prose(1, 3_000)
    unique_rows = [
        make_document(2, text),
        make_document(4, make_prose(2, 80)),
        make_document(5, None, None, None),
        make_document(None, make_prose(3, 80)),
    ]
    rows = [
        *unique_rows,
        make_document(3, text + " more"),
        make_document(7, text),
        unique_rows[1],
        make_document(6, " "),
    ]
    actual = drop_near_duplicates(
        create_documents_df(spark, rows, ("id", "row", "turn"))
    )
    assert_rows_equal(
        actual, [(*row, "extra", "extra", "extra") for row in unique_rows]
    )


@pytest.mark.parametrize(
    "broadcast_limit", ["10MB", "-1"], ids=["broadcast", "shuffled"]
)
def test_deduplication_keeps_distinct_texts_with_null_or_duplicate_ids(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    unique_rows = [
        make_document(doc_id, make_prose(seed, 80))
        for seed, doc_id in enumerate([None, None, None, 1, 1, 2])
    ]
    duplicates = [
        unique_rows[0],
        make_document(None, unique_rows[5][1]),
        make_document(2, unique_rows[3][1]),
        make_document(1, unique_rows[4][1], source="wiki"),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, [*duplicates, *unique_rows])),
        unique_rows,
    )


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    rows = [make_document(i, make_prose(i % 20, 80)) for i in range(30)]
    deduplicated = drop_near_duplicates(materialize(create_documents_df(spark, rows)))
    assert_rows_equal(deduplicated, rows[:20])
    assert (
        "Exchange hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )


def test_query_matches_brute_force(spark, larger_sample_dir):
    ids, texts = zip(
        *read_documents(spark, larger_sample_dir).select("doc_id", "text").collect()
    )
    fingerprints = list(map(fingerprint, texts))
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        compute_component_labels(ids, fingerprints),
    )
    assert_rows_equal(queries.simhash_groups(spark, larger_sample_dir), expected)


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(create_documents_df(spark, [])), [])
    assert_rows_equal(drop_near_duplicates(create_documents_df(spark, [])), [])
