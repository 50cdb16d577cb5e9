"""The array code that runs inside tasks, against plain Python."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.llm import words as words_module
from paysift.llm.arrays import NOT_FOUND, KeyTable, compress_matrix, decompress_matrix
from paysift.llm.decontamination import lcs_length
from paysift.llm.min_cost_flow import solve_min_cost_transport
from paysift.llm.pigeonring import PigeonringScheme
from paysift.llm.robust_covariance import chi_square_quantile
from paysift.llm.suffix_automaton import PADDING, PhraseCounter
from paysift.llm.words import split_words
from tests.llm.texts import EDGE_CASE_TEXTS, split_words_reference, make_prose

hypothesis_settings = settings(deadline=None, database=None, max_examples=60)
int64s = st.integers(-(2**63), 2**63 - 1)


@pytest.mark.parametrize("chunk_chars", [50, words_module.CHUNK_CHARS])
def test_equal_words_and_only_those_share_a_hash(monkeypatch, chunk_chars):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 3_000),
        None,
        make_prose(2, 3_000, "east").upper(),
        make_prose(2, 50, "east"),
    ]
    split_words(pa.array(texts))
    monkeypatch.setattr(words_module, "CHUNK_CHARS", chunk_chars)
    found = split_words(pa.array(texts))
    expected = [split_words_reference(text) for text in texts]
    assert np.diff(found.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(found.hashes.tolist(), itertools.chain(*expected)))
    assert (
        len(pairs)
        == len(set(found.hashes.tolist()))
        == len(set(itertools.chain(*expected)))
    )


@hypothesis_settings
@given(st.lists(int64s, unique=True), st.lists(int64s))
def test_a_key_table_is_a_dictionary(keys, others):
    table, half = KeyTable(len(keys)), len(keys) // 2
    for start, end in ((0, half), (half, len(keys))):
        table.add(np.array(keys[start:end], np.int64), np.arange(start, end))
    asked = [*keys, *others, 0]
    assert table.get(np.array(asked)).tolist() == [
        keys.index(key) if key in keys else NOT_FOUND for key in asked
    ]


@hypothesis_settings
@given(st.lists(st.tuples(int64s, int64s), min_size=1))
def test_packing_is_lossless(rows):
    assert decompress_matrix(compress_matrix(np.array(rows).T)).T.tolist() == list(
        map(list, rows)
    )


@hypothesis_settings
@given(st.text("abc", max_size=40), st.text("abcd", max_size=30))
def test_phrases_are_the_longest_matches(exemplar, text):
    expected, rest = 0, text
    while rest:
        longest = max(
            length for length in range(len(rest) + 1) if rest[:length] in exemplar
        )
        expected, rest = expected + 1, rest[max(longest, 1) :]
    block = np.frombuffer(text.encode() + bytes([PADDING] * 3), np.uint8)[:, None]
    assert PhraseCounter(exemplar.encode()).count(block).tolist() == [expected]


@hypothesis_settings
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=30)
)
def test_the_common_subsequence_equals_dynamic_programming(first, second):
    lengths = np.zeros((len(first) + 1, len(second) + 1), int)
    for (i, a), (j, b) in itertools.product(enumerate(first), enumerate(second)):
        lengths[i + 1, j + 1] = (
            lengths[i, j] + 1 if a == b else max(lengths[i, j + 1], lengths[i + 1, j])
        )
    assert lcs_length(np.array(first), np.array(second)) == lengths[-1, -1]


def find_viable_starts(ring: PigeonringScheme, differences: np.ndarray) -> np.ndarray:
    found = np.zeros(len(differences), int)
    for start, segment in enumerate(ring.segments):
        agreeing = np.flatnonzero(differences & segment == 0)
        found[
            agreeing[ring.viable(differences[agreeing], np.full(len(agreeing), start))]
        ] += 1
    return found


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_every_close_pair_has_a_viable_chain(distance):
    bits = [1 << place for place in range(64)]
    differences = np.array(
        [sum(chosen) for chosen in itertools.combinations(bits, distance)], np.uint64
    )
    assert find_viable_starts(PigeonringScheme(distance), differences).all()


def test_chains_prune_nearly_all_pairs_that_only_share_a_segment():
    ring = PigeonringScheme(4)
    differences = (
        np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
        & ~ring.segments[2]
    )
    assert np.count_nonzero(find_viable_starts(ring, differences)) < 10


@pytest.mark.parametrize("seed", range(25))
def test_the_transport_is_the_cheapest_of_all(seed):
    rng = random.Random(seed)
    senders, receivers = ([rng.randrange(3) for _ in range(6)] for _ in range(2))
    cost = np.array([[rng.randrange(9) for _ in range(3)] for _ in range(3)])
    supply = np.bincount(senders, minlength=3)
    demand = np.bincount(receivers, minlength=3)
    flow = solve_min_cost_transport(supply, demand, cost)
    assert (
        flow.min() >= 0
        and (flow.sum(axis=1) == supply).all()
        and (flow.sum(axis=0) == demand).all()
    )
    assert (flow * cost).sum() == min(
        cost[senders, order].sum() for order in set(itertools.permutations(receivers))
    )


def test_chi_square_quantiles_equal_the_printed_tables():
    found = [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.975, 6), (0.999, 10))
    ]
    assert found == pytest.approx([3.841, 14.449, 29.588], abs=1e-3)
