"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is embedded and compared with the benchmark passages by cosine similarity, in batches.
Passages with the same language or topic are often similar, so candidates are verified in two steps: a vectorized
prefilter for the words a leak must contain, then a word-level comparison. Cosine similarity can miss short quotes and
matches next to a repeated word, so the second step also runs on all other lexical matches. Whether a leak is detected
therefore never depends on cosine similarity.

The benchmark is broadcast to avoid shuffling the documents. To bound the broadcast size it is split into partitions,
each of which requires one pass over the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paysift.functions.numbers import zero_if_null
from paysift.functions.rows import union_all
from paysift.llm.arrays import NOT_FOUND, KeyTable, lengths_to_offsets
from paysift.llm.latent_space import HALF_PASSAGE_WORDS, LatentSpace, fit_latent_space
from paysift.llm.probes import Probe, ProbeIndex
from paysift.llm.tasks import make_text_udf
from paysift.llm.words import WordBatch, hash_spans, split_words
from paysift.sources.scratch import ScratchTable

INDEX_PARTITION_BYTES = 16 * 2**20

_ITEM_OVERHEAD_BYTES = 64
_QUERY_BATCH_SIZE = 4096
# These two settings trade index lookups against verification work and do not affect results.
_NGRAM_WORDS = 3
_RARE_HITS = 7
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "cosine": pa.float64(),
            "lcs_words": pa.int32(),
            "lcs_share": pa.float64(),
            "answer_found": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a candidate (a passage pair with `min_cosine` or enough word overlap) as a leak.

    The longest common subsequence (LCS) of the item and the text window around the candidate must have at least
    `min_words` words, or all words of a shorter item. It must also cover `min_share` of the item, or
    `min_share_with_answer` if the window contains the answer. An excerpt of a long item is a leak if it covers
    `min_share` of one full passage, or quotes `min_quote` consecutive words.
    """

    min_cosine: float = 0.4
    min_words: int = 12
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    min_quote: int = 13


class _Leak(NamedTuple):
    item_id: int
    cosine: float
    lcs_words: int
    lcs_share: float
    answer_found: bool


class _LcsRequirement(NamedTuple):
    """The minimum LCS length (`words`) that a rule requires against an item, or its passage at `item_start`."""

    item: int
    words: int
    item_start: int | None = None


class BenchmarkIndex:
    """A search index over the words, answers and passage embeddings of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules):
        self._space, self._rules = space, rules
        self._ids = items["item_id"].to_pylist()
        self._words, self._answers = (
            split_words(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self._passages = [
            np.concatenate(chunks) for chunks in zip(*space.embed(self._words))
        ]
        self._phrase_words = min(_NGRAM_WORDS, rules.min_quote)
        non_empty_items = np.flatnonzero(np.diff(self._words.bounds)).tolist()
        self._by_word = ProbeIndex(
            [probe for item in non_empty_items for probe in self._word_probes(item)]
        )
        self._by_phrase = ProbeIndex(
            [probe for item in non_empty_items for probe in self._phrase_probes(item)]
        )

    def candidates(self, words: WordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of similar passage pairs as (documents, word offsets, items, item word offsets, cosines)."""
        if not self._passages:
            return
        items, item_starts, item_vectors = self._passages
        thresholds = self._reach(items)
        for docs, starts, vectors in self._space.embed(words):
            for batch_start in range(0, len(items), _QUERY_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
                cosines = vectors @ item_vectors[batch].T
                rows, cols = np.divmod(
                    np.flatnonzero(cosines >= thresholds[batch]), cosines.shape[1]
                )
                yield docs[rows], starts[rows], items[batch][cols], item_starts[batch][
                    cols
                ], cosines[rows, cols]

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the strongest match for every item that it leaks."""
        words = split_words(texts)
        best_leaks = [{} for _ in range(len(texts))]
        for doc, start, item, item_start, cosine in self._worth_checking(words):
            current_best = best_leaks[doc].get(item)
            if (
                current_best
                and current_best.lcs_share == 1
                and current_best.answer_found
            ):
                continue
            leak = self._check(words.of(doc), start, item, item_start, cosine)
            if leak and (not current_best or leak[2:] > current_best[2:]):
                best_leaks[doc][item] = leak
        return pa.array(
            [[by_item[item] for item in sorted(by_item)] for by_item in best_leaks],
            _LEAKS_ARROW_TYPE,
        )

    def _worth_checking(
        self, words: WordBatch
    ) -> Iterator[tuple[int, int, int, int, float | None]]:
        """Yield the `candidates` that pass the lexical prefilter, followed by all lexical candidates."""
        lexical_candidates = list(self._sharing_words(words))
        pair_keys = np.array(
            sorted({doc << 32 | item for doc, _, item, *_ in lexical_candidates}),
            np.int64,
        )
        pair_lookup = KeyTable.of(pair_keys, np.arange(len(pair_keys)))
        has_lexical_match = (
            np.bincount(pair_keys >> 32, minlength=len(words.bounds)) > 0
        )
        for batch in self.candidates(words):
            docs, _, items, *_ = batch
            match_idx = np.flatnonzero(has_lexical_match[docs])
            match_idx = match_idx[
                pair_lookup.get(docs[match_idx] << 32 | items[match_idx]) != NOT_FOUND
            ]
            yield from zip(*(column[match_idx].tolist() for column in batch))
        yield from lexical_candidates

    def _reach(self, items: np.ndarray) -> np.ndarray:
        """Return per-item cosine thresholds, reduced for items under half a passage, which cannot score as high."""
        length_ratio = np.minimum(
            np.diff(self._words.bounds)[items] / HALF_PASSAGE_WORDS, 1
        )
        return (self._rules.min_cosine * np.sqrt(length_ratio)).astype(np.float32)

    def _need(self, item: int, fraction: float) -> _LcsRequirement:
        length = len(self._words.of(item))
        return _LcsRequirement(
            item,
            max(
                min(self._rules.min_words, length),
                _min_words_for_fraction(fraction, length),
            ),
        )

    def _answer(self, item: int) -> np.ndarray:
        answer = self._answers.of(item)
        item_words = self._words.of(item)
        return (
            answer
            if len(answer)
            else item_words[-_get_suffix_length(len(item_words)) :]
        )

    def _word_probes(self, item: int) -> Iterator[Probe]:
        """Yield prefix-filter probes: a text missing at most m of the words must contain k of the m + k rarest."""
        rules = self._rules
        item_words = self._words.of(item)

        def build_probe(
            words: np.ndarray, requirement: _LcsRequirement, width: int
        ) -> Probe:
            min_hits = min(_RARE_HITS, requirement.words)
            rarest = words[np.argsort(-self._space.rarity(words))]
            return Probe(
                rarest[: max(len(words) - requirement.words + min_hits, 0)],
                min_hits,
                width,
                requirement,
            )

        width = sum(_get_window_margins(len(item_words)))
        min_excerpt = _min_words_for_fraction(rules.min_share, 2 * HALF_PASSAGE_WORDS)
        yield build_probe(item_words, self._need(item, rules.min_share), width)
        if len(self._answer(item)) < self._phrase_words:
            yield build_probe(
                item_words, self._need(item, rules.min_share_with_answer), width
            )
        for start in range(
            0, _get_last_passage_start(len(item_words)) + 1, HALF_PASSAGE_WORDS
        ):
            yield build_probe(
                item_words[start : start + 2 * HALF_PASSAGE_WORDS],
                _LcsRequirement(item, min_excerpt, start),
                4 * HALF_PASSAGE_WORDS,
            )

    def _phrase_probes(self, item: int) -> Iterator[Probe]:
        """Yield n-gram probes: a quote needs a consecutive run of item n-grams, and an answer all of its n-grams."""
        rules = self._rules
        ngram_size = self._phrase_words
        min_hits = rules.min_quote - ngram_size + 1
        yield Probe(
            _hash_ngrams(self._words.of(item), ngram_size),
            min_hits,
            min_hits,
            self._need(item, 0),
        )
        if len(ngrams := _hash_ngrams(self._answer(item), ngram_size)):
            yield Probe(
                ngrams,
                len(ngrams),
                len(ngrams),
                self._need(item, rules.min_share_with_answer),
            )

    def _sharing_words(
        self, words: WordBatch
    ) -> Iterator[tuple[int, int, int, int, None]]:
        """Yield lexical candidates (no cosine) for every window and passage with enough overlap to satisfy a rule."""
        ngrams = _hash_ngrams(words.hashes, self._phrase_words)
        pairs = set()
        matches = chain(
            self._by_word.search(words.hashes, words.bounds),
            self._by_phrase.search(ngrams, words.bounds),
        )
        for (item, min_lcs, item_start), doc, first, last in matches:
            doc_words = words.of(doc)
            item_words = self._words.of(item)
            if item_start is None:
                (before, after), min_shift = _get_window_margins(
                    len(item_words)
                ), -_get_last_passage_start(len(item_words))
            else:
                before = HALF_PASSAGE_WORDS
                after = 3 * HALF_PASSAGE_WORDS
                min_shift = 0
                item_words = item_words[
                    item_start : item_start + 2 * HALF_PASSAGE_WORDS
                ]
            min_shift = max(
                min_shift,
                ((first - after) // HALF_PASSAGE_WORDS + 1) * HALF_PASSAGE_WORDS,
            )
            max_shift = min(_get_last_passage_start(len(doc_words)), last + before)
            if (
                lcs_length(
                    item_words,
                    doc_words[max(min_shift - before, 0) : max_shift + after],
                )
                >= min_lcs
            ):
                # The window depends only on the shift between the two passages, so one pair per shift is enough.
                for shift in range(min_shift, max_shift + 1, HALF_PASSAGE_WORDS):
                    pairs.add((doc, max(shift, 0), item, item_start or max(-shift, 0)))
        yield from ((*pair, None) for pair in sorted(pairs))

    def _best_cosine(self, window: np.ndarray, item: int) -> float:
        items, _, all_vectors = self._passages
        item_vectors = all_vectors[slice(*items.searchsorted([item, item + 1]))]
        words = WordBatch(
            window, np.zeros_like(window), lengths_to_offsets([len(window)])
        )
        return max(
            float((vectors @ item_vectors.T).max())
            for _, _, vectors in self._space.embed(words)
        )

    def _check(
        self,
        words: np.ndarray,
        start: int,
        item: int,
        item_start: int,
        cosine: float | None,
    ) -> _Leak | None:
        rules = self._rules
        item_words = self._words.of(item)
        before, after = _get_window_margins(len(item_words))
        window = words[max(start - item_start - before, 0) : start - item_start + after]
        lcs_words = lcs_length(item_words, window)
        if lcs_words < min(rules.min_words, len(item_words)):
            return None
        answer_found = _contains_phrase(window, self._answer(item))
        lcs_share = lcs_words / len(item_words)
        if lcs_share < (
            rules.min_share_with_answer if answer_found else rules.min_share
        ):
            passage = item_words[item_start : item_start + 2 * HALF_PASSAGE_WORDS]
            context = words[
                max(start - HALF_PASSAGE_WORDS, 0) : start + 3 * HALF_PASSAGE_WORDS
            ]
            is_quoted = not _get_ngram_set(item_words, rules.min_quote).isdisjoint(
                _get_ngram_set(window, rules.min_quote)
            )
            if (
                not is_quoted
                and lcs_length(passage, context)
                < rules.min_share * 2 * HALF_PASSAGE_WORDS
            ):
                return None
        cosine = self._best_cosine(window, item) if cosine is None else cosine
        return _Leak(
            self._ids[item], round(cosine, 3), lcs_words, lcs_share, answer_found
        )


def index_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    part_bytes: int = INDEX_PARTITION_BYTES,
) -> Iterator[BenchmarkIndex]:
    """Fit the latent space on the documents and index the benchmark's `item_id`, `text` and optional `answer`.

    An item without an answer is treated as a completion task, with its last words as the answer. Each index holds at
    most `part_bytes` of items, excluding its longest. All share one latent space, so `part_bytes` never affects results.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("bigint"), "text", answer.cast("string").alias("answer")
    )
    space = fit_latent_space(documents, items)
    sort_keys = [(name, "ascending") for name in items.columns]
    for partition in _partition_items(items.distinct(), part_bytes):
        yield BenchmarkIndex(partition.toArrow().sort_by(sort_keys), space, rules)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    part_bytes: int = INDEX_PARTITION_BYTES,
) -> DataFrame:
    """Return one row per document and leaked item, with `doc_id`, `item_id` and the match metrics.

    The metrics are `cosine`, `lcs_words`, `lcs_share` (fraction of the item covered) and `answer_found`. Ties keep
    the first match. Matching ignores case and punctuation. Texts and items that are null or have no words never
    match. Duplicate documents are each reported, while duplicate items are deduplicated. Other columns are ignored.
    A lexical candidate reports the highest cosine in its window, which may be below `min_cosine`.
    """
    leak_cols = (
        _build_leaks_column(documents, index)
        for index in index_benchmark(documents, benchmark, rules, part_bytes)
    )
    leaks_df = union_all(
        *(documents.select("doc_id", leak_col.alias("leaks")) for leak_col in leak_cols)
    )
    return leaks_df.select("doc_id", F.inline("leaks"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    part_bytes: int = INDEX_PARTITION_BYTES,
) -> DataFrame:
    """Drop the documents that `find_leaks` would flag and return the remaining rows unchanged."""
    indexes = index_benchmark(documents, benchmark, rules, part_bytes)
    clean_df = documents.filter(
        F.size(_build_leaks_column(documents, next(indexes))) == 0
    )
    scratch_table = None
    for index in indexes:
        # Materialize between passes; otherwise every task would hold all benchmark partitions in memory at once.
        scratch_table = (
            scratch_table.replace(clean_df) if scratch_table else ScratchTable(clean_df)
        )
        clean_df = scratch_table.rows.filter(
            F.size(_build_leaks_column(documents, index)) == 0
        )
    return clean_df


def lcs_length(first: np.ndarray, second: np.ndarray) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first.tolist()):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(first)) - 1
    for word in filter(position_masks.__contains__, second.tolist()):
        matches = unmatched & position_masks[word]
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(first) - unmatched.bit_count()


def _partition_items(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items, increasing the partition count from one until each fits the size limit."""
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive.")
    item_bytes, num_partitions = (
        F.octet_length(F.concat_ws(" ", "text", "answer")) + _ITEM_OVERHEAD_BYTES,
        1,
    )
    while True:
        partition_id = F.pmod(F.xxhash64(*items.columns), F.lit(num_partitions))
        partition_sizes = items.groupBy(partition_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_bytes = partition_sizes.select(zero_if_null(F.max("bytes"))).first()[0]
        if largest_bytes <= part_bytes:
            return [items.filter(partition_id == i) for i in range(num_partitions)]
        num_partitions = math.ceil(num_partitions * largest_bytes / part_bytes)


def _build_leaks_column(documents: DataFrame, index: BenchmarkIndex) -> Column:
    spark = documents.sparkSession
    broadcast_index = spark.sparkContext.broadcast(index)
    return make_text_udf(
        spark,
        lambda texts: broadcast_index.value.leaks(texts),
        from_arrow_type(_LEAKS_ARROW_TYPE),
    )(F.col("text"))


def _get_window_margins(item_length: int) -> tuple[int, int]:
    """Return how many words the window extends before and after the item's expected start position."""
    margin = HALF_PASSAGE_WORDS + HALF_PASSAGE_WORDS // 2 + item_length // 4
    return margin, max(item_length, HALF_PASSAGE_WORDS) + margin


def _get_last_passage_start(num_words: int) -> int:
    """Return the word offset of a text's last passage."""
    return max(math.ceil(num_words / HALF_PASSAGE_WORDS) - 2, 0) * HALF_PASSAGE_WORDS


def _min_words_for_fraction(fraction: float, num_words: int) -> int:
    """Return the minimum word count (at least 1) that covers `fraction`, without rounding up on float error."""
    return max(math.ceil(fraction * num_words - 1e-6), 1)


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    starts = np.arange(len(words) - ngram_size + 1)
    return hash_spans(words.view(np.uint64), starts, starts + ngram_size)


def _get_suffix_length(item_length: int) -> int:
    return min(max(item_length // 8, 3), 5)


def _get_ngram_set(words: np.ndarray, ngram_size: int) -> set[bytes]:
    return {
        words[start : start + ngram_size].tobytes()
        for start in range(len(words) - ngram_size + 1)
    }


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    starts = np.flatnonzero(words == phrase[0])
    return any(
        np.array_equal(words[start : start + len(phrase)], phrase) for start in starts
    )
