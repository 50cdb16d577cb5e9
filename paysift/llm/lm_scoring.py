"""Cross-entropy difference (Moore and Lewis, 2010) under a target and a background bigram model.

Both models use the same vocabulary and smoothing, and the background counts, which cover the whole corpus, are
scaled to the size of the target. With the counts of the document being scored left out,

    P(w | v) = (count(v, w) + prior_weight * P(w)) / (count(v) + prior_weight),  P(w) by add-one smoothing.

Only the head of the vocabulary (its most frequent words) is broadcast; tail words get their token IDs from a join.
Bigram counts are exact and unpruned. They stay distributed, range-partitioned on a key that is two tokens wide, and
each document's bigrams are shuffled to the matching partitions in compressed blocks.

A large corpus is processed in multiple passes, split by document for encoding and by key for counting and scoring.
Throughout this module, `wave` is the pass index and `waves` is the number of passes. Each pass frees its shuffle
files and scratch tables before the next begins, so disk usage stays close to one copy of the tokens.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.rows import union_all
from paysift.llm.arrays import (
    KeyTable,
    lengths_to_offsets,
    offsets_to_segment_ids,
    compress_matrix,
    find_run_offsets,
    decompress_matrix,
)
from paysift.llm.tasks import (
    hash_document_to_uniform,
    map_batches,
    shuffle_cleanup_scope,
    split_batches,
    make_text_udf,
)
from paysift.llm.words import split_words
from paysift.sources.scratch import ScratchTable, materialize, read_scratch_tables

UNKNOWN, BOUNDARY = 0, 1

# Head token IDs fit in 16 bits. The head size does not affect scores.
_HEAD_WORDS = 2**16 - 2
# Two token IDs and a flag are packed into one signed 64-bit integer.
_MAX_TOKEN_BITS = 31
_RANGE_BITS = 10
# An odd multiplier permutes the bigram keys, which reduces skew across key ranges.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 2**21
_WORD_COUNT_BATCH_SIZE = 2**22
_MIN_SHARD_BITS = 4
_BIGRAMS_PER_SHARD = 2**21
_TOKENS_PER_TASK = 2**24
# Each pass rereads the texts and tokens, but keeps only its own shuffle files and counts on disk.
_MAX_PASSES = 4
_PASS_SEED = 23
# `payload` is a compressed matrix whose first row holds `size` keys with the same bit prefix.
# `origin` is the first row ID of the source block.
_PACKED_SCHEMA = "prefix int, origin bigint, size bigint, payload binary"


class _UnigramStats(NamedTuple):
    """Unigram statistics for both models. Count arrays have one row for the target and one for the background.

    Column i applies to every token in [bounds[i], bounds[i + 1]): either a single head token or all tail tokens with
    identical counts. This keeps the arrays small regardless of vocabulary size.
    """

    counts: np.ndarray
    bounds: np.ndarray
    head_size: int
    prior_weight: float

    def columns(self, tokens: np.ndarray) -> np.ndarray:
        columns = tokens.copy()
        tail_indices = np.flatnonzero(tokens >= self.head_size)
        columns[tail_indices] = (
            self.bounds.searchsorted(tokens[tail_indices], "right") - 1
        )
        return columns

    def key_bits(self) -> int:
        """Return the key width in bits needed to uniquely identify a bigram."""
        token_bits = max(int(self.bounds[-1] - 1).bit_length(), 16)
        if token_bits > _MAX_TOKEN_BITS:
            raise OverflowError(
                f"{self.bounds[-1]} different tokens do not fit {_MAX_TOKEN_BITS} bits."
            )
        return 2 * token_bits

    def scaled_without(
        self, counts: np.ndarray, doc_counts: np.ndarray, in_target: np.ndarray
    ) -> np.ndarray:
        """Return leave-one-document-out counts for both models, scaled to the size of the target."""
        return self._scale() * (counts - [doc_counts * in_target, doc_counts])

    def priors(self) -> np.ndarray:
        smoothed = self._scale() * self.counts + 1
        return (
            self.prior_weight
            * smoothed
            / (smoothed * np.diff(self.bounds)).sum(axis=1, keepdims=True)
        )

    def totals(self) -> np.ndarray:
        return (self.counts * np.diff(self.bounds)).sum(axis=1)

    def _scale(self) -> np.ndarray:
        target, background = self.totals()
        return np.array([[1], [target / max(background, 1)]])


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    vocabulary_size: int | None = None,
    prior_weight: float = 500.0,
) -> DataFrame:
    """Score each document by its target cross-entropy minus its background cross-entropy.

    Returns `doc_id`, `n_words`, `target_entropy`, `background_entropy` and `score` for each input row. Entropies are
    in bits per token, including the end-of-text token. A lower score means more similar to the target, which is the
    set of documents whose `doc_id` is in `target_ids`. The vocabulary is every word that occurs at least twice in the
    corpus, limited to the `vocabulary_size` most frequent if given. All other words map to the unknown token.

    Null texts and texts without words get null entropies and do not contribute to the models. Duplicate rows are
    counted and scored individually. If there are no target documents, all scores are 0. Columns other than `doc_id`
    and `text` are ignored. Both inputs are read several times, so they should be materialized.
    """
    if (vocabulary_size is not None and vocabulary_size < 0) or prior_weight <= 0:
        raise ValueError(
            "vocabulary_size may not be negative, and prior_weight must be positive."
        )
    spark = documents.sparkSession
    with shuffle_cleanup_scope(spark):
        encoded, unigrams = _encode(
            documents, target_ids, vocabulary_size, prior_weight
        )
        token_count = int(unigrams.totals()[1])
        bigram_losses = []
        unigrams_bc = spark.sparkContext.broadcast(unigrams)
        waves = _get_num_passes(token_count)
        for wave in range(waves):
            counts = _count_bigrams(
                encoded, token_count, unigrams.key_bits(), wave, waves
            )
            bigrams = ScratchTable(counts, distinct=F.sum("size"))
            bigram_losses.append(
                materialize(
                    _bigram_bits(
                        encoded, bigrams, unigrams_bc, token_count, wave, waves
                    )
                )
            )
            bigrams.discard()

    losses = union_all(_compute_context_loss(encoded, unigrams_bc), *bigram_losses)
    target, background = (
        F.try_divide(F.sum(name), F.sum("n_tokens"))
        for name in ("target_bits", "background_bits")
    )
    return (
        losses.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.greatest(F.sum("n_tokens") - 1, F.lit(0)).alias("n_words"),
            F.round(target, 6).alias("target_entropy"),
            F.round(background, 6).alias("background_entropy"),
            F.round(target - background, 6).alias("score"),
        )
        .drop("row")
    )


def _encode(
    documents: DataFrame,
    target_ids: DataFrame,
    vocabulary_size: int | None,
    prior_weight: float,
) -> tuple[DataFrame, _UnigramStats]:
    """Encode documents as token IDs and return the materialized result with its unigram statistics."""
    head, token_count = _build_head_vocabulary(
        documents,
        _HEAD_WORDS if vocabulary_size is None else min(vocabulary_size, _HEAD_WORDS),
    )
    waves = _get_num_passes(token_count)
    staging_tables = [
        ScratchTable(_encode_head(documents, head, target_ids, wave, waves))
        for wave in range(waves)
    ]
    head_encoded = read_scratch_tables(staging_tables)
    ranked = _rank_tail(head_encoded)
    tail = _assign_tail_tokens(ranked.rows, first_token=BOUNDARY + 1 + head.size)
    if vocabulary_size is not None:
        tail = tail.filter(F.col("token") <= BOUNDARY + vocabulary_size)
    unigrams = _build_unigram_stats(
        _count_head_tokens(head_encoded), tail, prior_weight
    )
    encoded_tables = []
    for table in staging_tables:
        tail_encoded = _encode_tail(table.rows, tail)
        encoded_tables.append(
            table.replace(table.rows.drop("others").join(tail_encoded, "row", "left"))
        )
    ranked.discard()
    return read_scratch_tables(encoded_tables), unigrams


def _build_head_vocabulary(documents: DataFrame, size: int) -> tuple[KeyTable, int]:
    """Return a token lookup for the most frequent words, and the total occurrences of all words seen at least twice."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in _concat_in_batches(
            (
                split_words(batch["text"]).hashes
                for batch in split_batches(batches, "text")
            )
        ):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "uses"]
            )

    counts = map_batches(
        documents.select("text"), count_words, "word bigint, uses bigint"
    )
    recurring = ScratchTable(
        counts.groupBy("word").agg(F.sum("uses").alias("uses")).filter("uses >= 2")
    )
    # n tokens yield at most sqrt(2n) distinct frequencies, so the histogram is safe to collect.
    # It gives the frequency cutoff, which avoids transferring rarer words.
    histogram = sorted(recurring.rows.groupBy("uses").count().collect(), reverse=True)
    cumulative_words = accumulate(num_words for _, num_words in histogram)
    min_freq = next(
        (
            freq
            for (freq, _), total in zip(histogram, cumulative_words)
            if total >= size
        ),
        0,
    )
    frequent = recurring.rows.filter(F.col("uses") >= min_freq).orderBy(
        F.desc("uses"), "word"
    )
    words = np.array([row.word for row in frequent.take(size)], np.int64)
    recurring.discard()
    return KeyTable.of(words, BOUNDARY + 1 + np.arange(len(words))), sum(
        freq * count for freq, count in histogram
    )


def _concat_in_batches(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= _WORD_COUNT_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _encode_head(
    documents: DataFrame, head: KeyTable, target_ids: DataFrame, wave: int, waves: int
) -> DataFrame:
    """Encode the texts of one pass as 16-bit `tokens`, storing the hashes of words outside the head in `others`.

    The trailing BOUNDARY of one text is also the context of the next text's first word.
    """
    head_bc = documents.sparkSession.sparkContext.broadcast(head)

    def encode(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        tokens = np.maximum(head_bc.value.get(words.hashes), UNKNOWN).astype("<u2")
        suffix = BOUNDARY.to_bytes(2, "little")
        spans = pairwise(words.bounds.tolist())
        packed = pa.array(
            [
                tokens[start:end].tobytes() + suffix * (end > start)
                for start, end in spans
            ],
            pa.binary(),
        )
        unknown = np.flatnonzero(tokens == UNKNOWN)
        unknown_hashes = pa.ListArray.from_arrays(
            unknown.searchsorted(words.bounds).astype(np.int32), words.hashes[unknown]
        )
        return pa.StructArray.from_arrays(
            [packed, unknown_hashes], ["tokens", "others"]
        )

    encoded = make_text_udf(
        documents.sparkSession, encode, "tokens binary, others array<bigint>"
    )(F.col("text"))
    targets = target_ids.select("doc_id").distinct().withColumn("in_target", F.lit(1))
    row_id = F.monotonically_increasing_id() * waves + wave
    return (
        documents.filter(
            F.floor(hash_document_to_uniform(F.col("text"), _PASS_SEED) * waves) == wave
        )
        .select("doc_id", encoded.alias("encoded"))
        .select("doc_id", "encoded.*")
        .join(targets, "doc_id", "left")
        .withColumns({"in_target": F.coalesce("in_target", F.lit(0)), "row": row_id})
    )


def _rank_tail(head_encoded: DataFrame) -> ScratchTable:
    """Count the words outside the head that occur at least twice and rank them by descending frequency."""
    words = head_encoded.select("in_target", F.explode("others").alias("word"))
    counts = words.groupBy("word").agg(
        F.sum("in_target").alias("target"), F.count("*").alias("background")
    )
    ordered = counts.filter("background >= 2").orderBy(
        F.desc("background"), F.desc("target"), "word"
    )
    return ScratchTable(
        ordered.withColumns(
            {"part": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )


def _assign_tail_tokens(ranked: DataFrame, first_token: int) -> DataFrame:
    """Return each ranked `word` with its counts and a consecutive `token` ID, assigned in rank order."""
    # Ranks are only consecutive within a partition, so offset each partition to follow the previous one.
    offsets = {}
    for partition, first_rank, num_words in sorted(
        ranked.groupBy("part").agg(F.min("rank"), F.count("*")).collect()
    ):
        offsets[partition] = first_token - first_rank
        first_token += num_words
    offset = F.lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )[F.col("part")]
    return ranked.select(
        "word", "target", "background", (F.col("rank") + offset).alias("token")
    )


def _encode_tail(head_encoded: DataFrame, tail: DataFrame) -> DataFrame:
    """Return a `tail` array per `row`, packing each matched word as (position in `others` << 32) | token."""
    matched = head_encoded.select(
        "row", F.posexplode("others").alias("place", "word")
    ).join(tail, "word")
    return matched.groupBy("row").agg(
        F.expr("collect_list(shiftleft(bigint(place), 32) | token) AS tail")
    )


def _unpack_head_tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's tokens, with UNKNOWN for tail words, and the row index of each token."""
    packed_texts = block["tokens"].to_pylist()
    tokens = np.frombuffer(b"".join(packed_texts), "<u2").astype(np.int64)
    return tokens, offsets_to_segment_ids(
        lengths_to_offsets([len(packed) // 2 for packed in packed_texts])
    )


def _unpack_tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's head and tail tokens and the row index of each token."""
    tokens, rows = _unpack_head_tokens(block)
    unknown = np.flatnonzero(tokens == UNKNOWN)
    tail = block["tail"].flatten().to_numpy()
    row_offsets = rows[unknown].searchsorted(np.arange(len(block)))
    positions = np.repeat(
        row_offsets, block["tail"].value_lengths().fill_null(0).to_numpy()
    ) + (tail >> 32)
    tokens[unknown[positions]] = tail & (2**32 - 1)
    return tokens, rows


def _get_hash_multiplier(key_bits: int) -> int:
    return _HASH_MULTIPLIER >> (64 - key_bits) | 1


def _encode_bigram_keys(tokens: np.ndarray, key_bits: int) -> np.ndarray:
    return (np.roll(tokens, 1) << key_bits // 2 | tokens) * _get_hash_multiplier(
        key_bits
    ) & (2**key_bits - 1)


def _get_pass_indices(
    keys: np.ndarray, key_bits: int, wave: int, waves: int
) -> np.ndarray:
    """Return the indices of the keys in one pass. A pass covers whole, contiguous shards for any shard count."""
    return np.flatnonzero(
        (keys >> (key_bits - _MIN_SHARD_BITS)) * waves >> _MIN_SHARD_BITS == wave
    )


def _decode_predicted_tokens(keys: np.ndarray, key_bits: int) -> np.ndarray:
    modulus = 2 ** (key_bits // 2)
    return keys * pow(_get_hash_multiplier(key_bits), -1, modulus) & (modulus - 1)


def _build_unigram_stats(
    head_counts: np.ndarray, tail: DataFrame, prior_weight: float
) -> _UnigramStats:
    runs = (
        tail.groupBy("target", "background")
        .agg((F.max("token") + 1).alias("end"))
        .toArrow()
        .sort_by("end")
    )
    *tail_counts, ends = (column.to_numpy() for column in runs)
    head_size = head_counts.shape[1]
    counts = np.hstack([head_counts, tail_counts])
    bounds = np.concatenate([np.arange(head_size + 1), ends])
    # The head counts include tail words as UNKNOWN, so subtract them to avoid double counting.
    counts[:, UNKNOWN] -= (counts * np.diff(bounds))[:, head_size:].sum(axis=1)
    return _UnigramStats(counts, bounds, head_size, prior_weight)


def _count_head_tokens(head_encoded: DataFrame) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**16))
        for block in split_batches(batches, "tokens", _BLOCK_BYTES):
            tokens, rows = _unpack_head_tokens(block)
            counts += [
                np.bincount(tokens, weights, 2**16)
                for weights in (block["in_target"].to_numpy()[rows], None)
            ]
        seen = np.flatnonzero(counts[1])
        yield pa.record_batch(
            [seen, *counts[:, seen]], ["token", "target", "background"]
        )

    schema = "token bigint, target double, background double"
    partials = map_batches(
        head_encoded.select("tokens", "in_target"), count_tokens, schema
    )
    tokens, *sums = (
        column.to_numpy()
        for column in partials.groupBy("token").sum("target", "background").toArrow()
    )
    counts = np.zeros((2, tokens.max(initial=BOUNDARY) + 1))
    counts[:, tokens] = sums
    return counts


def _count_bigrams(
    encoded: DataFrame, token_count: int, key_bits: int, wave: int, waves: int
) -> DataFrame:
    """Return one row per `key_range` in a pass, with its keys and their target and background counts in `payload`."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "tokens", _BLOCK_BYTES):
            tokens, rows = _unpack_tokens(block)
            keys = _encode_bigram_keys(tokens, key_bits)
            pass_indices = _get_pass_indices(keys, key_bits, wave, waves)
            flagged_keys = np.sort(
                keys[pass_indices] << 1
                | block["in_target"].to_numpy()[rows[pass_indices]]
            )
            counts = _sum_by_key(
                np.array(
                    [flagged_keys >> 1, flagged_keys & 1, np.ones_like(flagged_keys)]
                )
            )
            yield from _pack_by_prefix(
                counts, key_bits - _RANGE_BITS, block["row"][0].as_py()
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_rows(batches), itemgetter(0)):
            buffer = []
            remaining_capacity = _BIGRAMS_PER_SHARD // 4
            for _, payload in group:
                buffer.append(decompress_matrix(payload))
                if (remaining_capacity := remaining_capacity - buffer[-1].shape[1]) < 0:
                    buffer = [_merge_counts(buffer)]
                    remaining_capacity = max(
                        buffer[0].shape[1], _BIGRAMS_PER_SHARD // 4
                    )
            yield from _pack_by_prefix(
                _merge_counts(buffer), key_bits - _RANGE_BITS, origin=0
            )

    counts = map_batches(encoded.drop("doc_id"), count_per_block, _PACKED_SCHEMA)
    # If a key range has too many blocks for one task, salt and pre-aggregate them before the final merge.
    for num_salts in sorted({_lanes(token_count, _RANGE_BITS), 1}, reverse=True):
        salted = counts.repartition(
            "prefix", F.pmod(F.xxhash64("origin"), F.lit(num_salts))
        )
        counts = map_batches(
            salted.sortWithinPartitions("prefix").select("prefix", "payload"),
            merge,
            _PACKED_SCHEMA,
        )
    return counts.selectExpr("prefix AS key_range", "size", "payload")


def _sum_by_key(counts: np.ndarray) -> np.ndarray:
    """Sum the columns that share a key. Keys are in the first row and must be sorted."""
    offsets = find_run_offsets(counts[0])
    return np.array(
        [
            counts[0, offsets[:-1]],
            *(np.diff(lengths_to_offsets(row)[offsets]) for row in counts[1:]),
        ]
    )


def _merge_counts(partials: list[np.ndarray]) -> np.ndarray:
    counts = np.hstack(partials)
    return _sum_by_key(counts.take(counts[0].argsort(), axis=1))


def _pack_by_prefix(
    matrix: np.ndarray, suffix_bits: int, origin: int
) -> Iterator[pa.RecordBatch]:
    """Pack each run of keys that differ only in their lowest `suffix_bits` bits into one compressed row."""
    prefixes = matrix[0] >> suffix_bits
    offsets = find_run_offsets(prefixes)
    if payloads := [
        compress_matrix(matrix[:, start:end]) for start, end in pairwise(offsets)
    ]:
        values = [
            prefixes[offsets[:-1]].astype(np.int32),
            np.full(len(payloads), origin),
            np.diff(offsets),
            payloads,
        ]
        yield pa.record_batch(values, ["prefix", "origin", "size", "payload"])


def _lanes(token_count: int, prefix_bits: int) -> int:
    return max(1, math.ceil(token_count / 2**prefix_bits / _TOKENS_PER_TASK))


def _get_num_passes(token_count: int) -> int:
    return min(_lanes(token_count, 0), _MAX_PASSES)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in split_batches(batches, "payload"):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _compute_context_loss(encoded: DataFrame, unigrams: Broadcast) -> DataFrame:
    """Compute the denominator term of each row's loss. It does not use bigram counts, so no shuffle is needed."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = unigrams.value
        for block in split_batches(batches, "tokens"):
            tokens, rows = _unpack_tokens(block)
            pairs, doc_counts = np.unique(rows << 32 | tokens, return_counts=True)
            in_target = block["in_target"].to_numpy()[pairs >> 32]
            counts = model.counts.take(model.columns(pairs & (2**32 - 1)), axis=1)
            leave_one_out = model.scaled_without(counts, doc_counts, in_target)
            losses = doc_counts * np.log2(leave_one_out + model.prior_weight)
            bits = [
                np.bincount(pairs >> 32, loss, len(block)).astype(float)
                for loss in losses
            ]
            columns = [
                block["row"],
                block["doc_id"],
                np.bincount(rows, minlength=len(block)),
                *bits,
            ]
            yield pa.record_batch(
                columns, ["row", "doc_id", "n_tokens", "target_bits", "background_bits"]
            )

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    schema = f"row bigint, doc_id {id_type}, n_tokens bigint, target_bits double, background_bits double"
    return map_batches(encoded, score, schema)


def _bigram_bits(
    encoded: DataFrame,
    bigrams: ScratchTable,
    unigrams: Broadcast,
    token_count: int,
    wave: int,
    waves: int,
) -> DataFrame:
    """Compute the numerator term of each row's loss for the count shards in one pass.

    Each task loads one shard and streams the documents' lookup queries for one salt value. Salting spreads a
    frequent bigram across tasks, and memory usage depends only on the shard size.
    """
    shards_needed = (bigrams.measures["distinct"] or 0) * waves // _BIGRAMS_PER_SHARD
    shard_bits = min(max(shards_needed.bit_length(), _MIN_SHARD_BITS), _RANGE_BITS)
    num_salts = _lanes(token_count, shard_bits)
    key_bits = unigrams.value.key_bits()

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "tokens"):
            tokens, rows = _unpack_tokens(block)
            keys = _encode_bigram_keys(tokens, key_bits)
            pass_indices = _get_pass_indices(keys, key_bits, wave, waves)
            rows, (keys, ranks) = rows[pass_indices], np.unique(
                keys[pass_indices], return_inverse=True
            )
            shards = (keys >> (key_bits - shard_bits))[ranks]
            # Bit-pack the fields so that a single sort orders the bigrams by shard, row and key.
            sort_keys, doc_counts = np.unique(
                shards << 53 | rows << 32 | ranks, return_counts=True
            )
            rows = sort_keys >> 32 & (2**21 - 1)
            flagged_counts = doc_counts << 1 | block["in_target"].to_numpy()[rows]
            columns = [
                keys[sort_keys & (2**32 - 1)],
                flagged_counts,
                block["row"].to_numpy()[rows],
            ]
            yield from _pack_by_prefix(
                np.array(columns), key_bits - shard_bits, block["row"][0].as_py()
            )

    def score_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = unigrams.value
        priors = unigrams.value.priors()
        for is_query, group in groupby(_rows(batches), itemgetter(0)):
            if not is_query:
                shard = np.hstack([decompress_matrix(payload) for _, payload in group])
                index = KeyTable.of(shard[0], np.arange(shard.shape[1], dtype=np.int32))
                continue
            for _, payload in group:
                keys, flagged_counts, rows = decompress_matrix(payload)
                doc_counts = flagged_counts >> 1
                starts = find_run_offsets(rows)[:-1]
                leave_one_out = model.scaled_without(
                    shard[1:].take(index.get(keys), axis=1),
                    doc_counts,
                    flagged_counts & 1,
                )
                predicted = model.columns(_decode_predicted_tokens(keys, key_bits))
                losses = -doc_counts * np.log2(
                    leave_one_out + priors.take(predicted, axis=1)
                )
                sums = np.add.reduceat(losses, starts, axis=1)
                yield pa.record_batch(
                    [rows[starts], *sums], ["row", "target_bits", "background_bits"]
                )

    queries = map_batches(
        encoded.drop("doc_id"), build_queries, _PACKED_SCHEMA
    ).selectExpr(
        "prefix",
        f"pmod(xxhash64(origin), {num_salts}) AS lane",
        "true AS is_question",
        "payload",
    )
    counts = bigrams.rows.selectExpr(
        f"shiftright(key_range, {_RANGE_BITS - shard_bits}) AS prefix",
        f"explode(sequence(0L, {num_salts - 1})) AS lane",
        "false AS is_question",
        "payload",
    )
    shard_count = math.ceil(2**_MIN_SHARD_BITS / waves) * 2 ** (
        shard_bits - _MIN_SHARD_BITS
    )
    num_partitions = shard_count * num_salts
    partition_id = F.expr(f"int(prefix % {shard_count} * {num_salts} + lane)")
    salted = (
        union_all(counts, queries)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("is_question")
    )
    schema = "row bigint, target_bits double, background_bits double"
    sums = [F.sum(name).alias(name) for name in ("target_bits", "background_bits")]
    return (
        map_batches(salted.select("is_question", "payload"), score_queries, schema)
        .groupBy("row")
        .agg(*sums)
    )
