"""Latent semantic passage embeddings: TF-IDF over hashed words, reduced by a distributed randomised SVD.

Each text is split into half-passages of HALF_PASSAGE_WORDS words, and each pair of consecutive halves is a passage.
The SVD uses the subspace iteration of Halko, Martinsson and Tropp (2011), with each multiplication by the passage
matrix running as a Spark job.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrays import (
    allocate_aligned_matrix,
    lengths_to_offsets,
    hash_to_bucket,
    offsets_to_segment_ids,
    to_padded_rows,
    find_run_offsets,
)
from paysift.llm.tasks import map_batches, shuffle_cleanup_scope, split_batches
from paysift.llm.words import WordBatch, split_words
from paysift.sources.scratch import ScratchTable

HALF_PASSAGE_WORDS = 16

_OVERSAMPLING = 8
_MIN_WORDS_PER_TASK = 2**19
_MAX_WORDS_PER_TASK = 2**23
_OCCURRENCE_BATCH_SIZE = 32
_CACHE_BLOCK_ROWS = 2048
_VECTOR_BATCH_SIZE = 256
_PASSAGE_BATCH_SIZE = 512
_FEATURE_BLOCKS = 64
_BLOCKS_PER_FETCH = 16


class Passages(NamedTuple):
    """Hashed words of each half-passage, plus each passage's two half indices, text index and starting word offset.

    The last row of `halves` is all padding. It serves as the second half for texts that have only one.
    """

    halves: np.ndarray
    first: np.ndarray
    second: np.ndarray
    text: np.ndarray
    start_word: np.ndarray

    @classmethod
    def of(cls, words: WordBatch, feature_bits: int) -> "Passages":
        return cls.of_hashed(
            hash_to_bucket(words.hashes, feature_bits), words.bounds, 2**feature_bits
        )

    @classmethod
    def of_hashed(
        cls, features: np.ndarray, text_offsets: np.ndarray, padding_id: int
    ) -> "Passages":
        halves, offsets = to_padded_rows(
            features, text_offsets, HALF_PASSAGE_WORDS, padding_id
        )
        text_ids = offsets_to_segment_ids(offsets)
        half_ids = np.arange(len(halves))
        is_last = half_ids == offsets[text_ids + 1] - 1
        first = np.flatnonzero(~is_last | (half_ids == offsets[text_ids]))
        second = np.where(is_last[first], len(halves), first + 1)
        halves = np.vstack(
            [halves, np.full(HALF_PASSAGE_WORDS, padding_id, halves.dtype)]
        )
        return cls(
            halves,
            first,
            second,
            text_ids[first],
            (first - offsets[text_ids[first]]) * HALF_PASSAGE_WORDS,
        )

    def features(self) -> np.ndarray:
        """Return the hashed words of each passage."""
        return np.hstack([self.halves[self.first], self.halves[self.second]])


class LatentSpace(NamedTuple):
    """One embedding per hashed word, with L2 norm equal to the word's IDF. The last row is a zero vector for padding."""

    word_vectors: np.ndarray

    def embed(
        self, words: WordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, starting word offset and unit-norm embedding of each passage, in batches."""
        passages = Passages.of(words, self._feature_bits())
        for start in range(0, len(passages.first), _PASSAGE_BATCH_SIZE):
            batch_slice = slice(start, start + _PASSAGE_BATCH_SIZE)
            half_ids, inverse = np.unique(
                [passages.first[batch_slice], passages.second[batch_slice]],
                return_inverse=True,
            )
            half_vectors = _sum_feature_vectors(
                self.word_vectors, passages.halves[half_ids]
            )
            yield passages.text[batch_slice], passages.start_word[
                batch_slice
            ], _normalize_rows(half_vectors[inverse[0]] + half_vectors[inverse[1]])

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each word's vector. A larger norm means a lower document frequency."""
        return np.linalg.norm(
            self.word_vectors[hash_to_bucket(hashes, self._feature_bits())], axis=1
        )

    def _feature_bits(self) -> int:
        return (len(self.word_vectors) - 1).bit_length() - 1


def fit_latent_space(
    documents_df: DataFrame,
    queries_df: DataFrame,
    rank: int = 128,
    feature_bits: int = 15,
    skipped_axes: int = 8,
    power_iterations: int = 2,
    seed: int = 42,
) -> LatentSpace:
    """Fit `rank` SVD components over 2 ** feature_bits hashed word features.

    Document frequencies are counted over all documents. The components are fitted on every passage of both the
    documents and the queries, so that query words are represented. For this fit, texts are deduplicated by word
    sequence. The first `skipped_axes` components are dropped because they capture only language and function words.
    Each word vector is scaled to its IDF to preserve the rare words that identify a passage.
    The driver holds a single matrix, which is reused for each product, each basis and the final components.
    """
    spark = documents_df.sparkSession
    width = skipped_axes + rank + _OVERSAMPLING
    hashed = _hash_texts(documents_df, queries_df, feature_bits)
    with shuffle_cleanup_scope(spark), _repartition_texts(hashed, feature_bits) as (
        texts_df,
        num_partitions,
    ):
        idf = _compute_idf(texts_df, feature_bits)

        def generate_random_matrix() -> np.ndarray:
            return np.random.default_rng(seed).standard_normal(
                (len(idf), width), np.float32
            )

        matrix = np.zeros((len(idf), width), np.float32)
        _collect_product_into(
            matrix,
            _compute_gram_product(
                texts_df, idf, generate_random_matrix, width, num_partitions
            ),
        )
        for _ in range(max(power_iterations, 1)):
            broadcast_basis = spark.sparkContext.broadcast(_orthonormalize(matrix))
            numerical_rank = np.count_nonzero(matrix.any(axis=0))
            product_df = _compute_gram_product(
                texts_df,
                idf,
                lambda broadcast_basis=broadcast_basis: broadcast_basis.value,
                width,
                num_partitions,
            )
            projection = _collect_product_into(matrix, product_df)
            broadcast_basis.destroy()

    eigenvalues, eigenvectors = np.linalg.eigh(projection)
    # Skip fewer components when the corpus is too small to leave `rank` of them.
    num_skipped = min(skipped_axes, max(numerical_rank - rank, 0))
    # Derive the components from the product, which is one iteration ahead of the basis.
    components = _project_in_place(
        matrix,
        eigenvectors[
            :,
            np.argsort(-eigenvalues)[
                num_skipped : min(num_skipped + rank, numerical_rank)
            ],
        ],
    )
    word_vectors = _normalize_rows(_normalize_rows(components.T).T)
    word_vectors *= idf[:, None]
    return LatentSpace(word_vectors)


def _get_feature_dtype(padding_id: int) -> np.dtype:
    return np.min_scalar_type(padding_id).newbyteorder("<")


def _hash_texts(
    documents_df: DataFrame, queries_df: DataFrame, feature_bits: int
) -> DataFrame:
    """Return each distinct sequence of hashed words as `features`, with its document count as `copies`."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = split_words(batch["text"])
            features = hash_to_bucket(words.hashes, feature_bits).astype(
                _get_feature_dtype(2**feature_bits)
            )
            packed = [
                features[start:end].tobytes()
                for start, end in pairwise(words.bounds.tolist())
            ]
            yield pa.record_batch(
                {"features": pa.array(packed, pa.binary()), "copies": batch["copies"]}
            )

    texts_df = documents_df.selectExpr("text", "1 AS copies").union(
        queries_df.selectExpr("text", "0 AS copies")
    )
    hashed = map_batches(texts_df, hash_words, "features binary, copies int")
    return hashed.groupBy("features").agg(F.sum("copies").alias("copies"))


@contextmanager
def _repartition_texts(
    hashed: DataFrame, feature_bits: int
) -> Iterator[tuple[DataFrame, int]]:
    """Repartition and persist the `_hash_texts` output once for all passes. Yield it with its partition count."""
    scratch_table = ScratchTable(hashed, bytes=F.sum(F.length("features")))
    # Each task emits a full-size partial product, so scale the partition count and partition size together.
    num_words = (scratch_table.measures["bytes"] or 0) / _get_feature_dtype(
        2**feature_bits
    ).itemsize
    num_partitions = math.ceil(
        max(
            math.sqrt(num_words / _MIN_WORDS_PER_TASK),
            num_words / _MAX_WORDS_PER_TASK,
            1,
        )
    )
    # Partition and sort deterministically so that floating-point rounding is the same on any cluster.
    partition_id = F.pmod(F.xxhash64("features"), F.lit(num_partitions)).cast("int")
    partitioned_df = (
        scratch_table.rows.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("features")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        yield partitioned_df, num_partitions
    finally:
        partitioned_df.unpersist()
        scratch_table.discard()


def _unpack_features(
    batch: pa.RecordBatch, padding_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch of `_hash_texts` output into a flat feature array and per-text offsets."""
    texts = batch["features"].to_pylist()
    dtype = _get_feature_dtype(padding_id)
    return np.frombuffer(b"".join(texts), dtype), lengths_to_offsets(
        [len(text) // dtype.itemsize for text in texts]
    )


def _compute_idf(texts_df: DataFrame, feature_bits: int) -> np.ndarray:
    num_features = 2**feature_bits

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features + 1, np.int64)
        for batch in split_batches(batches, "features"):
            (features, offsets), copies = (
                _unpack_features(batch, num_features),
                batch["copies"].to_numpy(),
            )
            text_feature_keys = np.sort(
                (offsets_to_segment_ids(offsets) << feature_bits | features).astype(
                    np.min_scalar_type(len(batch) * num_features)
                )
            )
            text_feature_keys = text_feature_keys.take(
                find_run_offsets(text_feature_keys)[:-1]
            ).astype(np.intp)
            np.add.at(
                counts,
                text_feature_keys & (num_features - 1),
                copies[text_feature_keys >> feature_bits],
            )
            counts[num_features] += copies.sum()
        nonzero_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": nonzero_ids, "documents": counts[nonzero_ids]}
        )

    partial_counts_df = map_batches(
        texts_df, count_document_frequencies, "feature bigint, documents bigint"
    )
    features, sums = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("feature").sum("documents").toArrow()
    )
    counts = np.zeros(num_features + 1)
    counts[features] = sums
    return np.append(
        1 + np.log((counts[num_features] + 1) / (counts[:num_features] + 1)), 0
    ).astype(np.float32)


def _compute_gram_product(
    texts_df: DataFrame,
    idf: np.ndarray,
    get_matrix: Callable[[], np.ndarray],
    width: int,
    num_partitions: int,
) -> DataFrame:
    """Compute `A.T @ A @ get_matrix()`, where each row of A is a passage's unit-norm TF-IDF vector.

    Each output record holds a block of matrix `rows` beginning at row index `start`.
    """
    padding_id = len(idf) - 1
    block_rows = -(-len(idf) // _FEATURE_BLOCKS)

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weighted_matrix = np.multiply(
            get_matrix(), idf[:, None], out=allocate_aligned_matrix(len(idf), width)
        )
        product = np.zeros((len(idf), width), np.float32)
        for batch in split_batches(batches, "features"):
            passages = Passages.of_hashed(
                *_unpack_features(batch, padding_id), padding_id
            )
            _accumulate_word_vectors(
                product,
                passages.halves,
                _project_half_passages(weighted_matrix, passages, idf),
            )
        product *= idf[:, None]
        for start in range(0, len(idf), block_rows):
            yield pa.record_batch(
                {
                    "start": [start],
                    "rows": [product[start : start + block_rows].tobytes()],
                }
            )

    def sum_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in split_batches(batches, "rows"):
            for start, block_bytes in zip(
                batch["start"].to_pylist(), batch["rows"].to_pylist()
            ):
                totals[start] += np.frombuffer(block_bytes, np.float32).astype(float)
        for start, total in totals.items():
            yield pa.record_batch(
                {"start": [start], "rows": [total.astype(np.float32).tobytes()]}
            )

    schema = "start bigint, rows binary"
    block_id = F.expr(f"int(start DIV {block_rows})")
    partial_products_df = map_batches(
        texts_df.select("features"), compute_partial_product, schema
    ).repartitionById(min(num_partitions, _FEATURE_BLOCKS), block_id)
    return map_batches(partial_products_df, sum_partial_products, schema)


def _collect_product_into(matrix: np.ndarray, product_df: DataFrame) -> np.ndarray:
    """Overwrite `matrix` with a `_compute_gram_product` result, a few blocks at a time, and return `old.T @ new`."""
    scratch_table = ScratchTable(product_df)
    width = matrix.shape[1]
    fetch_size = _BLOCKS_PER_FETCH * -(-len(matrix) // _FEATURE_BLOCKS)
    inner_products = np.zeros((width, width))
    for fetch_start in range(0, len(matrix), fetch_size):
        for start, block_bytes in sorted(
            scratch_table.rows.filter(
                F.col("start").between(fetch_start, fetch_start + fetch_size - 1)
            ).collect()
        ):
            new_block = np.frombuffer(block_bytes, np.float32).reshape(-1, width)
            old_block = matrix[start : start + len(new_block)]
            inner_products += old_block.T.astype(float) @ new_block
            old_block[:] = new_block
    scratch_table.discard()
    return inner_products


def _project_in_place(matrix: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Write `matrix @ rotation` to the start of the buffer of `matrix`. The result must be no wider than `matrix`."""
    num_rows = len(matrix)
    num_columns = rotation.shape[1]
    projected = matrix.reshape(-1)[: num_rows * num_columns].reshape(
        num_rows, num_columns
    )
    for target, block in zip(
        np.array_split(projected, _FEATURE_BLOCKS),
        np.array_split(matrix, _FEATURE_BLOCKS),
    ):
        target[:] = block @ rotation.astype(np.float32)
    return projected


def _project_half_passages(
    vectors: np.ndarray, passages: Passages, idf: np.ndarray
) -> np.ndarray:
    """For each half-passage, sum the projections of the passages that contain it.

    A passage's projection is the sum of its word vectors divided by its squared TF-IDF norm. Adjacent passages
    share a half, so each word is processed once, in blocks that fit in the CPU cache.
    """
    num_halves = len(passages.halves) - 1
    # Halves that do not start a passage keep an infinite norm, which zeroes their projection.
    squared_norms = np.full(num_halves, np.inf, np.float32)
    is_unpaired = np.ones(num_halves, bool)
    squared_norms[passages.first] = _compute_squared_norms(passages.features(), idf)
    is_unpaired[passages.first] = passages.second == num_halves
    totals = allocate_aligned_matrix(num_halves + 1, vectors.shape[1])
    totals[0] = 0
    for start in range(0, num_halves, _CACHE_BLOCK_ROWS):
        end = min(start + _CACHE_BLOCK_ROWS, num_halves)
        half_vectors = _sum_feature_vectors(vectors, passages.halves[start : end + 1])
        unpaired_indices = np.flatnonzero(is_unpaired[start:end])
        projected = half_vectors[:-1] + half_vectors[1:]
        projected[unpaired_indices] = half_vectors[unpaired_indices]
        projected *= 1 / squared_norms[start:end, None]
        unpaired_projections, projected[unpaired_indices] = (
            projected[unpaired_indices],
            0,
        )
        totals[start] += projected[0]
        np.add(projected[:-1], projected[1:], out=totals[start + 1 : end])
        totals[end] = projected[-1]
        totals[start + unpaired_indices] += unpaired_projections
    return totals


def _compute_squared_norms(features: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row's TF-IDF vector.

    A term frequency n is squared by summing the first n odd numbers.
    """
    columns = np.ascontiguousarray(np.sort(features.astype(np.int32)).T)
    odd_numbers = np.ones(columns.shape, np.float32)
    for i in range(1, len(columns)):
        odd_numbers[i] += (odd_numbers[i - 1] + 1) * (columns[i] == columns[i - 1])
    return (odd_numbers * (idf**2).take(columns)).sum(axis=0)


def _accumulate_word_vectors(
    totals: np.ndarray, features: np.ndarray, vectors: np.ndarray
) -> None:
    """Scatter-add each row's vector into `totals` for every word in that row, skipping padding (the last id)."""
    occurrence_rows = features.argsort(axis=None, kind="stable") // features.shape[1]
    width = totals.shape[1]
    counts = np.bincount(features.ravel(), minlength=len(totals))[:-1]
    offsets, (full_group_counts, remainders) = lengths_to_offsets(counts), np.divmod(
        counts, _OCCURRENCE_BATCH_SIZE
    )

    def iter_group_sums(
        word_ids: np.ndarray, group_starts: np.ndarray, group_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(word_ids), _CACHE_BLOCK_ROWS):
            block_slice = slice(start, start + _CACHE_BLOCK_ROWS)
            yield word_ids[block_slice], _sum_feature_vectors(
                vectors,
                occurrence_rows.take(
                    group_starts[block_slice] + np.arange(group_size)[:, None]
                ).T,
            )

    # Each word has at most one partial group of occurrences, so indices are unique and plain assignment is safe.
    for group_size in range(1, _OCCURRENCE_BATCH_SIZE):
        group_word_ids = np.flatnonzero(remainders == group_size)
        for word_ids, group_sums in iter_group_sums(
            group_word_ids, offsets[group_word_ids + 1] - group_size, group_size
        ):
            group_sums += totals.take(word_ids, axis=0)
            totals[word_ids] = group_sums
    group_offsets = lengths_to_offsets(full_group_counts)
    group_word_ids = offsets_to_segment_ids(group_offsets)
    group_starts = (
        offsets[group_word_ids]
        + (np.arange(len(group_word_ids)) - group_offsets[group_word_ids])
        * _OCCURRENCE_BATCH_SIZE
    )
    for word_ids, group_sums in iter_group_sums(
        group_word_ids, group_starts, _OCCURRENCE_BATCH_SIZE
    ):
        np.add.at(
            totals.reshape(-1),
            (word_ids[:, None] * width + np.arange(width)).ravel(),
            group_sums.ravel(),
        )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Orthonormalise the columns in place, preserving their span. Columns in excess of the rank are zeroed."""
    eigenvalues, eigenvectors = np.linalg.eigh(_compute_inner_products(matrix, matrix))
    is_significant = eigenvalues > 1e-10 * eigenvalues.max()
    whitening = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    )
    for block in np.array_split(matrix, _FEATURE_BLOCKS):
        block[:] = block @ whitening
    return matrix


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in double precision, blockwise to avoid a full float64 copy of either matrix."""
    blocks = zip(
        np.array_split(left, _FEATURE_BLOCKS), np.array_split(right, _FEATURE_BLOCKS)
    )
    return sum(
        left_block.T.astype(float) @ right_block for left_block, right_block in blocks
    )


def _sum_feature_vectors(vectors: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum the vectors indexed by each row of `features`, using a dot product with a vector of ones for speed."""
    (num_rows, features_per_row), width = features.shape, vectors.shape[1]
    if features_per_row == 1:
        return vectors.take(features[:, 0], axis=0)
    num_batches = math.ceil(features.size / _VECTOR_BATCH_SIZE)
    batch_rows = math.ceil(num_rows / num_batches)
    padded = np.zeros((num_batches, batch_rows, features_per_row), np.intp)
    padded.reshape(-1, features_per_row)[:num_rows] = features
    ones = np.ones(features_per_row, vectors.dtype)
    gather_buffer = allocate_aligned_matrix(
        features_per_row * batch_rows, width, vectors.dtype
    )
    sums = np.empty((num_batches, batch_rows * width), vectors.dtype)
    summands = gather_buffer.reshape(features_per_row, batch_rows * width)
    for batch_indices, batch_sums in zip(
        padded.swapaxes(1, 2).reshape(num_batches, -1), sums
    ):
        # All indices are in range; "clip" only avoids the extra output copy that `take` makes in its default mode.
        vectors.take(batch_indices, 0, gather_buffer, "clip")
        ones.dot(summands, batch_sums)
    return sums.reshape(num_batches * batch_rows, width)[:num_rows]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, in place."""
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[
        :, None
    ]
    return vectors
