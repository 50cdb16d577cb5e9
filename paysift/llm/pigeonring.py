"""Hamming-distance similarity join on 64-bit fingerprints, using pigeonring filtering (Qin and Xiao, 2018).

The bits form a ring of d + 1 segments. If two fingerprints differ in at most d bits, some segment starts a chain
whose first l segments differ in at most l * d / (d + 1) bits, for every l. The first segment of that chain matches
exactly, so it serves as the bucket key. The rest of the chain prunes candidate pairs before the full distance check.

An oversized bucket is split by assigning the bits that vary within it round-robin to d + 1 masks, at least one of
which a matching pair must agree on. Keys therefore grow with the corpus, every bucket fits in one task, and no match
is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.rows import union_all
from paysift.llm.arrays import find_run_offsets
from paysift.llm.tasks import map_batches
from paysift.operators.distributed.lookups import Lookup
from paysift.sources.scratch import ScratchTable, materialize

BUCKET_SIZE = 1024


@dataclass(frozen=True)
class PigeonringScheme:
    """Segment masks and chain thresholds for a given maximum Hamming distance."""

    max_distance: int

    @cached_property
    def segments(self) -> np.ndarray:
        """The bit mask of each segment."""
        offsets = [
            64 * segment // (self.max_distance + 1)
            for segment in range(self.max_distance + 2)
        ]
        return np.array(
            [2**end - 2**start for start, end in pairwise(offsets)], np.uint64
        )

    def viable(self, diffs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose chain, starting at the matching segment, stays within every threshold."""
        num_segments = len(self.segments)
        candidates = np.arange(len(diffs))
        distances = np.zeros(len(diffs), np.uint8)
        for length in range(2, num_segments):
            distances += np.bitwise_count(
                diffs & self.segments.take(starts + length - 1, mode="wrap")
            )
            valid = np.flatnonzero(
                distances <= length * self.max_distance // num_segments
            )
            candidates = candidates[valid]
            distances = distances[valid]
            diffs = diffs[valid]
            starts = starts[valid]
        return candidates


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connected components as the graph of all pairs within `max_distance`.

    The input must be materialized and have distinct `fingerprint` values. Each bucket emits a tree per component
    instead of all matching pairs, so the edge count stays proportional to the row count. `bucket_size` controls how
    the work is partitioned and does not affect connectivity.
    """
    if not 0 <= max_distance < 64 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must lie between 0 and 63, and bucket_size be at least 2 ** max_distance."
        )
    scheme = PigeonringScheme(max_distance)
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in scheme.segments.view(np.int64).tolist()
        )
    )
    members = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("start", "mask")
    )
    members = _rekey_buckets(members.withColumn("bucket", F.col("start")))
    small_buckets = []
    while oversized := _find_oversized_buckets(members, bucket_size):
        joined = materialize(oversized.attach_to(members, spread_by="fingerprint"))
        small_buckets.append(joined.filter("varying IS NULL").select(*members.columns))
        split_masks = F.explode(
            _build_round_robin_masks(F.col("varying"), len(scheme.segments))
        )
        members = _rekey_buckets(
            joined.filter("varying IS NOT NULL").withColumn("mask", split_masks)
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_by_bucket(batches):
            yield _link_buckets(scheme, *columns)

    ordered = (
        union_all(*small_buckets, members)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
    )
    return map_batches(ordered, build_edges, "src bigint, dst bigint")


def _rekey_buckets(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "start", "fingerprint"
    )


def _find_oversized_buckets(members: DataFrame, bucket_size: int) -> Lookup | None:
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
    )
    oversized = ScratchTable(sizes.filter(F.col("size") > bucket_size))
    return Lookup.measure(oversized.rows, "bucket", "size") if oversized.count else None


def _build_round_robin_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `num_masks` masks."""
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket into column arrays so that no bucket spans multiple batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = buffer[0].searchsorted(buffer[0, -1])
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _link_buckets(
    scheme: PigeonringScheme,
    buckets: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    """Compare all pairs in each bucket, merge matches with union-find, and link each row to its component's root."""
    offsets = find_run_offsets(buckets)
    bits = fingerprints.view(np.uint64)
    indices = np.arange(len(buckets))
    remaining_in_bucket = np.repeat(offsets[1:], np.diff(offsets)) - indices - 1
    parents, rows = indices.copy(), indices
    for gap in range(1, remaining_in_bucket.max(initial=0) + 1):
        rows = rows[remaining_in_bucket[rows] >= gap]
        diffs = bits[rows] ^ bits[rows + gap]
        candidates = scheme.viable(diffs, starts[rows])
        matches = rows[
            candidates[np.bitwise_count(diffs[candidates]) <= scheme.max_distance]
        ]
        _union_sets(parents, matches, matches + gap)
    roots = _find_roots(parents, indices)
    is_non_root = roots != indices
    return pa.record_batch(
        {"src": fingerprints[is_non_root], "dst": fingerprints[roots[is_non_root]]}
    )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parents[np.maximum(left, right)] = np.minimum(left, right)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots
