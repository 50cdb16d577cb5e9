"""Count filters that find windows of a sequence containing enough of a probe's keys.

False positives are possible, but false negatives are not.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from paysift.llm.arrays import (
    NOT_FOUND,
    KeyTable,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)

_PROBE_BATCH_SIZE = 1024
_MASK_BITS = 63


class Probe(NamedTuple):
    """A query for at least `hits` of its `keys`, each counted once, within `width` consecutive positions."""

    keys: np.ndarray
    hits: int
    width: int
    label: object


class ProbeIndex:
    """An index over any number of probes, searched in batches to limit the hits held in memory."""

    def __init__(self, probes: list[Probe]):
        satisfiable = [probe for probe in probes if len(probe.keys) >= probe.hits]
        self._groups = [
            _InvertedIndex(satisfiable[i : i + _PROBE_BATCH_SIZE])
            for i in range(0, len(satisfiable), _PROBE_BATCH_SIZE)
        ]

    def search(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[object, int, int, int]]:
        """Yield (label, segment index, first match start, last match start) for each run of matches.

        `offsets` splits `keys` into segments, and start positions are relative to the segment.
        """
        for index in self._groups:
            yield from index.search(keys, offsets)


class _InvertedIndex:
    """An inverted index by key. Each entry holds a probe ID and a bit mask of where the key occurs in that probe."""

    def __init__(self, probes: list[Probe]):
        keys, hits, widths, self._labels = zip(*probes)
        self._hits = np.array(hits)
        self._widths = np.array(widths)
        offsets, keys = lengths_to_offsets(
            [len(probe_keys) for probe_keys in keys]
        ), np.concatenate(keys)
        order = keys.argsort(kind="stable")
        keys, probe_ids = keys[order], offsets_to_segment_ids(offsets)[order]
        fits_in_mask = np.diff(offsets)[probe_ids] <= _MASK_BITS
        masks = np.where(
            fits_in_mask,
            1 << (order - offsets[probe_ids]) % _MASK_BITS,
            2**_MASK_BITS - 1,
        )
        entries = np.union1d(find_run_offsets(keys), find_run_offsets(probe_ids))[:-1]
        keys, self._probes, self._marks = (
            keys[entries],
            probe_ids[entries],
            np.bitwise_or.reduceat(masks, entries),
        )
        self._bounds = find_run_offsets(keys)
        self._table = KeyTable(4 * len(self._bounds))
        self._table.add(keys[self._bounds[:-1]], np.arange(len(self._bounds) - 1))

    def search(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[object, int, int, int]]:
        probe_ids, starts = self._matches(keys)
        segments = offsets.searchsorted(starts, "right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(probe_ids) != 0)
            | (np.diff(segments) != 0)
            | (np.diff(starts) > self._widths[probe_ids[1:]])
        )
        runs = np.flatnonzero(is_boundary)
        starts = starts - offsets[segments]
        columns = (
            probe_ids[runs[:-1]],
            segments[runs[:-1]],
            starts[runs[:-1]],
            starts[runs[1:] - 1],
        )
        for probe_id, *location in zip(*(column.tolist() for column in columns)):
            yield self._labels[probe_id], *location

    def _matches(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe ID and start position of each match, sorted by probe and then position."""
        slots = self._table.get(keys)
        positions = np.flatnonzero(slots != NOT_FOUND)
        first_entries = self._bounds[slots[positions]]
        sizes = self._bounds[slots[positions] + 1] - first_entries
        entries = np.repeat(
            first_entries - lengths_to_offsets(sizes)[:-1], sizes
        ) + np.arange(sizes.sum())
        order = self._probes[entries].astype(np.uint16).argsort(kind="stable")
        entries = entries[order]
        positions = np.repeat(positions, sizes)[order]
        probe_ids = self._probes[entries]

        sort_keys = np.append(probe_ids << 40 | positions, 2**62)
        window_ends = sort_keys[:-1] + self._widths[probe_ids]
        starts = np.flatnonzero(
            sort_keys.take(
                np.arange(len(probe_ids)) + self._hits[probe_ids] - 1, mode="clip"
            )
            < window_ends
        )
        # Deduplicate hits so that a key repeated in the sequence does not count as several keys.
        spans = np.column_stack(
            [starts, sort_keys.searchsorted(window_ends[starts])]
        ).ravel()
        masks = np.bitwise_or.reduceat(np.append(self._marks[entries], 0), spans)[::2]
        starts = starts[
            np.bitwise_count(masks)
            >= np.minimum(self._hits[probe_ids[starts]], _MASK_BITS)
        ]
        return probe_ids[starts], positions[starts]
