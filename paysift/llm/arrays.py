"""Array helpers for the work inside a task."""

import numpy as np
import pyarrow as pa

NOT_FOUND = -1

# 2 ** 64 divided by the golden ratio, the multiplier of Fibonacci hashing.
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHE_LINE_BYTES = 64


def allocate_aligned_matrix(
    count: int, width: int, kind: np.dtype = np.float32
) -> np.ndarray:
    """An empty matrix that begins on a cache line, so that copying a row touches no more lines than it must."""
    size = count * width * np.dtype(kind).itemsize
    space = np.empty(size + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        (count, width), kind, space, -space.ctypes.data % _CACHE_LINE_BYTES
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where pieces of these lengths start when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def to_padded_rows(
    values: np.ndarray, bounds: np.ndarray, width: int, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cut each piece into rows of `width` and pad its last row. Returns the rows and each piece's bounds in them."""
    lengths = np.diff(bounds)
    row_bounds = lengths_to_offsets(-(-lengths // width))
    is_value = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([lengths, -lengths % width]).ravel(),
    )
    rows = np.full(row_bounds[-1] * width, padding, values.dtype)
    rows[is_value] = values
    return rows.reshape(-1, width), row_bounds


def hash_to_bucket(keys: np.ndarray, bits: int) -> np.ndarray:
    """Deal 64-bit keys evenly into 2 ** bits buckets."""
    return (
        (keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER) >> np.uint64(64 - bits)
    ).view(np.int64)


def compress_matrix(columns: np.ndarray) -> bytes:
    """Compress a matrix of integers. Bytes of equal significance are put together, so small numbers cost little."""
    planes = (
        np.ascontiguousarray(columns, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )
    return np.array(columns.shape, "<i8").tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def decompress_matrix(packed: bytes) -> np.ndarray:
    """The matrix that `pack` was given."""
    shape = np.frombuffer(packed, "<i8", 2)
    planes = np.frombuffer(
        pa.decompress(packed[16:], 8 * int(shape.prod()), "zstd"), np.uint8
    ).reshape(8, -1)
    return np.stack(list(planes), axis=1).view("<i8").reshape(shape)


class KeyTable:
    """A hash table from 64-bit keys to numbers of zero or more: two flat arrays, probed for many keys at once."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.int64)
        self._values = np.full(2**self._bits, NOT_FOUND, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "KeyTable":
        """A table of distinct keys. Earlier keys are found in fewer probes."""
        table = cls(len(keys))
        table.add(keys, values)
        return table

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct keys that the table does not hold yet."""
        if self.size + len(keys) > self.capacity:
            raise ValueError(f"The table has room for {self.capacity} keys.")
        self.size += len(keys)
        slots = hash_to_bucket(keys, self._bits)
        while len(keys):
            free = np.flatnonzero(self._values[slots] == NOT_FOUND)[::-1]
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = self._after(slots[~placed])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or ABSENT."""
        slots = hash_to_bucket(keys, self._bits)
        found = self._values.take(slots)
        searching = np.flatnonzero(
            (self._keys.take(slots) != keys) & (found != NOT_FOUND)
        )
        slots = slots[searching]
        while len(searching):
            slots = self._after(slots)
            found[searching] = values = self._values.take(slots)
            goes_on = (self._keys.take(slots) != keys[searching]) & (
                values != NOT_FOUND
            )
            searching = searching[goes_on]
            slots = slots[goes_on]
        return found

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
