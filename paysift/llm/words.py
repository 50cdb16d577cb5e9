"""Convert texts to arrays of 64-bit word hashes without allocating a Python object per word.

A word is a case-insensitive run of letters, marks and digits. Each Chinese or Japanese character is a word.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paysift.llm.arrays import lengths_to_offsets

CHUNK_CHARS = 2**17

# Unicode assigns no letters or digits at or above this code point.
_UPPER_PLANES_START = 0x40000
# Kana and Han ideograph blocks.
_UNSPACED_SCRIPTS = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF))
# Base of the polynomial hash. Any large odd number works.
_HASH_BASE = 0xD6E8FEB86659FD93
_WORD_SEPARATOR_PATTERN = re.compile(r"[\s,.。]")


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. The words of text i are in the slice bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def of(self, text: int) -> np.ndarray:
        """Return the word hashes of the text at the given index."""
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]


def split_words(texts: pa.Array) -> WordBatch:
    """Split each full text into hashed words. Null texts produce no words."""
    strings = as_strings(texts)
    hashes, lengths, positions = [], [], []
    for offset, chunk in iter_text_chunks(
        " ".join(strings) + " ", _WORD_SEPARATOR_PATTERN
    ):
        codes = _build_word_char_table().take(to_code_points(f" {chunk} "))
        starts, ends = _find_word_spans(codes)
        hashes.append(hash_spans(codes, starts, ends))
        lengths.append((ends - starts).astype(np.int32))
        positions.append(starts + (offset - 1))
    text_bounds = lengths_to_offsets([len(string) + 1 for string in strings])
    return WordBatch(
        np.concatenate(hashes),
        np.concatenate(lengths),
        np.concatenate(positions).searchsorted(text_bounds),
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Return each text as a string, treating nulls as empty. Invalid UTF-8 bytes become replacement characters."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def iter_text_chunks(
    text: str, boundary_pattern: re.Pattern
) -> Iterator[tuple[int, str]]:
    """Yield (offset, chunk) pairs, splitting the text at pattern matches into chunks that fit the CPU cache."""
    start = 0
    while start < len(text):
        match = boundary_pattern.search(text, start + CHUNK_CHARS)
        end = match.start() if match else len(text)
        yield start, text[start:end]
        start = end


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each character span using two prefix sum lookups."""
    powers, inverse_powers = (
        _get_default_hash_powers()
        if len(codes) <= 2 * CHUNK_CHARS
        else _compute_hash_powers(len(codes))
    )
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=prefix_sums[1:])
    hashes = (
        (prefix_sums.take(ends) - prefix_sums.take(starts))
        * inverse_powers.take(starts)
        * np.uint64(_HASH_BASE)
    )
    return (hashes ^ (hashes >> np.uint64(32))).view(np.int64) + (ends - starts)


def _find_word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = codes != 0
    is_boundary = in_word[1:] != in_word[:-1]
    if codes.max() < _UNSPACED_SCRIPTS[0][0]:
        boundaries = np.flatnonzero(is_boundary) + 1
        return boundaries[::2], boundaries[1::2]
    is_unspaced_script = np.any(
        [(codes >= first) & (codes <= last) for first, last in _UNSPACED_SCRIPTS],
        axis=0,
    )
    is_boundary |= is_unspaced_script[1:] | is_unspaced_script[:-1]
    return (
        np.flatnonzero(is_boundary & in_word[1:]) + 1,
        np.flatnonzero(is_boundary & in_word[:-1]) + 1,
    )


@cache
def _build_word_char_table() -> np.ndarray:
    """Map word characters to their lowercase code points and all other characters to zero."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    lowercase_codes = (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(_UPPER_PLANES_START))
    )
    table[:_UPPER_PLANES_START] = np.fromiter(
        lowercase_codes, np.uint32, _UPPER_PLANES_START
    )
    table[ord("ς")] = ord("σ")
    return table


def _compute_hash_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


@cache
def _get_default_hash_powers() -> list[np.ndarray]:
    return _compute_hash_powers(2 * CHUNK_CHARS)
