"""Exact token counts for a byte-level BPE tokenizer, using a two-tier map-side lookup.

The tokenizer splits text into pre-tokens and encodes each independently, so their token counts can be summed.
Frequent pre-tokens are encoded once and broadcast as a hash table. The rest are encoded on demand and cached
in each Python worker. Pre-tokens are never shuffled, and neither tier affects the resulting counts.
"""

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysift.llm.arrays import NOT_FOUND, KeyTable, lengths_to_offsets
from paysift.llm.tasks import (
    map_batches,
    sample_documents,
    split_batches,
    make_text_udf,
)
from paysift.llm.words import as_strings, iter_text_chunks, to_code_points, hash_spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SAMPLE_TASKS = 8
_ENCODE_BATCH_SIZE = 2048
# Longer pre-tokens are rare, and are encoded directly instead of being looked up by hash.
_MAX_KEY_LENGTH = 128
_UNSURE, _SPACE, _LETTER, _DIGIT, _SIGN = range(5)
_WORD_END_PATTERN = re.compile(r"(?<=[^\W_])[ \n]")


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    table_size: int = 2**17,
    cache_size: int = 2**20,
    sample_size: int = 8_000,
) -> DataFrame:
    """Add `n_tokens`, the token count of `text` without truncation or added special tokens.

    The tokenizer file is read on the driver and defaults to DEFAULT_TOKENIZER in `$TOKENIZER_DIR`.
    A special token that appears in the text counts as one token. The broadcast table holds the `table_size` most
    frequent pre-tokens in about `sample_size` documents, and each worker caches `cache_size` more, at 24 bytes each.

    All rows are preserved, including duplicates. Null or empty text has zero tokens. An existing `n_tokens`
    column is overwritten.
    """
    spark = documents.sparkSession
    tokenizer_json = _read_tokenizer_definition(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    sample_df = sample_documents(documents, sample_size, seed=2).select("text")
    count_table = _build_token_count_table(
        sample_df, _TokenCounter(tokenizer_json, KeyTable(0), cache_size), table_size
    )
    broadcast_counter = spark.sparkContext.broadcast(
        _TokenCounter(tokenizer_json, count_table, cache_size)
    )
    count_tokens_udf = make_text_udf(
        spark, lambda texts: broadcast_counter.value.count(texts), "bigint"
    )
    return documents.withColumn("n_tokens", count_tokens_udf(F.col("text")))


class _PreTokens(NamedTuple):
    """Contiguous spans covering `text`, a concatenated batch. `text_bounds` gives each input's range of spans."""

    text: str
    keys: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def strings(self, span_indices: np.ndarray) -> list[str]:
        starts = self.bounds[span_indices].tolist()
        ends = self.bounds[span_indices + 1].tolist()
        return [self.text[start:end] for start, end in zip(starts, ends)]


class _TokenCounter:
    """Token counter with a two-tier lookup. Workers reuse broadcast values, so the cache persists across tasks."""

    def __init__(self, tokenizer_json: str, count_table: KeyTable, cache_size: int):
        self._definition = tokenizer_json
        self._frequent = count_table
        self._cache_size = cache_size
        self._cache = KeyTable(0)

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self.split(texts)
        return pa.array(
            np.diff(
                lengths_to_offsets(self.lengths(pre_tokens))[pre_tokens.text_bounds]
            )
        )

    def split(self, texts: pa.Array) -> _PreTokens:
        """Split at guaranteed pre-token boundaries: after a run of letters, digits or symbols.

        Whitespace, apostrophes, special tokens and characters whose class depends on the Unicode version
        stay attached to adjacent characters. The tokenizer splits those spans further when encoding them.
        """
        strings = as_strings(texts)
        joined_text = "".join(strings)
        text_starts = lengths_to_offsets([len(string) for string in strings])
        in_special_token = np.zeros(len(joined_text), bool)
        for pattern in self._special_tokens:
            for match in pattern.finditer(joined_text):
                in_special_token[match.start() : match.end()] = True

        keys, starts = [np.empty(0, np.int64)], []
        for offset, chunk in iter_text_chunks(joined_text, _WORD_END_PATTERN):
            codes = to_code_points(chunk)
            end = offset + len(chunk)
            char_classes = _build_char_class_table().take(codes)
            char_classes[in_special_token[offset:end]] = _UNSURE
            prev_class = char_classes[:-1]
            next_class = char_classes[1:]
            is_boundary = np.ones(len(chunk) + 1, bool)
            is_boundary[1:-1] = (
                (prev_class != next_class)
                & (prev_class > _SPACE)
                & (next_class != _UNSURE)
                & (codes[:-1] != ord("'"))
            )
            is_boundary[
                text_starts[(text_starts >= offset) & (text_starts < end)] - offset
            ] = True
            boundaries = np.flatnonzero(is_boundary)
            keys.append(hash_spans(codes, boundaries[:-1], boundaries[1:]))
            starts.append(boundaries[:-1] + offset)
        bounds = np.concatenate([*starts, [len(joined_text)]])
        return _PreTokens(
            joined_text, np.concatenate(keys), bounds, bounds.searchsorted(text_starts)
        )

    def lengths(self, pre_tokens: _PreTokens) -> np.ndarray:
        """Return the number of tokens in each span."""
        token_counts = self._frequent.get(pre_tokens.keys)
        long_spans = np.flatnonzero(np.diff(pre_tokens.bounds) > _MAX_KEY_LENGTH)
        token_counts[long_spans] = self._encode(pre_tokens.strings(long_spans))

        table_misses = np.flatnonzero(token_counts == NOT_FOUND)
        token_counts[table_misses] = self._cache.get(pre_tokens.keys[table_misses])

        cache_misses = table_misses[token_counts[table_misses] == NOT_FOUND]
        keys, first_indices, inverse = np.unique(
            pre_tokens.keys[cache_misses], return_index=True, return_inverse=True
        )
        new_counts = self._encode(pre_tokens.strings(cache_misses[first_indices]))
        token_counts[cache_misses] = new_counts[inverse]
        if self._cache.size + len(keys) > self._cache.capacity:
            self._cache = KeyTable(self._cache_size)
        self._cache.add(keys[: self._cache_size], new_counts[: self._cache_size])
        return token_counts

    def _encode(self, spans: list[str]) -> np.ndarray:
        token_counts = np.zeros(len(spans), np.int32)
        for start in range(0, len(spans), _ENCODE_BATCH_SIZE):
            batch = spans[start : start + _ENCODE_BATCH_SIZE]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_counts[start : start + len(batch)] = np.bincount(
                encoding.word_ids, minlength=len(batch)
            )
        return token_counts

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _special_tokens(self) -> list[re.Pattern]:
        return [
            re.compile(re.escape(token.content))
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]


def _build_token_count_table(
    sample_df: DataFrame, counter: _TokenCounter, table_size: int
) -> KeyTable:
    """Build the lookup table by merging the top `table_size` pre-tokens from each of a fixed number of tasks."""

    def select_most_frequent(frequencies: pa.Table) -> pa.Table:
        merged = frequencies.group_by(["key", "length"], use_threads=False).aggregate(
            [("uses", "sum")]
        )
        return merged.rename_columns({"uses_sum": "uses"}).sort_by(
            [("uses", "descending")]
        )[:table_size]

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = []
        for batch in split_batches(batches, "text"):
            pre_tokens = counter.split(batch["text"])
            keys, first_indices, counts = np.unique(
                pre_tokens.keys, return_index=True, return_counts=True
            )
            batch_counts = pa.table(
                {
                    "key": keys,
                    "length": counter.lengths(pre_tokens)[first_indices],
                    "uses": counts,
                }
            )
            running_counts = [
                select_most_frequent(pa.concat_tables([*running_counts, batch_counts]))
            ]
        for table in running_counts:
            yield from table.to_batches()

    counts_df = map_batches(
        sample_df.repartition(_SAMPLE_TASKS),
        count_pre_tokens,
        "key bigint, length int, uses bigint",
    )
    table = select_most_frequent(counts_df.toArrow())
    return KeyTable.of(table["key"].to_numpy(), table["length"].to_numpy())


def _read_tokenizer_definition(path: str) -> str:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_cross_boundary_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _WORD_END_PATTERN.search(token["content"])
        for token in config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or has_cross_boundary_tokens
    ):
        raise ValueError(
            f"{path} is no plain byte-level tokenizer, so its counts are no sums over pre-tokens."
        )
    return tokenizer_json


@cache
def _build_char_class_table() -> np.ndarray:
    """Classify the Basic Multilingual Plane characters on which Unicode 3.2 and the current version agree."""
    class_by_category = {"L": _LETTER, "N": _DIGIT, "P": _SIGN, "S": _SIGN, "M": _SIGN}
    table = np.full(sys.maxunicode + 1, _UNSURE, np.uint8)
    for code in range(0x10000):
        category = unicodedata.category(chr(code))[0]
        if category == unicodedata.ucd_3_2_0.category(chr(code))[0]:
            table[code] = class_by_category.get(category, _UNSURE)
    table[to_code_points(" \t\n\v\f\r")] = _SPACE
    return table
