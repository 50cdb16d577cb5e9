"""Synthetic test data: text in artificial languages and edge-case strings."""

import random
import re
import unicodedata
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import table

SYLLABLES = {
    "north": "sk al ør vi ne tt um fj en da ly å".split(),
    "south": "ca lu ri ño me ta so ez ia qu en da".split(),
    "east": "ка ло ми ст ов ен жу да пр ий ре ны".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "12 + 30 = 42 !",
    "One",
    "one Two",
    "ONE two three",
    "a a a a a a a a",
    "line\nline\n\n \nline \nline\r\nline",
    "non breaking space\u0085next line\x1cunit",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ é",
    "漢字かな交じり文。\U0001f600\U0001f600 \U00020000",
    "nul\x00inside \x00 #*$%&|<> ###",
    "it's they'll  I'd 'quoted' ''s x'Re 1's",
    "before<|endoftext|>after <|endoftext|> <|endoftext",
    "x" * 3_000,
]


@cache
def _build_vocabulary(language: str) -> tuple[list[str], list[float]]:
    rng = random.Random(language)
    words = dict.fromkeys(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(12_000)
    )
    return sorted(words, key=len), list(
        accumulate(1 / (rank + 8) for rank in range(len(words)))
    )


def make_prose(seed: object, word_count: int, language: str = "north") -> str:
    """Generate `word_count` Zipf-distributed words, grouped into sentences and lines."""
    rng, (words, cum_weights) = random.Random(f"{seed}/{language}"), _build_vocabulary(
        language
    )
    sampled_words = rng.choices(words, cum_weights=cum_weights, k=word_count)
    sentences = []
    for start in range(0, word_count, 12):
        sentences.append(
            " ".join(sampled_words[start : start + 12]).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
    return "".join(sentences).rstrip()


def split_words_reference(text: str | None) -> list[str]:
    """Tokenize text character by character, as a reference implementation of `split_words`."""
    normalized = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in text or ""
    )
    return re.sub(
        "([぀-ヿ㐀-鿿\U00020000-\U0003ffff])", r" \1 ", normalized.replace("ς", "σ")
    ).split()


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "web",
) -> tuple:
    """Build a row for the documents table."""
    return doc_id, text, lang, source, text and len(text) or None


def make_edge_case_documents(first_id: int = 9_000) -> list[tuple]:
    """Build rows covering the edge-case texts, a very long text, a duplicate, and a null in each column."""
    rows = [
        make_document(first_id + index, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, make_prose("long", 60_000)])
    ]
    duplicate = make_document(first_id + 100, make_prose("repeated", 80))
    return [
        *rows,
        duplicate,
        duplicate,
        make_document(None, make_prose("no id", 80)),
        make_document(-1, make_prose("bare", 80), None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], conflicting_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Create a three-partition documents DataFrame, with extra columns named like an operator's internal columns."""
    return (
        table(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .withColumns(dict.fromkeys(conflicting_columns, F.lit("extra")))
    )
