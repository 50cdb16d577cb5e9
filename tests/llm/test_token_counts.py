"""Test token counts against the `tokenizers` library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from paysift.llm import queries
from paysift.llm.corpus import read_documents
from paysift.llm.token_counts import DEFAULT_TOKENIZER, count_tokens
from tests.llm.texts import make_document, create_documents_df, make_edge_case_documents
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic corrupted text from token boundary cases and characters from several Unicode planes."""
    rng = random.Random(seed)
    fragments = [
        *" \n\t'.-1٣sé² 　́\x1f",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
        "|>",
    ]
    fragments += [
        chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x30000)]))
        for _ in range(12)
    ]
    return "".join(rng.choices(fragments, k=60))


@pytest.mark.parametrize(
    "sizes", [{}, {"table_size": 7, "cache_size": 50}], ids=["roomy", "overflowing"]
)
def test_counts_match_library_regardless_of_table_and_cache_sizes(
    spark, library_count, sizes
):
    rows = make_edge_case_documents() + [
        make_document(seed, make_corrupted_text(seed)) for seed in range(2_000)
    ]
    actual = count_tokens(
        create_documents_df(spark, rows, ("n_tokens", "key")), **sizes
    )
    assert_rows_equal(
        actual.select("doc_id", "n_tokens", "key"),
        [(row[0], library_count(row[1]), "extra") for row in rows],
    )


def test_query_counts_tokens_for_every_document(spark, sample_dir, library_count):
    texts = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, len(text.encode()), count := library_count(text), count > 512)
        for doc_id, text in texts
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected)


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="no plain byte-level tokenizer"):
        count_tokens(
            create_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_empty_input_returns_no_counts(spark):
    assert_rows_equal(count_tokens(create_documents_df(spark, [])), [])
