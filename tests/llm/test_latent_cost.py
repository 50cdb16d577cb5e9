"""Test the memory usage and shuffle volume of fitting a latent space."""

import tracemalloc

import pytest

from paysift.llm.latent_space import fit_latent_space
from tests import test_shuffle_volume
from tests.llm.texts import make_document, create_documents_df, make_prose

shuffled = test_shuffle_volume.shuffled


@pytest.fixture(scope="module")
def documents(spark):
    """Return a DataFrame of synthetic prose documents."""
    return create_documents_df(
        spark, [make_document(i, make_prose(f"text {i}", 100)) for i in range(60)]
    )


def test_driver_holds_one_word_vector_matrix_at_a_time(documents):
    tracemalloc.start()
    try:
        vectors = fit_latent_space(documents, documents.limit(0)).word_vectors
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert vectors.shape == (2**15 + 1, 128)
    assert peak_bytes < 2 * vectors.nbytes


def test_texts_are_not_reshuffled_for_each_matrix_product(spark, shuffled):
    texts = spark.range(5_000, numPartitions=2).selectExpr(
        "concat('a', id, ' b', id, ' c', id, ' d', id) AS text"
    )
    space, shuffle_row_counts = shuffled(
        lambda: fit_latent_space(texts, texts.limit(0), rank=4, feature_bits=7)
    )
    assert space.word_vectors[:-1].any(axis=1).all()
    assert sum(shuffle_row_counts) < 3 * 5_000
