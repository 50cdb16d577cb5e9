"""Test that rows with null IDs are distinct documents, sampled independently and spread across tasks."""

import pytest
from pyspark.sql import functions as F

from paysift.llm import recipes
from paysift.llm.language_id import train_language_model
from paysift.llm.mixing import sample_mixture, fit_mixture
from paysift.llm.sharding import write_shards
from paysift.llm.tasks import sample_documents
from tests.llm.texts import make_document, create_documents_df, make_prose
from tests.support import assert_rows_equal

NULL_ID_DOCS = [make_document(None, make_prose(seed, 20)) for seed in range(2_000)]


def test_sample_is_near_requested_size_with_null_ids(spark):
    assert sample_documents(
        create_documents_df(spark, NULL_ID_DOCS), 200, seed=1
    ).count() == pytest.approx(200, rel=0.25)


def test_language_model_trains_only_on_sampled_documents(spark):
    # The numeric prefix prevents a text and its only passage from having the same hash.
    prefixed_docs = create_documents_df(spark, NULL_ID_DOCS).withColumn(
        "text", F.concat(F.lit("1. "), "text")
    )
    sampled = prefixed_docs.orderBy(F.xxhash64("text")).limit(5)
    assert train_language_model(prefixed_docs, sample_size=5) == train_language_model(
        sampled, sample_size=5
    )


def test_mixture_samples_requested_share_with_null_ids(spark):
    profiles = recipes.build_mixture_profiles(
        create_documents_df(spark, NULL_ID_DOCS).withColumn(
            "tags", F.expr("map('kind', 1)")
        )
    )
    actual = sample_mixture(
        profiles, fit_mixture(profiles, recipes.MIXTURE_TARGETS, token_share=0.5)
    )
    assert actual.filter("sampled").count() == pytest.approx(
        len(NULL_ID_DOCS) / 2, rel=0.1
    )


def test_null_ids_do_not_skew_shard_file_sizes(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "64KB"})
    corpus = write_shards(
        create_documents_df(spark, NULL_ID_DOCS), F.lit(0), str(tmp_path)
    )
    end_offsets = sorted(file.end_offset for file in corpus.files)
    assert (
        len(end_offsets) > 2
        and max(end - start for start, end in zip([0, *end_offsets], end_offsets))
        < 1.25 * 2**16
    )
    assert_rows_equal(corpus.read().select("text"), [(row[1],) for row in NULL_ID_DOCS])
