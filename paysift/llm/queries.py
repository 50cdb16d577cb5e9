"""Queries that run the corpus operators on the full tables in a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.numbers import zero_if_null
from paysift.llm import recipes
from paysift.llm.corpus import (
    repartition_if_small,
    read_benchmark,
    read_documents,
    read_labels,
)
from paysift.llm.decontamination import find_leaks
from paysift.llm.known_licenses import known_licenses
from paysift.llm.language_id import identify_languages, train_language_model
from paysift.llm.licenses import scan_licenses
from paysift.llm.lm_scoring import cross_entropy_difference
from paysift.llm.mixing import sample_mixture, fit_mixture
from paysift.llm.quality import evaluate_quality
from paysift.llm.simhash import find_near_duplicate_groups
from paysift.llm.token_counts import count_tokens
from paysift.sources.scratch import materialize, without_leftovers

CONTEXT_TOKENS = 512


@without_leftovers
def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high-quality and non-toxic, by cross-entropy difference."""
    target_ids = read_labels(spark, data_dir).filter("quality = 1 AND toxic = 0")
    return cross_entropy_difference(read_documents(spark, data_dir), target_ids)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(repartition_if_small(read_documents(spark, data_dir))).select(
        "doc_id",
        zero_if_null(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability in the training mixture, and whether it is sampled."""
    profiles = materialize(
        recipes.build_mixture_profiles(read_documents(spark, data_dir)).drop("row")
    )
    return sample_mixture(
        profiles,
        fit_mixture(profiles, recipes.MIXTURE_TARGETS, recipes.MIXTURE_TOKEN_SHARE),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that leak a benchmark item, with the matched item and the evidence."""
    return find_leaks(read_documents(spark, data_dir), read_benchmark(spark, data_dir))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement after balancing shards by byte size, with a checksum of its stored text."""
    return (
        recipes.write_balanced_shards(read_documents(spark, data_dir))
        .read()
        .select(
            "doc_id",
            "size",
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            F.lit("bytes").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


@without_leftovers
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, and whether it passes the base rules and the outlier test."""
    return evaluate_quality(repartition_if_small(read_documents(spark, data_dir)))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_documents(spark, data_dir)
    model = train_language_model(documents.filter(~_is_held_out()))
    return identify_languages(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


@without_leftovers
def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        repartition_if_small(read_documents(spark, data_dir))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document matches or declares, as an SPDX expression (empty if there are none)."""
    findings = scan_licenses(
        repartition_if_small(read_documents(spark, data_dir)), known_licenses(spark)
    )
    return findings.withColumn("licenses", F.array_join("licenses", " AND "))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
