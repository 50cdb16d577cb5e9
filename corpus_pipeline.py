"""Corpus pipeline from raw documents to training shards: language ID, deduplication, decontamination, mixing, sharding.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Filtering stages return
rows unchanged, including extra columns of any name. No stage truncates texts, and every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from paysift.llm import recipes
from paysift.llm.corpus import read_benchmark, read_documents
from paysift.llm.decontamination import drop_contaminated
from paysift.llm.language_id import filter_by_language_score, train_language_model
from paysift.llm.mixing import sample_mixture, fit_mixture
from paysift.llm.simhash import drop_near_duplicates
from paysift.sources.scratch import store_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the `lang` labels and keep documents with an unambiguous prediction.

    Drops null or empty texts, texts without letters, and ties. Rows with a null `lang` are excluded from training
    but are not dropped for that, unless no document is labelled. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row, with the smallest ID, per SimHash cluster. Blank texts form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all copies of documents that leak an item of the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token distribution by source, language and topic.

    A null source or language is its own category, null texts have no tokens, and duplicate rows are sampled together.
    """
    profiles = recipes.build_mixture_profiles(docs)
    mixture = fit_mixture(
        profiles, recipes.MIXTURE_TARGETS, recipes.MIXTURE_TOKEN_SHARE
    )
    return sample_mixture(profiles, mixture).filter("sampled").select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shards balanced by byte size and return their rows with `size`, `shard`, `slot` and `byte_offset`.

    Existing columns with these names are overwritten. Every row gets a slot, including duplicates and rows without text.
    """
    return recipes.write_balanced_shards(docs).read()


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    previous_table = None
    for _, stage in STAGES:
        stage_table = store_result(stage, spark, docs, sf_dir)
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
