"""Production settings for mixing and sharding, shared by the queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.mixing import word_profile
from paysift.llm.sharding import ShardedCorpus, reshard, write_shards
from paysift.sources.scratch import make_scratch_path

# Exponents that flatten each column's current token distribution, so that no source, language or topic dominates.
MIXTURE_TARGETS = {"topic": 0.9, "lang": 0.7, "source": 0.5}
MIXTURE_TOKEN_SHARE = 0.5
SHARD_COUNT = 40


def build_mixture_profiles(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `n_tokens` and `topic` per document, with its original columns in `row`."""
    profile = word_profile(documents.sparkSession, F.col("text")).alias("profile")
    profiled = documents.select(F.struct("*").alias("row"), profile)
    return profiled.select("row.doc_id", "row.source", "row.lang", "profile.*", "row")


def write_balanced_shards(
    documents: DataFrame, path: str | None = None
) -> ShardedCorpus:
    """Hash-partition documents by source into SHARD_COUNT shards, then rebalance with minimal data movement.

    Files are written to `path`, or by default to a new directory under the cluster's shared scratch directory.
    """
    source_shard = F.pmod(F.xxhash64("source"), F.lit(SHARD_COUNT))
    corpus = write_shards(
        documents,
        source_shard,
        path or make_scratch_path(documents.sparkSession, "shards"),
    )
    return reshard(corpus, [1] * SHARD_COUNT)
