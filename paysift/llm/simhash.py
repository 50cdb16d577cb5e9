"""Near-duplicate detection with SimHash. Texts are read once; then only ids and 64-bit fingerprints are shuffled."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from paysift.llm.pigeonring import BUCKET_SIZE, find_spanning_edges
from paysift.llm.tasks import make_text_udf
from paysift.llm.words import as_bytes
from paysift.operators.distributed.lookups import Lookup
from paysift.operators.graph.components import find_connected_components
from paysift.sources.scratch import ScratchTable, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Small enough that the 16-bit counters cannot overflow.
_SHINGLE_BATCH_SIZE = 50_000


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. They are deduplicated before the
    search, so a group of exact duplicates costs the same as one document. Null, empty and blank texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved, and columns other than `doc_id`
    and `text` are ignored.
    """
    fingerprint = simhash(documents.sparkSession, F.col("text"), shingle_words)
    fingerprints = materialize(
        documents.select("doc_id", fingerprint.alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance, bucket_size)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`."""
    members = _find_duplicate_fingerprints(fingerprints, max_distance, bucket_size)
    groups = members.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("size")
    )
    labelled = Lookup.store(groups, "group", "size").attach_to(
        members, spread_by="fingerprint"
    )
    components = Lookup.store(
        labelled.select("fingerprint", "copies", "component_id"),
        "fingerprint",
        "copies",
    )
    return components.attach_to(fingerprints, spread_by="doc_id").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Grouping depends only on the text, so dissimilar
    texts are kept even if their ids are equal or null. Exact duplicate rows are reduced to one.

    The texts are not shuffled if there are no duplicate rows and the materialized list of rows to drop is small
    enough for Spark to broadcast. Otherwise they are shuffled once.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    fingerprint = simhash(documents.sparkSession, F.col("text"), shingle_words).alias(
        "fingerprint"
    )
    key_counts = (
        documents.select(key, fingerprint).groupBy("key", "fingerprint").count()
    )
    distinct_keys = ScratchTable(key_counts, repeated=F.count_if(F.col("count") > 1))

    df = documents.select(key, F.struct("*").alias("row"))
    if distinct_keys.measures["repeated"]:
        # Spark also applies the window limit map-side, so a heavily duplicated row does not cause skew.
        dedup_window = Window.partitionBy("key").orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
        df = df.withColumn("turn", F.row_number().over(dedup_window)).filter("turn = 1")
    return df.join(
        _find_duplicates_to_drop(distinct_keys.rows, max_distance), "key", "left_anti"
    ).select("row.*")


def simhash(
    spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of the XXH64 hashes of its word shingles.

    Every occurrence of a shingle counts. Words are split on ASCII whitespace, and only A to Z are lowercased. A text
    with fewer than `shingle_words` words is treated as one shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in as_bytes(texts)],
            pa.int64(),
        )

    return make_text_udf(spark, compute_fingerprints, "bigint")(text)


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Materialize the fingerprints in multi-row groups, with their `first_id`, `copies` and `group` label."""
    aggregates = (F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(*aggregates))
    edges = materialize(find_spanning_edges(distinct, max_distance, bucket_size))
    components = find_connected_components(edges).selectExpr(
        "account AS fingerprint", "group"
    )
    return materialize(
        distinct.join(components, "fingerprint", "left")
        .filter("group IS NOT NULL OR copies > 1")
        .withColumn("group", F.coalesce("group", "fingerprint"))
    )


def _find_duplicates_to_drop(distinct_keys: DataFrame, max_distance: int) -> DataFrame:
    """Given distinct keys and their fingerprints, materialize all but the first key of each near-duplicate group."""
    fingerprints = distinct_keys.select("key", "key.doc_id", "fingerprint")
    groups = Lookup.measure(
        _find_duplicate_fingerprints(fingerprints, max_distance, BUCKET_SIZE),
        "fingerprint",
        "copies",
    )
    members = groups.attach_to(fingerprints, spread_by="key").filter(
        "group IS NOT NULL"
    )
    canonical_keys = members.groupBy("group").agg(
        F.min(F.struct(F.isnull("doc_id"), "key"))["key"].alias("key")
    )
    return materialize(members.select("key").join(canonical_keys, "key", "left_anti"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start : start + _SHINGLE_BATCH_SIZE]
                for start in range(offset, offset + width)
            )
        )
        hashes = b"".join(
            map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )
