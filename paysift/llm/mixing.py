"""Sample a corpus to target mixture weights using iterative proportional fitting (raking).

Tokens are summed per cell, a combination of source, language and topic or of any other columns. Raking assigns each
cell a sampling probability such that the expected token counts match every target marginal. Document texts are not
shuffled unless the cell table is too large to broadcast.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.numbers import zero_if_null
from paysift.llm.arrays import hash_to_bucket, offsets_to_segment_ids
from paysift.llm.raking import TOLERANCE, Target, rake_in_memory, rake_on_cluster
from paysift.llm.tasks import hash_document_to_uniform, make_text_udf
from paysift.llm.words import split_words
from paysift.operators.distributed.lookups import Lookup
from paysift.sources.scratch import ScratchTable

_CONTENT_WORD_CHARS = 5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities for a corpus.

    `cells` maps each `cell`, a JSON object of its values in `columns`, to its `n_documents` and `probability`.
    `deviation` is the largest difference between a marginal and its target, as a fraction of the token budget.
    """

    columns: tuple[str, ...]
    cells: Lookup
    deviation: float


def fit_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    max_sweeps: int = 500,
    cells_in_memory: int = 200_000,
) -> Mixture:
    """Fit sampling probabilities that retain `token_share` of all `n_tokens` and match the per-column `targets`.

    Null is treated as a regular value, and values missing from explicit weights are never sampled. A value with too
    few tokens for its target is kept in full, and the shortfall is redistributed proportionally. Null or negative
    token counts are treated as zero. If empty cells make the targets infeasible, or raking does not converge within
    `max_sweeps`, the fit matches the last column's target and logs the deviation. Up to `cells_in_memory` cells are
    raked in memory; larger inputs use distributed DataFrame passes that give the same probabilities.
    """
    if not targets or not 0 < token_share <= 1 or max_sweeps < 1:
        raise ValueError(
            "A mixture needs a target, a token_share above 0 and at most 1, and at least one sweep."
        )
    weights = (
        weight
        for target in targets.values()
        if isinstance(target, Mapping)
        for weight in target.values()
    )
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Target weights must be finite and not negative.")

    aliases = {f"value{margin}": name for margin, name in enumerate(targets)}
    sums = documents.groupBy(*targets).agg(
        F.count("*"), F.sum(F.greatest("n_tokens", F.lit(0))).cast("double")
    )
    totals = ScratchTable(
        sums.toDF(*aliases, "n_documents", "n_tokens"),
        tokens=zero_if_null(F.sum("n_tokens")),
    )
    rake = rake_in_memory if totals.count <= cells_in_memory else rake_on_cluster
    raked, deviation = rake(
        totals.rows,
        list(targets.values()),
        token_share * totals.measures["tokens"],
        max_sweeps,
    )
    totals.discard()
    if deviation > 1000 * TOLERANCE:
        _log.warning(
            "The targets cannot all be met; a marginal is off by %.2f%% of the tokens.",
            100 * deviation,
        )
    cell_key = _build_cell_key(
        [F.col(alias).alias(name) for alias, name in aliases.items()]
    )
    cells = Lookup.store(
        raked.select(cell_key, "n_documents", "probability"), "cell", "n_documents"
    )
    return Mixture(tuple(targets), cells, deviation)


def sample_mixture(documents: DataFrame, mixture: Mixture, seed: int = 3) -> DataFrame:
    """Add `probability` and `sampled` columns, using a random draw that depends only on `doc_id` and the seed.

    Rows without an ID are hashed on all their columns. No rows are dropped, and duplicate rows get the same result.
    Cells not seen during fitting have probability 0. Existing `probability` and `sampled` columns are overwritten.
    """
    row = F.struct("*")
    probability = zero_if_null("probability")
    keyed = documents.drop("probability", "sampled").select(
        row.alias("row"),
        _build_cell_key(mixture.columns),
        hash_document_to_uniform(F.to_json(row), seed).alias("draw"),
    )
    weighted = mixture.cells.attach_to(keyed, spread_by="draw")
    return weighted.select(
        "row.*",
        probability.alias("probability"),
        (F.col("draw") < probability).alias("sampled"),
    )


def word_profile(spark: SparkSession, text: Column, topic_bits: int = 3) -> Column:
    """Derive `n_tokens` and `topic` for a corpus that lacks these columns.

    Each word counts as one token. Words are hashed into 2 ** topic_bits buckets, and the topic is the bucket with
    the most of a text's longer words (the first on a tie), so texts dominated by the same words share a topic.
    """

    def compute_profile(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        bin_ids = offsets_to_segment_ids(words.bounds) << topic_bits | hash_to_bucket(
            words.hashes, topic_bits
        )
        bucket_counts = np.bincount(
            bin_ids[words.lengths >= _CONTENT_WORD_CHARS],
            minlength=len(texts) << topic_bits,
        )
        topics = (
            bucket_counts.reshape(-1, 2**topic_bits).argmax(axis=1).astype(np.int32)
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), topics], ["n_tokens", "topic"]
        )

    return make_text_udf(spark, compute_profile, "n_tokens bigint, topic int")(text)


def _build_cell_key(columns: Sequence[Column | str]) -> Column:
    return F.to_json(F.struct(*columns)).alias("cell")
