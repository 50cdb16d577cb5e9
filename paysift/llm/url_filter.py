"""URL filtering: host and path rules first, then a logistic regression on hashed character n-grams.

Parsing, rules, features and scores use SQL functions, and MLlib fits the weights, so no Python runs on the
executors. Classification is a single projection of the URL column, with no join or shuffle.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.sources.scratch import ScratchTable

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching `path` as a prefix."""

    host: str
    path: str
    verdict: str


class UrlModel(NamedTuple):
    """Model weights, one per n-gram hash bucket. A URL's distinct buckets form an L2-normalized feature vector."""

    weights: Sequence[float]
    intercept: float


def train_url_model(
    labelled_df: DataFrame,
    num_buckets: int = 2**14,
    regularization: float = 1e-4,
    max_rows: int = 50_000,
) -> UrlModel:
    """Fit the model on `url` and the boolean `blocked` label, with balanced class weights.

    Unlabelled rows are dropped, and the rest are deduplicated by host, path and label, then sampled by hash
    down to `max_rows`. If either class is missing, the model allows every URL.
    """
    distinct_df = (
        labelled_df.select(
            *_extract_host_and_path(), F.col("blocked").cast("double").alias("label")
        )
        .dropna()
        .distinct()
    )
    sample_df = distinct_df.orderBy(F.xxhash64("host", "path"), "label").limit(max_rows)
    examples = ScratchTable(sample_df, blocked=F.count_if(F.col("label") == 1))
    num_blocked = examples.measures["blocked"]
    num_allowed = examples.count - examples.measures["blocked"]
    if not num_blocked or not num_allowed:
        examples.discard()
        return UrlModel([0.0], 0.0)

    train_df = examples.rows.select(
        "label",
        F.when(F.col("label") == 1, 1 / num_blocked)
        .otherwise(1 / num_allowed)
        .alias("weight"),
        _hash_ngrams_to_buckets(num_buckets).cast("array<string>").alias("buckets"),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(num_buckets))), "buckets", "counts"
    )
    features_df = Normalizer(inputCol="counts", outputCol="features").transform(
        vectorizer.transform(train_df)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=regularization, standardization=False, tol=1e-4
    )
    model = estimator.fit(features_df)
    examples.discard()
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the model's `block_probability` to rows with a `url`.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`. Both are empty if
    the URL is null or has no `://`. The longest matching rule applies, with ties broken by rule order. If no rule
    matches, the URL is blocked when its probability exceeds `threshold`.

    All rows are preserved, including duplicates. Existing columns with the five output names are overwritten.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")
    rule_matches = [
        F.when(
            _matches_rule(rule),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    matched_rule = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages.withColumns(dict(zip(("host", "path"), _extract_host_and_path())))
        .withColumn("block_probability", _predict_block_probability(model))
        .withColumns(
            {
                "rule": matched_rule["name"],
                "verdict": F.coalesce(matched_rule["verdict"], model_verdict),
            }
        )
    )


def _extract_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _hash_ngrams_to_buckets(num_buckets: int) -> Column:
    """Hash the host and path n-grams separately and return the distinct bucket indices."""

    def hash_ngrams(part: str, length: int) -> Column:
        # A lookahead extracts overlapping n-grams in one pass; each substring call would rescan from the start.
        padded = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(part), ngram), F.lit(num_buckets))
        )

    return F.array_distinct(
        F.concat(
            *(
                hash_ngrams(part, length)
                for part in ("host", "path")
                for length in NGRAM_LENGTHS
            )
        )
    )


def _predict_block_probability(model: UrlModel) -> Column:
    # The optimizer folds this into one constant array.
    weights = F.split(
        F.lit(",".join(f"{weight:.6g}" for weight in model.weights)), ","
    ).cast("array<double>")
    margin = F.aggregate(
        _hash_ngrams_to_buckets(len(model.weights)),
        F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("size")),
        lambda acc, bucket: F.struct(
            (acc["sum"] + weights[bucket]).alias("sum"), (acc["size"] + 1).alias("size")
        ),
        lambda acc: model.intercept
        + acc["sum"] / F.sqrt(F.greatest(acc["size"], F.lit(1))),
    )
    return F.round(1 / (1 + F.exp(-margin)), 6)
