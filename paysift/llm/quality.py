"""Quality rules: fixed base rules, then robust multivariate outliers per language and source.

Everything is built from SQL functions. Texts are measured in one pass, each within its own row, and only their
statistics are stored and shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    with_mahalanobis_distance,
)
from paysift.operators.distributed.lookups import Lookup
from paysift.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each statistic, transformed to be roughly normal, with the smallest spread that a fit may give it.
# The shares of repeats are damped, since one repeated line says little about a short text.
FEATURES = {
    "ln(n_words)": 0.7,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(least(n_symbols / n_words, 4))": 0.08,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / (n_lines + 10))": 0.12,
    "sqrt(n_repeat_words / (n_words + 50))": 0.12,
}


def evaluate_quality(
    documents: DataFrame,
    support: float = 0.75,
    false_alarm_rate: float = 1e-4,
    min_pool_size: int = 30,
) -> DataFrame:
    """Per row: `doc_id`, the COUNTS of `text_statistics`, `base_failed`, `kept` and the Mahalanobis `distance`.

    A text fails the base rules if it has under 50 words, or over half of them lie in repeats. The others are held
    against the MCD fit of their `lang` and `source`, and rejected beyond the distance that normal data exceed at
    `false_alarm_rate`. Texts with equal statistics count once in a fit, so copies cannot become the norm.

    A null language or source is a group like any other. A source with fewer than `min_pool_size` different texts
    takes the fit of its whole language; where even that has fewer, the distance is null and the base rules decide.
    A null text has no words. Repeated rows come back repeated, and other columns are ignored.
    """
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    keys = {
        "language": F.struct("lang"),
        "origin": F.struct("lang", "source", F.lit(0)),
    }
    keyed = documents.select(
        "doc_id",
        "text",
        *(F.xxhash64(F.to_json(key)).alias(name) for name, key in keys.items()),
    )
    coordinates = {
        f"x{i}": F.when(~base_failed, F.expr(feature))
        for i, feature in enumerate(FEATURES)
    }
    measured = materialize(compute_text_statistics(keyed)).withColumns(
        coordinates | {"base_failed": base_failed}
    )

    points = materialize(
        measured.filter(~F.col("base_failed")).select(*keys, *coordinates).distinct()
    )
    sizes = Lookup.store(
        points.groupBy("origin").agg(F.count("*").alias("texts")), "origin", "texts"
    )
    pool = (
        F.when(F.col("texts") >= min_pool_size, F.col("origin"))
        .otherwise(F.col("language"))
        .alias("pool")
    )
    both_pools = F.explode(F.array(pool, "language")).alias("pool")
    pooled = materialize(
        sizes.attach_to(points, spread_by="x1")
        .select(both_pools, *coordinates)
        .distinct()
    )
    fits = fit_mcd(pooled, list(FEATURES.values()), support)

    judged = with_mahalanobis_distance(
        sizes.attach_to(measured, "doc_id").select("*", pool),
        fits,
        len(FEATURES),
        "doc_id",
    )
    squared = F.when(F.col("points") >= min_pool_size, F.col("squared_distance"))
    is_outlier = F.coalesce(
        squared > chi_square_quantile(1 - false_alarm_rate, len(FEATURES)), F.lit(False)
    )
    kept = (~F.col("base_failed") & ~is_outlier).alias("kept")
    return judged.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        kept,
        F.round(F.sqrt(squared), 4).alias("distance"),
    )


def compute_text_statistics(rows: DataFrame) -> DataFrame:
    """Replace `text` by its statistics. Words lie between ASCII white space, and lines count if they have a word.

    * `n_words`, `word_chars` and `n_lines`; `n_capitals`; `n_symbols`, the characters among `#*$%&|<>`
    * `n_dup_lines`: lines that equal an earlier line
    * `n_repeat_words`: words inside any window of three words that occurs twice or more
    """
    parts = rows.select(
        F.struct(*rows.drop("text")).alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parts = parts.withColumns(
        {
            "words": F.array_remove(F.split("text", r"[\x20\x09-\x0D]"), ""),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
            ),
        }
    )
    # Sorting puts equal windows side by side, which takes n log n steps where a search for each would take n².
    windows = """sort_array(transform(
        arrays_zip(slice(words, 1, greatest(size(words) - 2, 0)), slice(words, 2, greatest(size(words) - 2, 0)),
                   slice(words, 3, size(words))),
        (window, place) -> struct(xxhash64(window) AS key, place)))"""
    repeats = """sort_array(filter(windows, (window, rank) ->
        window.key IN (get(windows, rank - 1).key, get(windows, rank + 1).key)).place)"""
    newly_covered = (
        "transform(repeats, (place, rank) -> least(3, place - get(repeats, rank - 1)))"
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
    }
    return (
        parts.withColumn("windows", F.expr(windows))
        .withColumn("repeats", F.expr(repeats))
        .selectExpr(
            "row.*", *(f"bigint({count}) AS {name}" for name, count in counts.items())
        )
    )
