"""Language identification by cross-parsing entropy.

Each language has an *exemplar*, a reference text sampled from its labelled documents. A document is greedily parsed
into the longest phrases found in the exemplar. The phrase count times the log of the exemplar length estimates the
cross-entropy, and the language with the lowest estimate is predicted. Case, digits and punctuation are ignored.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.arrays import lengths_to_offsets, to_padded_rows
from paysift.llm.suffix_automaton import PADDING, PhraseCounter
from paysift.llm.tasks import make_text_udf
from paysift.llm.words import as_bytes

UNDETERMINED = "und"
MIN_SCORE = 0.6
# Block size for vectorised parsing. A block boundary ends the current phrase for every language.
BLOCK_BYTES = 256

_PASSAGE_CHARS = 256


@dataclass
class LanguageModel:
    """Language classifier backed by one normalised exemplar per language."""

    exemplars: dict[str, bytes]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred` and `score` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.exemplars:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            phrase_counts = self.normalised_phrases(texts)[:, has_letter]
            languages[has_letter] = np.array(list(self.exemplars), object)[
                phrase_counts.argmin(axis=0)
            ]
            scores[has_letter] = 1 / np.exp(
                phrase_counts.min(axis=0) - phrase_counts
            ).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    def normalised_phrases(self, texts: pa.Array) -> np.ndarray:
        """Return phrase counts per language and text, normalised to the length of the longest exemplar."""
        normalized_texts = _normalize_texts(texts)
        text_bytes = np.frombuffer(b"".join(normalized_texts), np.uint8)
        blocks, block_offsets = to_padded_rows(
            text_bytes,
            lengths_to_offsets([len(text) for text in normalized_texts]),
            BLOCK_BYTES,
            PADDING,
        )
        blocks = np.ascontiguousarray(blocks.T)
        phrase_counts = np.array(
            [
                np.diff(lengths_to_offsets(counter.count(blocks))[block_offsets])
                for counter in self._counters
            ]
        )
        bits_per_phrase = np.log2(
            [[len(exemplar) + 1] for exemplar in self.exemplars.values()]
        )
        return phrase_counts * bits_per_phrase / bits_per_phrase.max()

    @cached_property
    def _counters(self) -> list[PhraseCounter]:
        return [PhraseCounter(exemplar) for exemplar in self.exemplars.values()]


def train_language_model(
    labelled_df: DataFrame, sample_size: int = 192, max_passages: int = 4096
) -> LanguageModel:
    """Sample an exemplar for each `lang` from rows of `doc_id`, `text` and `lang`.

    An exemplar holds up to `sample_size` passages of 256 characters, from as many different documents as possible.
    Each passage uses about 50 KB of automaton memory per Python worker, so the total is capped at `max_passages`,
    split evenly across languages. Rows with no language or no letters are ignored, and passages are deduplicated.
    """
    valid_df = labelled_df.select("doc_id", "text", "lang").filter(
        F.col("lang") != UNDETERMINED
    )
    passages_per_language = min(
        sample_size, max_passages // max(valid_df.select("lang").distinct().count(), 1)
    )
    if passages_per_language < 1:
        raise ValueError(
            f"The labels name more languages than max_passages={max_passages} can cover."
        )

    def limit_per_language(df: DataFrame, *order_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
        return df.withColumn("place", row_number).filter(
            F.col("place") <= passages_per_language
        )

    # Hash the text when the id is null. Otherwise those rows would share a sampling key and be selected together.
    sample_key = F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text")))
    valid_df = valid_df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", sample_key
    )
    sampled_keys_df = F.broadcast(
        limit_per_language(valid_df.select("lang", "draw"), "draw")
    )
    chunks = F.regexp_extract_all(
        F.make_valid_utf8("text"), F.lit(rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARS - 1}}}"), 0
    )
    hashed_chunks = F.transform(
        chunks, lambda chunk: F.struct(F.xxhash64(chunk), chunk.alias("passage"))
    )
    candidates_df = (
        valid_df.join(sampled_keys_df, ["lang", "draw"], "left_semi")
        .select(
            "lang",
            F.posexplode(
                F.slice(F.sort_array(hashed_chunks), 1, sample_size)["passage"]
            ).alias("turn", "passage"),
        )
        .groupBy("lang", "passage")
        .agg(F.min("turn").alias("turn"))
    )
    passages_by_language: dict[str, list[str]] = {}
    for row in sorted(
        limit_per_language(candidates_df, "turn", F.xxhash64("passage"))
        .select("lang", "place", "passage")
        .collect()
    ):
        passages_by_language.setdefault(row.lang, []).append(row.passage)
    texts = pa.array(
        [" ".join(passages) for passages in passages_by_language.values()], pa.string()
    )
    return LanguageModel(dict(zip(passages_by_language, _normalize_texts(texts))))


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` columns, computed from the full `text` alone in one pass without a shuffle.

    The score is the predicted language's softmax probability over the negated normalised phrase counts. It is 0.5
    for a two-way tie, which resolves to the first language, and near 1 for a margin of several phrases. The result
    is `und` with score 0 if the text is null or has no letters, or if the model has no languages. All rows are
    preserved, including duplicates, and existing `lang_pred` and `score` columns are overwritten.
    """
    predictions_df = documents_df.withColumn(
        "lang_pred", _build_prediction_column(documents_df, model)
    )
    return predictions_df.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    documents_df: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose `identify_languages` score exceeds `min_score`, unchanged. This excludes `und` rows."""
    return documents_df.filter(
        _build_prediction_column(documents_df, model)["score"] > min_score
    )


def _build_prediction_column(documents_df: DataFrame, model: LanguageModel) -> Column:
    spark = documents_df.sparkSession
    # Broadcast only the exemplars; each worker builds the automata once.
    broadcast_model = spark.sparkContext.broadcast(LanguageModel(model.exemplars))
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return predict_udf(F.make_valid_utf8("text"))


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse runs of anything other than letters and combining marks to one space."""
    return as_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
        )
    )
