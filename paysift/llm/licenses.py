"""Licence scanning by digests of normalised text, loosely following the SPDX matching guidelines.

Documents and known licences are normalised the same way and joined on their SHA-256 digests. Each paragraph and line
is looked up in addition to the full text, since a document usually states its licence in a standalone notice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.known_licenses import CATEGORIES
from paysift.sources.scratch import ScratchTable

MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants found in licences to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_RIGHTS_RESERVED = "all rights reserved"
# Matches a copyright notice up to "all rights reserved" or the end of the line.
# Does not match a wrapped sentence whose next line happens to start with "copyright".
_COPYRIGHT_PATTERN = rf"(?:©|\(c\) *\d{{4}}|copyright:? *(?:©|\(c\)|[\d<\[]))[^\n]*?(?={_RIGHTS_RESERVED}|\n|\z)"
_LIST_NUMBER_PATTERN = r"\d{1,2}[.)] "
_LINE_PREFIX_PATTERN = (
    rf"\n[^\p{{L}}\p{{N}}\n]{{0,20}}?(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)


def scan_licenses(documents_df: DataFrame, known_licenses_df: DataFrame) -> DataFrame:
    """Return the matched `licenses`, their most restrictive `category`, `scope` and `text_digest` per `doc_id`.

    `known_licenses_df` has columns `license_id`, `category` and `text`. The scope is `text` if the full text matches
    a licence, in which case paragraph and line matches are ignored, or `part` if only a paragraph or line matches.
    Scope and category are null if nothing matches.

    Null or blank texts get the digest of the empty string and never match. Known licences that share a digest are
    all reported. Rows with the same id are treated as one document and get the minimum of their digests.
    Other columns are ignored.
    """
    known_digests = known_licenses_df.select(
        "license_id",
        "category",
        _compute_digest(_normalize_lines(F.col("text"))).alias("digest"),
    )
    known_digests = ScratchTable(
        known_digests.filter(F.col("digest") != F.sha2(F.lit(""), 256)).distinct()
    )
    lookup_df = (
        F.broadcast(known_digests.rows)
        if known_digests.count <= MAX_BROADCAST_DIGESTS
        else known_digests.rows
    )

    text = F.col("canonical")
    paragraphs = F.when(text.contains("\n\n"), F.split(text, "\n\n")).otherwise(
        F.array()
    )
    segments_df = (
        documents_df.select(
            "doc_id", _normalize_lines(F.col("text")).alias("canonical")
        )
        .select(
            "doc_id",
            F.posexplode(
                F.concat(F.array(text), paragraphs, F.split(text, "\n"))
            ).alias("place", "unit"),
        )
        .select(
            "doc_id",
            (F.col("place") == 0).alias("is_entire"),
            _compute_digest(F.col("unit")).alias("digest"),
        )
    )
    is_match = F.col("license_id").isNotNull()
    is_full_text = F.col("is_entire")
    category_rank = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    license_match = F.when(is_match, F.struct(category_rank, "category", "license_id"))
    matches_df = (
        segments_df.join(lookup_df, "digest", "left")
        .filter(is_match | is_full_text)
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(is_full_text, license_match)).alias("as_text"),
            F.collect_set(license_match).alias("anywhere"),
            F.min(F.when(is_full_text, F.col("digest"))).alias("text_digest"),
        )
    )
    has_full_text_match = F.size("as_text") > 0
    selected_matches = F.when(has_full_text_match, F.col("as_text")).otherwise(
        F.col("anywhere")
    )
    return matches_df.select(
        "doc_id",
        F.sort_array(F.array_distinct(selected_matches["license_id"])).alias(
            "licenses"
        ),
        F.array_max(selected_matches)["category"].alias("category"),
        F.when(has_full_text_match, "text")
        .when(F.size("anywhere") > 0, "part")
        .alias("scope"),
        "text_digest",
    )


def _normalize_lines(text: Column) -> Column:
    """Normalise text to lowercase letters, digits and line breaks, using canonical spellings."""
    lowercased = F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit(""))))
    cleaned = F.replace(
        F.regexp_replace(lowercased, _LINE_PREFIX_PATTERN, "\n"),
        F.lit("&"),
        F.lit(" and "),
    )
    words = F.regexp_extract_all(cleaned, F.lit(r"[\p{L}\p{N}]+|\n"), 0)
    spelling_map = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair)
    )
    normalized_words = F.transform(
        words,
        lambda word: F.when(word.isin(*EQUIVALENT_WORDS), spelling_map[word]).otherwise(
            word
        ),
    )
    return F.concat_ws("", normalized_words)


def _compute_digest(lines: Column) -> Column:
    """Return the SHA-256 digest, ignoring line breaks and any "all rights reserved" that is followed by more text."""
    single_line = F.replace(lines, F.lit("\n"))
    return F.sha2(
        F.regexp_replace(single_line, f"{_RIGHTS_RESERVED.replace(' ', '')}(?=.)", ""),
        256,
    )
