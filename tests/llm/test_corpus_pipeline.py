"""Stage-by-stage pipeline tests, using a corpus that contains rows for each stage to remove."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from paysift.llm import decontamination
from paysift.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA
from paysift.llm.words import split_words
from paysift.sources.scratch import materialize
from tests.llm.texts import (
    SYLLABLES,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    make_prose,
)
from tests.support import to_arrow_table, assert_rows_equal

BENCHMARK_ITEM = make_prose("item", 30)
CLEAN_DOCS = [
    make_document(
        i, make_prose(i, 120, language), language, "hot" if i % 2 else f"source {i % 8}"
    )
    for i, language in enumerate([*SYLLABLES] * 100)
]
DUPLICATE_DOCS = [
    make_document(1_000 + i, CLEAN_DOCS[0][1].replace(" ", "  ")) for i in range(150)
]
CONTAMINATED_DOC = make_document(
    2_000, f"{make_prose('before', 70)} {BENCHMARK_ITEM} {make_prose('after', 70)}"
)


def write_data_dir(path, documents, items) -> str:
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("benchmark", items, BENCHMARK_SCHEMA),
    ):
        pq.write_table(
            to_arrow_table(rows, StructType.fromDDL(schema)), path / f"{name}.parquet"
        )
    return str(path)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows followed by the output rows of each stage."""
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("corpus"), [], [(1, BENCHMARK_ITEM), (None, None)]
    )
    colliding_cols = (
        "row",
        "id",
        "score",
        "lang_pred",
        "leaks",
        "topic",
        "n_tokens",
        "probability",
        "sampled",
        "shard",
    )
    stage_dfs = [
        materialize(
            create_documents_df(
                spark,
                [
                    *CLEAN_DOCS,
                    *DUPLICATE_DOCS,
                    CONTAMINATED_DOC,
                    *make_edge_case_documents(),
                ],
                colliding_cols,
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return [df.collect() for df in stage_dfs]


def collect_ids(rows) -> set:
    return {row[0] for row in rows}


def test_filtering_stages_drop_expected_rows_and_keep_clean_documents(outputs):
    input_rows, lang_filtered, deduplicated, decontaminated = outputs[:4]
    assert not collect_ids(lang_filtered) & {
        row.doc_id for row in input_rows if not any(map(str.isalpha, row.text or ""))
    }
    assert collect_ids(lang_filtered) - collect_ids(deduplicated) == collect_ids(
        DUPLICATE_DOCS
    ) and len(deduplicated) == len(collect_ids(deduplicated))
    assert collect_ids(deduplicated) - collect_ids(decontaminated) == collect_ids(
        [CONTAMINATED_DOC]
    )
    assert collect_ids(decontaminated) >= collect_ids(CLEAN_DOCS) | {None, -1}


def test_retained_rows_are_unchanged_until_sharding(outputs):
    for before, after in zip(outputs[:4], outputs[1:5]):
        assert after[0].__fields__ == before[0].__fields__ and set(after) < set(before)
    assert_rows_equal([row[:5] for row in outputs[5]], [row[:5] for row in outputs[4]])
    assert {row.shard for row in outputs[5]} <= set(range(40))


def test_mixing_downsamples_dominant_source(outputs):
    def get_hot_share(rows) -> float:
        return sum(row.source == "hot" for row in rows) / sum(
            row.doc_id in range(len(CLEAN_DOCS)) for row in rows
        )

    assert get_hot_share(outputs[4]) < get_hot_share(outputs[3]) - 0.05


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    shards_df = corpus_pipeline.run(spark, write_data_dir(tmp_path, [], []))
    assert shards_df.columns[-4:] == ["size", "shard", "slot", "byte_offset"]
    assert_rows_equal(shards_df, [])


def test_decontamination_fits_latent_space_on_all_passages(
    spark, tmp_path, monkeypatch
):
    spaces = []
    original_init = decontamination.BenchmarkIndex.__init__
    monkeypatch.setattr(
        decontamination.BenchmarkIndex,
        "__init__",
        lambda *args: spaces.append(args[2]) or original_init(*args),
    )
    # Synthetic text spanning many passages, each containing unique words.
    text = " ".join(f"common own{i}" for i in range(500))
    corpus_pipeline.decontaminate(
        spark,
        create_documents_df(spark, [make_document(1, text)]),
        write_data_dir(tmp_path, [], []),
    )
    assert spaces[0].rarity(split_words(pa.array([text])).hashes).min() > 0.99
