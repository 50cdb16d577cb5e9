"""Test that resharding preserves rows, minimises data movement and rewrites only affected files."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from paysift.llm import queries
from paysift.llm.corpus import read_documents
from paysift.llm.sharding import ShardedCorpus, plan_transfers, reshard, write_shards
from paysift.sources.files import Location
from tests.llm.texts import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows_equal

# Each row is 100 bytes. Shard 0 holds 60 rows, shard 1 holds 10, and shards 2 and 3 hold 25 each.
EQUAL_SIZE_DOCS = [make_document(i, "x" * 84) for i in range(120)]
OLD_SHARD_EXPR = "CASE WHEN doc_id < 60 THEN 0 WHEN doc_id < 70 THEN 1 WHEN doc_id < 95 THEN 2 ELSE 3 END"


@pytest.fixture
def corpus(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    return write_shards(
        create_documents_df(spark, EQUAL_SIZE_DOCS),
        F.expr(OLD_SHARD_EXPR),
        str(tmp_path / "my shards"),
    )


def validate_and_get_shard_sizes(rows) -> dict[int, int]:
    """Assert that each shard's slots and offsets are contiguous and return the shard sizes in bytes."""
    rows_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        offsets = accumulate((row["size"] for row in shard_rows[:-1]), initial=0)
        assert [(row.slot, row.byte_offset) for row in shard_rows] == list(
            enumerate(offsets)
        )
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_reshard_moves_only_excess_rows_and_rewrites_only_affected_files(spark, corpus):
    original_rows = {row.doc_id: row for row in corpus.read().collect()}
    reshard(corpus, [50, 45, 25])
    resharded = ShardedCorpus.open(spark, corpus.folder.path)
    rows = resharded.read().collect()

    assert validate_and_get_shard_sizes(rows) == {0: 5_000, 1: 4_500, 2: 2_500}
    move_counts = Counter(
        (original_rows[row.doc_id].shard, row.shard)
        for row in rows
        if row != original_rows[row.doc_id]
    )
    assert move_counts == {(0, 1): 10, (3, 1): 25}
    rewritten_files = set(corpus.files) - set(resharded.files)
    assert rewritten_files == {
        file for file in corpus.files if file.shard == 3 or file.end_slot > 50
    }
    assert {file.shard for file in set(corpus.files) - rewritten_files} == {0, 1, 2}
    assert reshard(resharded, [50, 45, 25]) == resharded


def test_transfer_plan_has_minimum_total_cost(corpus):
    # Shard 0 is the cheaper source for both destinations, but shard 3's only cheap destination is shard 1.
    costs = {(0, 1): 1, (0, 2): 2, (3, 1): 2, (3, 2): 9}
    transfers = plan_transfers(
        corpus, [40, 40, 40], lambda source, destination: costs[source, destination]
    )
    assert {transfer[:2]: transfer.end - transfer.start for transfer in transfers} == {
        (0, 1): 500,
        (0, 2): 1_500,
        (3, 1): 2_500,
    }
    with pytest.raises(ValueError, match="capacities"):
        plan_transfers(corpus, [0, 0])


def test_failure_before_manifest_write_preserves_old_layout(spark, corpus, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Location, "write_text", raise_interrupted)
        reshard(corpus, [1] * 6)
    reopened = ShardedCorpus.open(spark, corpus.folder.path)
    assert reopened == corpus
    assert validate_and_get_shard_sizes(
        reshard(reopened, [1] * 6).read().collect()
    ) == dict.fromkeys(range(6), 2_000)


def test_edge_case_rows_round_trip_with_placement_independent_of_file_size(
    spark, configure, tmp_path
):
    rows = make_edge_case_documents() + [
        make_document(i, make_prose(i, 900)) for i in range(150)
    ]
    documents = create_documents_df(
        spark, rows, ("row", "part", "draw", "start", "shard", "slot")
    )
    layouts = []
    for file_bytes in ("300k", "64m"):
        configure({"spark.sql.files.maxPartitionBytes": file_bytes})
        sharded_corpus = write_shards(
            documents, F.pmod("doc_id", F.lit(2)), str(tmp_path / file_bytes)
        )
        layouts.append(reshard(sharded_corpus, [1, 1, 1]).read().collect())
    assert_rows_equal(*layouts)
    assert_rows_equal(
        [row[:9] for row in layouts[0]], [(*row, *["extra"] * 4) for row in rows]
    )
    assert sum(validate_and_get_shard_sizes(layouts[0]).values()) == sum(
        len((row[1] or "").encode()) + 16 for row in rows
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_shards_leave_shards_empty(spark, tmp_path, count):
    sharded_corpus = write_shards(
        create_documents_df(spark, EQUAL_SIZE_DOCS[:count]), F.lit(9), str(tmp_path)
    )
    sizes = validate_and_get_shard_sizes(
        reshard(sharded_corpus, [1] * 8).read().collect()
    )
    assert list(sizes.values()) == [100] * count and set(sizes) <= set(range(8))


def test_query_produces_40_balanced_shards(spark, larger_sample_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_documents(spark, larger_sample_dir).collect()
    }
    rows = queries.shard_placement(spark, larger_sample_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    mean_shard_size = sum(row["size"] for row in rows) / 40
    max_row_size = max(row["size"] for row in rows)
    for shard in range(40):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row["size"] for row in shard_rows) - mean_shard_size)
            <= max_row_size
        )
