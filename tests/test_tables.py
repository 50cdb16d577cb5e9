"""Test persistent and scratch tables."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paysift.concurrency import run_concurrently
from paysift.sources import scratch, tables
from paysift.sources.files import Location
from paysift.sources.scratch import (
    ScratchTable,
    scratch_scope,
    get_scratch_dir,
    without_leftovers,
)
from paysift.sources.tables import BatchTable, UpsertTable, publish, read_published
from tests.support import assert_rows_equal, table

COUNTS_SCHEMA = "key string, n bigint"


def create_failing_df(spark):
    return spark.range(4, numPartitions=4).select(
        F.lit("a").alias("key"), F.expr("1 DIV (3 - id)").alias("n")
    )


def test_publish_overwrites_table_only_on_success(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish(table(spark, [("a", 1)], COUNTS_SCHEMA), str(tmp_path))
    publish(table(spark, [("b", 2)], COUNTS_SCHEMA), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(create_failing_df(spark), str(tmp_path))
    assert_rows_equal(read_published(spark, str(tmp_path)), [("b", 2)])


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, partition_by=["key"])
    assert_rows_equal(batch_table.read(), [])
    with pytest.raises(PySparkException):
        batch_table.append("first", create_failing_df(spark))
    batch_table.append("first", table(spark, [("a", 1), (None, 2)], COUNTS_SCHEMA))
    batch_table.append("first", table(spark, [("z", 9)], COUNTS_SCHEMA))
    assert_rows_equal(batch_table.read_batch("first"), [("a", 1), (None, 2)])
    batch_table.append("empty", table(spark, [], COUNTS_SCHEMA))
    batch_table.append("second", table(spark, [("a", 3)], COUNTS_SCHEMA))
    assert batch_table.batch_names() == ["first", "empty", "second"]
    assert_rows_equal(batch_table.read(), [("a", 1), (None, 2), ("a", 3)])
    assert_rows_equal(batch_table.read(without="first"), [("a", 3)])


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        BatchTable(spark, str(tmp_path), COUNTS_SCHEMA).append(
            "../other", table(spark, [], COUNTS_SCHEMA)
        )


def test_upserts_merge_by_key_before_and_after_compaction(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, keys=["key"])

    def merge_batch(name, rows):
        upsert_table.merge(
            name,
            table(spark, rows, COUNTS_SCHEMA),
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        )

    merge_batch("one", [("a", 1), ("b", 1), (None, 1)])
    merge_batch("two", [("a", 10), (None, 10), ("c", 10)])
    upsert_table.compact()
    merge_batch("two", [("a", 10), (None, 10), ("c", 10)])
    merge_batch("three", [("a", 100)])
    assert_rows_equal(
        upsert_table.read(), [("a", 111), ("b", 1), (None, 11), ("c", 10)]
    )


def test_upsert_table_compacts_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AT_BATCHES", 2)
    upsert_table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, keys=["key"])
    for batch_id in (0, 1, 2, 0):
        upsert_table.upsert(
            str(batch_id),
            table(
                spark, [("all", batch_id), (str(batch_id), batch_id)], COUNTS_SCHEMA
            ).coalesce(1),
        )
    assert_rows_equal(upsert_table.read(), [("all", 2), ("0", 0), ("1", 1), ("2", 2)])
    assert len(upsert_table.read().inputFiles()) == 2


def test_lookup_pushes_down_bucket_filter(spark, tmp_path, capsys):
    upsert_table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, keys=["key"])
    upsert_table.upsert(
        "all", spark.range(5_000).selectExpr("string(id) AS key", "id AS n")
    )
    matched_df = upsert_table.look_up(
        table(spark, [("7",), ("8",), ("absent",)], "key string")
    )
    matched_df.explain("formatted")
    assert "PushedFilters: [In(bucket" in capsys.readouterr().out
    assert_rows_equal(matched_df, [("7", 7), ("8", 8)])


def test_small_file_overwrite_is_atomic(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "summary.json"
    file.write_text("first")
    file.write_text("second")
    with pytest.raises(Py4JError):
        file.write_bytes(None)
    assert file.read_text() == "second"


def test_query_deletes_intermediate_tables_and_keeps_result(spark):
    intermediate_dfs = []

    @without_leftovers
    def query():
        intermediate_dfs.append(ScratchTable(spark.range(3)).rows)
        return intermediate_dfs[0].filter("id > 1")

    with scratch_scope():
        result_df = query()
        assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()
        assert_rows_equal(result_df, [(2,)])
    assert not Location(spark, result_df.inputFiles()[0]).exists()


def test_scratch_scope_deletes_own_tables_across_threads_on_failure(spark):
    def create_scratch_file():
        return Location(
            spark, ScratchTable(spark.range(1, numPartitions=1)).rows.inputFiles()[0]
        )

    existing_file = create_scratch_file()
    with pytest.raises(InterruptedError), scratch_scope():
        scoped_files = [
            create_scratch_file(),
            run_concurrently(spark, {"other thread": create_scratch_file})[
                "other thread"
            ],
        ]
        assert all(file.exists() for file in scoped_files)
        raise InterruptedError
    assert [
        file.exists() for file in (existing_file, *scoped_files, create_scratch_file())
    ] == [True, False, False, True]


def test_scratch_table_writes_to_checkpoint_dir_and_collects_metrics(spark):
    scratch_table = ScratchTable(spark.range(5), total=F.sum("id"))
    assert (scratch_table.count, scratch_table.measures["total"]) == (5, 10)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in scratch_table.rows.inputFiles()
    )
    assert_rows_equal(
        scratch_table.replace(scratch_table.rows.filter("id > 3")).rows, [(4,)]
    )


def test_scratch_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROW_LIMIT", 5)
    small_table = ScratchTable(spark.range(5))
    large_table = ScratchTable(spark.range(6))
    assert small_table.broadcast_if_few() is not small_table.rows
    assert large_table.broadcast_if_few() is large_table.rows


def test_get_scratch_dir_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=fake_sc, conf={}))
