"""Helpers for running NumPy in Spark tasks: code shipping, size-limited text batches, and bounded sampling."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from paysift.functions.numbers import hash_to_uniform
from paysift.session import changed_settings
from paysift.sources.files import Location
from paysift.sources.scratch import make_scratch_path

SLICE_BYTES = 2**20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor, including those that start later."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("paysift"), "paysift"):
            archive.writestr(name, source)
    target = Location(spark, make_scratch_path(spark, "library") + ".zip")
    target.write_bytes(buffer.getvalue())
    file_system, path = target.resolve()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
    _contexts_with_package.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on about 1 MB of whole texts at a time, passing nulls as empty strings."""
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[start:end].fill_null(""))
                for start, end in _get_slice_ranges(texts, SLICE_BYTES)
            ]
        )

    # Mark the UDF nondeterministic, or the optimizer would evaluate it once for a filter and again for the output.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors, then apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `column`, not counting its last row."""
    for batch in batches:
        for start, end in _get_slice_ranges(batch[column], max_bytes):
            yield batch[start:end]


def hash_document_to_uniform(content: Column, seed: int) -> Column:
    """Apply `hash_to_uniform` to `doc_id`, falling back to `content` so that null ids do not all get the same value."""
    doc_id = F.col("doc_id")
    return F.when(doc_id.isNull(), hash_to_uniform(content, seed)).otherwise(
        hash_to_uniform(doc_id, seed)
    )


def sample_documents(documents: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample about `sample_size` documents by hash, without a shuffle. Return all if there are at most that many."""
    return documents.filter(
        hash_document_to_uniform(F.col("text"), seed)
        < sample_size / max(documents.count(), 1)
    )


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes each job's shuffle files as it ends. Use for materialized results."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _get_slice_ranges(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(lengths) - lengths) // max_bytes
    boundaries = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return zip([0, *boundaries], [*boundaries, len(values)])


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
