"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative jobs truncate their lineage by writing Parquet there. A materialized table survives executor
loss, supports column pruning and gives the optimizer accurate size statistics, so each iteration
chooses between a broadcast join and a shuffle join based on actual data size.
"""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paysift.sources.files import Location

BROADCAST_ROW_LIMIT = 10_000

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 2_000_000

_tables_in_scope: ContextVar[list["ScratchTable"]] = ContextVar("tables_in_scope")
_log = logging.getLogger(__name__)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(_get_local_temp_dir().name)
    return sc.getCheckpointDir()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a cached temporary directory that is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="paysift-", ignore_cleanup_errors=True)


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_dir(spark).rstrip('/')}/paysift-{app_id}/{label}-{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized as Parquet in a new scratch directory.

    `count` and the aggregates in `measures` are observed during the write, avoiding a second scan.
    """

    def __init__(self, rows: DataFrame, **measures: Column):
        spark = rows.sparkSession
        self._folder = Location(spark, make_scratch_path(spark, "scratch"))
        _tables_in_scope.get([]).append(self)
        observation = Observation()
        measure_columns = [measure.alias(name) for name, measure in measures.items()]
        rows.observe(
            observation, F.expr("count(1) AS row_count"), *measure_columns
        ).write.parquet(self._folder.path)
        self.measures: dict = observation.get
        self.count: int = self.measures["row_count"]
        self.rows: DataFrame = spark.read.schema(rows.schema).parquet(self._folder.path)
        _log.debug("Wrote %s: %s", self._folder.path, self.measures)

    def broadcast_if_few(self) -> DataFrame:
        """Return the rows, with a broadcast join hint if the row count is at most BROADCAST_ROW_LIMIT."""
        return (
            F.broadcast(self.rows) if self.count <= BROADCAST_ROW_LIMIT else self.rows
        )

    def replace(self, rows: DataFrame, **measures: Column) -> "ScratchTable":
        """Materialize the next iteration's rows, which may derive from this table, then delete this table."""
        next_table = ScratchTable(rows, **measures)
        self.discard()
        return next_table

    def discard(self) -> None:
        """Delete this table's directory. Its rows cannot be read afterwards."""
        file_system, path = self._folder.resolve()
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table so that downstream steps can reuse them without recomputation."""
    return ScratchTable(rows).rows


def read_scratch_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read tables with the same schema in a single scan, which needs fewer tasks than a union of scans."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table._folder.path for table in tables)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a block or decorated function when it exits.

    Use this when the results are persisted elsewhere. Scratch tables created outside any scope are
    retained, like Spark's own checkpoints, since a DataFrame returned to the caller may still read them.
    """
    tables: list[ScratchTable] = []
    token = _tables_in_scope.set(tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for table in tables:
            table.discard()


def store_result(query_fn: Callable[..., DataFrame], *args, **kwargs) -> ScratchTable:
    """Call `query_fn`, materialize its result and delete the intermediate scratch tables it created."""
    outer_tables = _tables_in_scope.get([])
    with scratch_scope():
        result = ScratchTable(query_fn(*args, **kwargs))
        _tables_in_scope.get().remove(result)
    outer_tables.append(result)
    return result


def without_leftovers(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to materialize its result and clean up intermediate tables via `store_result`."""

    @wraps(query)
    def wrapper(*args, **kwargs) -> DataFrame:
        return store_result(query, *args, **kwargs).rows

    return wrapper


def task_count(
    spark: SparkSession, row_count: int, min_rows: int = _MIN_ROWS_PER_TASK
) -> int:
    """Choose a partition count for a repeatedly scanned table, maximizing parallelism without tiny partitions."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(1, target_parallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK))
