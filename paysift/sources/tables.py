"""Parquet tables with atomic commits, so failed or retried jobs cannot corrupt them.

Every write goes to a hidden staging directory that is renamed on completion, so readers never see a
partial write. Writes never delete existing data. Like Structured Streaming checkpoints, a table supports
one writer at a time and requires a file system with atomic directory renames.
"""

import logging
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from paysift.sources.files import Location

_VERSION_PATTERN = re.compile(r"v(\d+)")
_BATCH_PATTERN = re.compile(r"batch=(\d+)_([\w.-]+)", re.ASCII)
_COMPACTED_PREFIX = "compacted-"
# An upsert table is compacted whenever its readers would have to merge this many batches.
COMPACT_AT_BATCHES = 64
_KEY_BUCKETS = 4096

_log = logging.getLogger(__name__)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as the next version of the table at `path` and return a DataFrame that reads that version."""
    table_dir = Location(rows.sparkSession, path)
    version_dir = (
        table_dir / f"v{_get_max_sequence_number(table_dir, _VERSION_PATTERN) + 1:06d}"
    )
    _commit(rows, table_dir, version_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(version_dir.path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of the table at `path`."""
    table_dir = Location(spark, path)
    latest_version = _get_max_sequence_number(table_dir, _VERSION_PATTERN)
    if latest_version == 0:
        raise FileNotFoundError(f"No table has been published at {path}.")
    return spark.read.parquet((table_dir / f"v{latest_version:06d}").path)


def get_published_versions(base_dir: Location) -> dict[str, int]:
    """Return the latest version number of each table published directly under `base_dir`."""
    return {
        name: version
        for name in base_dir.child_names()
        if (version := _get_max_sequence_number(base_dir / name, _VERSION_PATTERN))
    }


class BatchTable:
    """An append-only table with a fixed schema. Appends are idempotent by batch name, so retries are safe."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self._folder = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)

    def batch_names(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(self._batch_folders())

    def append(self, name: str, rows: DataFrame) -> None:
        """Append a batch, unless one with the same name has already been committed."""
        if name in self._batch_folders():
            return
        dir_name = f"batch={_get_max_sequence_number(self._folder, _BATCH_PATTERN) + 1:09d}_{name}"
        if not _BATCH_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_', '.' and '-': {name!r}"
            )
        _commit(
            rows.to(self.schema),
            self._folder,
            self._folder / dir_name,
            self._partition_by,
        )

    def read(self, without: str | None = None) -> DataFrame:
        """Read all batches except `without`, so a replayed batch can see the table as it did on its first attempt."""
        return self.scan([name for name in self.batch_names() if name != without]).drop(
            "batch"
        )

    def read_batch(self, name: str) -> DataFrame:
        """Read a single batch by name."""
        return self.scan([name]).drop("batch")

    def scan(self, names: Sequence[str]) -> DataFrame:
        """Read the named batches with a `batch` column that sorts in commit order."""
        schema = StructType([*self.schema, StructField("batch", StringType())])
        reader = self._folder.spark.read.schema(schema)
        batch_dirs = self._batch_folders()
        if not names:
            return reader.parquet().limit(0)
        rows = reader.option("basePath", self._folder.path).parquet(
            *(batch_dirs[name].path for name in names)
        )
        return rows.select(*schema.names)

    def _batch_folders(self) -> dict[str, Location]:
        matches = filter(
            None, map(_BATCH_PATTERN.fullmatch, self._folder.child_names())
        )
        return {match[2]: self._folder / match[0] for match in matches}


class UpsertTable:
    """A merge-on-read table. Each batch stores only changed rows, and reads return the latest row per key.

    Rows are sorted by the hash bucket of their key, so a lookup can skip the row groups that contain
    none of the requested buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._batches = BatchTable(
            spark,
            path,
            StructType([*self._schema, StructField("bucket", IntegerType())]),
        )
        self._keys = list(keys)

    def has_batch(self, name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return name in self._batches.batch_names()

    def upsert(self, name: str, rows: DataFrame) -> None:
        """Insert or replace rows by key. Idempotent by batch name."""
        if not self.has_batch(name) and len(self._live_batches()) >= COMPACT_AT_BATCHES:
            self.compact()
        self._batches.append(
            name, self._bucketed(rows.to(self._schema)).sortWithinPartitions("bucket")
        )

    def merge(
        self, name: str, updates: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert one update per key, combining it with the existing row via `merge_fn`. Idempotent by batch name."""
        updates = updates.to(self._schema)
        if self._live_batches():
            updates = merge_fn(self.look_up(updates).unionByName(updates))
        self.upsert(name, updates)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows for the given keys. `keys` is evaluated twice, so it should be materialized."""
        live_batches, keys = self._live_batches(), keys.select(*self._keys)
        buckets = self._bucketed(keys).agg(F.collect_set("bucket")).first()[0]
        candidates = self._batches.scan(live_batches).filter(
            f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        matched_rows = candidates.join(
            keys,
            [candidates[key].eqNullSafe(keys[key]) for key in self._keys],
            "left_semi",
        )
        return self._newest(matched_rows, len(live_batches))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        live_batches = self._live_batches()
        return self._newest(self._batches.scan(live_batches), len(live_batches))

    def compact(self) -> None:
        """Write the current snapshot as a single batch, so readers can skip all earlier batches."""
        self._batches.append(
            f"{_COMPACTED_PREFIX}{uuid.uuid4().hex}",
            self._bucketed(self.read()).orderBy("bucket"),
        )

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "bucket", F.pmod(F.hash(*self._keys), F.lit(_KEY_BUCKETS))
        )

    def _live_batches(self) -> list[str]:
        names = self._batches.batch_names()
        return names[
            max(
                (
                    index
                    for index, name in enumerate(names)
                    if name.startswith(_COMPACTED_PREFIX)
                ),
                default=0,
            ) :
        ]

    def _newest(self, rows: DataFrame, batch_count: int) -> DataFrame:
        columns = self._schema.names
        if batch_count > 1:
            value_struct = F.struct(
                *(name for name in columns if name not in self._keys)
            )
            rows = (
                rows.groupBy(*self._keys)
                .agg(F.max_by(value_struct, "batch").alias("newest"))
                .select("*", "newest.*")
            )
        return rows.select(*columns)


def _get_max_sequence_number(table_dir: Location, pattern: re.Pattern) -> int:
    return max(
        (
            int(match[1])
            for match in map(pattern.fullmatch, table_dir.child_names())
            if match
        ),
        default=0,
    )


def _commit(
    rows: DataFrame,
    table_dir: Location,
    target_dir: Location,
    partition_by: Sequence[str] = (),
) -> None:
    if partition_by:
        # Rebalancing coalesces each small partition into one file and splits large ones across tasks.
        rows = rows.hint("rebalance", *partition_by)
    staging_dir = table_dir / f"_pending-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(staging_dir.path)
    staging_dir.rename_to(target_dir)
    _log.info("Wrote %s", target_dir.path)
