"""Write a corpus as sharded Parquet files and reshard it with minimal data movement.

Each stored row has a `shard`, `size`, `slot` and `byte_offset`; the last two are zero-based within the shard. To
meet new capacities, an oversized shard keeps its leading rows and transfers the rest in contiguous blocks, which
are assigned by minimum-cost flow and appended to the receiving shards. Unmoved rows keep their slots, and only
files that contain a moved row are rewritten, without a shuffle.

A manifest lists the files of a layout and is written last. Files are never deleted, so an interrupted job leaves
the previous layout readable. Only per-shard and per-file statistics are collected to the driver.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysift.functions.numbers import zero_if_null
from paysift.functions.rows import union_all
from paysift.llm.arrays import lengths_to_offsets
from paysift.llm.min_cost_flow import solve_min_cost_transport
from paysift.llm.tasks import hash_document_to_uniform, shuffle_cleanup_scope
from paysift.session import get_conf_bytes
from paysift.sources.files import Location
from paysift.sources.scratch import ScratchTable

ROW_OVERHEAD_BYTES = 16
MAX_SHARDS = 4096
MAX_FILES = 2_000_000
PLACEMENT_COLUMNS = ("size", "shard", "slot", "byte_offset")

_MANIFEST_FILENAME = "manifest.json"


class ShardFile(NamedTuple):
    """A data file in a shard, with its exclusive end slot and end byte offset."""

    path: str
    shard: int
    end_slot: int
    end_offset: int


class Transfer(NamedTuple):
    """A move from `sender` to `receiver` of the rows whose midpoint is in the byte range [`start`, `end`)."""

    sender: int
    receiver: int
    start: int
    end: int


@dataclass(frozen=True)
class ShardedCorpus:
    """A snapshot of a corpus layout: the files under `folder` that are listed in its manifest."""

    folder: Location
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ShardedCorpus":
        """Load the latest committed layout at `path`."""
        folder = Location(spark, path)
        manifest = json.loads((folder / _MANIFEST_FILENAME).read_text())
        return cls(
            folder,
            StructType.fromJson(manifest["schema"]),
            tuple(map(ShardFile._make, manifest["files"])),
        )

    def read(self, files: Sequence[ShardFile] | None = None) -> DataFrame:
        """Read the given files, or all files by default."""
        paths_by_batch: dict[str, list[str]] = {}
        for file in self.files if files is None else files:
            paths_by_batch.setdefault(file.path.split("/")[0], []).append(
                (self.folder / file.path).path
            )
        reader = self.folder.spark.read.schema(self.schema)
        if not paths_by_batch:
            return reader.parquet().limit(0)
        dfs = [
            reader.option("basePath", (self.folder / batch).path).parquet(*paths)
            for batch, paths in paths_by_batch.items()
        ]
        return union_all(*dfs).to(self.schema)

    def ends(self) -> dict[int, ShardFile]:
        """Return each shard's last file, whose end slot and offset are the shard's row and byte counts."""
        return {
            file.shard: file
            for file in sorted(self.files, key=lambda file: file.end_slot)
        }


def write_shards(
    documents: DataFrame, shard: Column, path: str, seed: int = 5
) -> ShardedCorpus:
    """Write documents to the shards given by `shard`, which must be in [0, MAX_SHARDS). Null maps to shard 0.

    Within a shard, rows are ordered by a seeded hash of `doc_id` (or of the text if the id is null), then by id and
    text. Large shards are split into files of the session's partition size, each written by its own task. A row's
    size is the UTF-8 byte length of its text (0 if null) plus ROW_OVERHEAD_BYTES. Duplicate rows each get a slot,
    and existing columns named in PLACEMENT_COLUMNS are overwritten.
    """
    spark = documents.sparkSession
    df = documents.select(
        F.struct(*documents.drop(*PLACEMENT_COLUMNS)).alias("row"),
        (
            zero_if_null(F.octet_length("text")).cast("bigint") + ROW_OVERHEAD_BYTES
        ).alias("size"),
        zero_if_null(shard).cast("int").alias("shard"),
        hash_document_to_uniform(F.col("text"), seed).alias("draw"),
    )
    with shuffle_cleanup_scope(spark):
        sizes = ScratchTable(
            df.drop("row"), lowest=F.min("shard"), highest=F.max("shard")
        )
        if (
            sizes.count
            and not 0
            <= sizes.measures["lowest"]
            <= sizes.measures["highest"]
            < MAX_SHARDS
        ):
            raise ValueError(f"Shards must be numbered from 0 to below {MAX_SHARDS}.")
        partition_id, partition_count = _partition_shards(
            sizes.rows, get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        )
        partition_window = Window.partitionBy("part").orderBy(
            "draw", "row.doc_id", "row.text"
        )
        cumulative_window = partition_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sharded = (
            df.withColumn("part", partition_id)
            .repartitionById(partition_count, "part")
            .join(
                F.broadcast(
                    _compute_partition_offsets(
                        sizes.rows.withColumn("part", partition_id)
                    )
                ),
                "part",
            )
            .select(
                "row.*",
                "size",
                "shard",
                (F.col("first_slot") + F.row_number().over(partition_window) - 1).alias(
                    "slot"
                ),
                (
                    F.col("first_byte")
                    + F.sum("size").over(cumulative_window)
                    - F.col("size")
                ).alias("byte_offset"),
            )
        )
        corpus = _commit(
            ShardedCorpus(Location(spark, path), sharded.schema.toNullable(), ()),
            sharded,
        )
        sizes.discard()
    return corpus


def plan_transfers(
    corpus: ShardedCorpus,
    capacities: Sequence[float],
    cost: Callable[[int, int], int] | None = None,
) -> list[Transfer]:
    """Plan the transfers that size shard i in proportion to `capacities[i]` and empty all unlisted shards.

    The plan minimizes the bytes moved, up to rounding to whole rows, which leaves each shard within about one row of
    its target size. Ties are broken by the per-byte `cost(sender, receiver)`, such as a distance.
    """
    if (
        not 0 < len(capacities) <= MAX_SHARDS
        or min(capacities) < 0
        or sum(capacities) <= 0
    ):
        raise ValueError(
            f"Give 1 to {MAX_SHARDS} capacities, none negative and not all zero."
        )
    current_bytes = np.zeros(MAX_SHARDS, np.int64)
    for shard, last_file in corpus.ends().items():
        current_bytes[shard] = last_file.end_offset
    target_bytes = _apportion(
        current_bytes.sum(),
        np.pad(np.array(capacities, float), (0, MAX_SHARDS - len(capacities))),
    )
    split_offsets = _align_cuts_to_rows(
        corpus, np.minimum(current_bytes, target_bytes), current_bytes
    )

    senders = np.flatnonzero(current_bytes > split_offsets)
    receivers = np.flatnonzero(target_bytes > current_bytes)
    if not len(senders):
        return []
    supply = (current_bytes - split_offsets)[senders]
    costs = (
        np.ones((len(senders), len(receivers)))
        if cost is None
        else np.vectorize(cost)(senders[:, None], receivers)
    )
    flow = solve_min_cost_transport(
        supply,
        _apportion(supply.sum(), (target_bytes - current_bytes)[receivers]),
        costs,
    )
    ends = split_offsets[senders, None] + flow.cumsum(axis=1)
    return [
        Transfer(
            *map(
                int,
                (
                    senders[row],
                    receivers[column],
                    ends[row, column] - flow[row, column],
                    ends[row, column],
                ),
            )
        )
        for row, column in np.argwhere(flow)
    ]


def reshard(
    corpus: ShardedCorpus,
    capacities: Sequence[float],
    cost: Callable[[int, int], int] | None = None,
) -> ShardedCorpus:
    """Apply the transfers from `plan_transfers` and return the new layout. An empty corpus is returned unchanged."""
    transfers = plan_transfers(corpus, capacities, cost)
    if not transfers:
        return corpus
    spark = corpus.folder.spark
    split_offsets = {
        transfer.sender: transfer.start for transfer in reversed(transfers)
    }
    affected_files = [
        file
        for file in corpus.files
        if file.end_offset > split_offsets.get(file.shard, math.inf)
    ]
    df = corpus.read(affected_files).select(F.struct("*").alias("row"))

    def join_transfers(records: list[dict], how: str) -> DataFrame:
        in_range = F.expr(
            "row.shard = sender AND row.byte_offset + row.size DIV 2 BETWEEN start AND end - 1"
        )
        return df.join(
            F.broadcast(spark.createDataFrame(pa.Table.from_pylist(records))),
            in_range,
            how,
        )

    extents = join_transfers(
        [transfer._asdict() for transfer in transfers], "inner"
    ).groupBy(*Transfer._fields)
    extents = extents.agg(
        F.min("row.slot"), F.count("*"), F.min("row.byte_offset"), F.sum("row.size")
    )
    append_positions = {
        shard: (file.end_slot, file.end_offset) for shard, file in corpus.ends().items()
    }
    transfer_shifts = []
    for *transfer, first_slot, row_count, first_byte, byte_count in sorted(
        extents.collect()
    ):
        transfer = Transfer(*transfer)
        slot, offset = append_positions.get(transfer.receiver, (0, 0))
        transfer_shifts.append(
            transfer._asdict()
            | {"slot_shift": slot - first_slot, "byte_shift": offset - first_byte}
        )
        append_positions[transfer.receiver] = slot + row_count, offset + byte_count

    updated_row = (
        F.col("row")
        .withField("shard", F.coalesce("receiver", "row.shard").cast("int"))
        .withField("slot", F.col("row.slot") + zero_if_null("slot_shift"))
        .withField("byte_offset", F.col("row.byte_offset") + zero_if_null("byte_shift"))
    )
    unaffected = ShardedCorpus(
        corpus.folder, corpus.schema, tuple(set(corpus.files) - set(affected_files))
    )
    return _commit(
        unaffected,
        join_transfers(transfer_shifts, "left")
        .select(updated_row.alias("row"))
        .select("row.*"),
    )


def _partition_shards(sizes: DataFrame, partition_bytes: int) -> tuple[Column, int]:
    """Split each shard into equal hash ranges by byte size. Return the partition id column and the partition count."""
    shard_bytes = dict(sizes.groupBy("shard").sum("size").collect())
    counts = [
        math.ceil(shard_bytes.get(shard, 0) / partition_bytes)
        for shard in range(max(shard_bytes, default=0) + 1)
    ]
    if sum(counts) > MAX_FILES:
        raise ValueError(
            f"The corpus would take over {MAX_FILES} files; raise spark.sql.files.maxPartitionBytes."
        )
    partition_id = _lookup_by_shard(lengths_to_offsets(counts)) + F.floor(
        F.col("draw") * _lookup_by_shard(counts)
    )
    return partition_id.cast("int"), max(sum(counts), 1)


def _lookup_by_shard(values: Iterable[int]) -> Column:
    literals = ", ".join(f"{value}L" for value in values)
    return F.expr(f"array({literals})[shard]")


def _compute_partition_offsets(sizes: DataFrame) -> DataFrame:
    partitions = sizes.groupBy("shard", "part").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_slot, first_byte = (
        zero_if_null(F.sum(name).over(preceding_window)) for name in ("rows", "bytes")
    )
    return partitions.select(
        "part", first_slot.alias("first_slot"), first_byte.alias("first_byte")
    )


def _apportion(total: int, weights: np.ndarray) -> np.ndarray:
    """Return integers that are proportional to `weights` and sum to `total`."""
    cumulative = np.cumsum(weights, dtype=float)
    return np.diff(
        np.rint(total * (cumulative / cumulative[-1])).astype(np.int64), prepend=0
    )


def _align_cuts_to_rows(
    corpus: ShardedCorpus, split_offsets: np.ndarray, current_bytes: np.ndarray
) -> np.ndarray:
    """Round each split offset to a row boundary, carrying the rounding error forward so that it cancels out."""
    split_offset = _lookup_by_shard(split_offsets[: max(corpus.ends(), default=0) + 1])
    df = corpus.read(
        [
            file
            for file in corpus.files
            if split_offsets[file.shard]
            < min(current_bytes[file.shard], file.end_offset)
        ]
    )
    split_rows = df.filter(
        (F.col("byte_offset") < split_offset)
        & (split_offset < F.col("byte_offset") + F.col("size"))
    )
    aligned, error = split_offsets.copy(), 0
    for shard, start, size in sorted(
        split_rows.select("shard", "byte_offset", "size").collect()
    ):
        aligned[shard] = (
            start if split_offsets[shard] - error < start + size / 2 else start + size
        )
        error += aligned[shard] - split_offsets[shard]
    return aligned


def _commit(corpus: ShardedCorpus, df: DataFrame) -> ShardedCorpus:
    """Write sharded rows to new files, then write a manifest that lists both them and the files of `corpus`."""
    batch = f"files-{uuid.uuid4().hex}"
    batch_dir = corpus.folder / batch
    df.write.partitionBy("shard").parquet(batch_dir.path, compression="zstd")
    written = batch_dir.spark.read.schema(corpus.schema).parquet(batch_dir.path)
    relative_path = F.concat(
        F.lit(f"{batch}/"), F.substring_index(F.input_file_name(), "/", -2)
    )
    ends = written.groupBy(relative_path, "shard").agg(
        F.max("slot") + 1, F.max(F.col("byte_offset") + F.col("size"))
    )
    files = tuple(
        sorted(
            [*corpus.files, *map(ShardFile._make, ends.collect())],
            key=lambda file: file[1:],
        )
    )
    (corpus.folder / _MANIFEST_FILENAME).write_text(
        json.dumps({"schema": corpus.schema.jsonValue(), "files": files})
    )
    return ShardedCorpus(corpus.folder, corpus.schema, files)
