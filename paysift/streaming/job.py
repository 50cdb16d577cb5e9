"""Shared streaming infrastructure: checkpointing and idempotent micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paysift.sources.scratch import scratch_scope


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using a fixed schema.

    If `batch_bytes` is set, any backlog is processed in micro-batches of about that size, oldest files first.
    """
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(inbox_dir)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one directory.

    After a failure, Spark retries a micro-batch with the same batch ID. Jobs use that ID as the batch name
    and write to tables that commit each name only once, which gives exactly-once writes.
    """

    # The columns that the job reads from its stream.
    input_schema: StructType
    output_mode = "append"

    def __init__(self, output_dir: str):
        self._checkpoint = f"{output_dir}/checkpoint"

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute"; if omitted, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, including stateful ones."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Process one micro-batch of prepared rows and write its output under `batch_name`."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the output written so far."""

    @scratch_scope()
    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, str(batch_id))
