"""Backfill a streaming job's state and tables by replaying a stored table in arrival order."""

from pyspark.sql import DataFrame

from paysift.sources.slices import split_by_arrival
from paysift.sources.tables import BatchTable
from paysift.streaming.job import StreamJob, read_inbox


def replay(
    job: StreamJob,
    source_df: DataFrame,
    arrival_col: str,
    inbox_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Write `source_df` to `inbox_dir` in slices, run the job after each slice, and return its results.

    Each slice contains the job's input columns, is split into files according to its size, and becomes one
    micro-batch. The job stops after every slice and resumes from its checkpoint, so an interrupted
    backfill is safe to rerun.
    """
    spark = source_df.sparkSession
    inbox_table = BatchTable(spark, inbox_dir, job.input_schema)
    for slice_index, slice_df in enumerate(
        split_by_arrival(source_df, arrival_col, num_batches)
    ):
        inbox_table.append(f"slice-{slice_index}", slice_df)
        job.start(read_inbox(spark, inbox_dir, job.input_schema)).awaitTermination()
    return job.results()
