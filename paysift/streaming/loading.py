"""Streaming jobs that ingest and score raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paysift.concurrency import run_concurrently
from paysift.functions.validity import is_laundering
from paysift.plans.scoring import SavedModel
from paysift.schema import PAYMENT_FIELDS, PAYMENT_LINES_SCHEMA
from paysift.sources.payment_csv import (
    filter_accepted_lines,
    parse_lines,
    parse_and_materialize,
    filter_rejected_lines,
    filter_scorable_lines,
)
from paysift.sources.tables import BatchTable
from paysift.streaming.job import StreamJob


class DeliveryLoader(StreamJob):
    """Append valid lines to `accepted` and invalid lines to `rejected`, and count the lines received per file."""

    input_schema = PAYMENT_LINES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(output_dir)
        accepted_schema = StructType(
            [
                PAYMENT_LINES_SCHEMA["line_id"],
                PAYMENT_LINES_SCHEMA["file_name"],
                *PAYMENT_FIELDS,
            ]
        )
        rejected_schema = StructType(
            [*PAYMENT_LINES_SCHEMA, StructField("reason", StringType())]
        )
        self.accepted = BatchTable(
            spark, f"{output_dir}/accepted_lines", accepted_schema
        )
        self.rejected = BatchTable(
            spark, f"{output_dir}/rejected_lines", rejected_schema
        )
        self._arrivals = BatchTable(
            spark, f"{output_dir}/arrivals", "file_name string, line_count bigint"
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        parsed_df = parse_and_materialize(batch_df)
        line_counts_df = batch_df.groupBy("file_name").agg(
            F.count("*").alias("line_count")
        )
        writes = {
            "accepted": lambda: self.accepted.append(
                batch_name, filter_accepted_lines(parsed_df, "file_name")
            ),
            "rejected": lambda: self.rejected.append(
                batch_name, filter_rejected_lines(parsed_df)
            ),
            "arrivals": lambda: self._arrivals.append(batch_name, line_counts_df),
        }
        run_concurrently(batch_df.sparkSession, writes)

    def results(self) -> DataFrame:
        """Return a per-file reconciliation of received, accepted and rejected line counts."""
        received_df = (
            self._arrivals.read()
            .groupBy("file_name")
            .agg(F.sum("line_count").alias("line_count"))
        )
        rejected_df = (
            self.rejected.read()
            .groupBy("file_name")
            .agg(F.count("*").alias("rejected_lines"))
        )
        accepted_df = (
            self.accepted.read()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("accepted_lines"),
                F.count_if(is_laundering()).alias("laundering_lines"),
                F.min("tx_ts").alias("first_ts"),
                F.max("tx_ts").alias("last_ts"),
            )
        )
        count_cols = (
            "line_count",
            "accepted_lines",
            "rejected_lines",
            "laundering_lines",
        )
        file_stats_df = received_df.join(accepted_df, "file_name", "left").join(
            rejected_df, "file_name", "left"
        )
        return file_stats_df.select(
            "file_name", *count_cols, "first_ts", "last_ts"
        ).fillna(0)


class PaymentScorer(StreamJob):
    """Score incoming lines with a saved model. Profiles are frozen at training, so batching cannot affect scores."""

    input_schema = PAYMENT_LINES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str, model_dir: str):
        super().__init__(output_dir)
        self._model = SavedModel.load(spark, model_dir)
        self._scores = BatchTable(
            spark,
            f"{output_dir}/scores",
            "line_id bigint, is_laundering int, score double, prediction int",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_scorable_lines(parse_lines(stream_df))

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self._scores.append(batch_name, self._model.score(batch_df))

    def results(self) -> DataFrame:
        """Return one score per line."""
        return self._scores.read()
