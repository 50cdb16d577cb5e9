"""Running aggregates over a stream of typed payments. Spark manages the state; updated rows are upserted.

Watermarks are intentionally omitted: payments can arrive weeks late and must still update their aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.clock import hour_start
from paysift.functions.validity import is_laundering
from paysift.operators.features.profiles import sender_profiles
from paysift.operators.quality import filter_valid_payments
from paysift.schema import project_payment_schema
from paysift.sources.tables import UpsertTable
from paysift.streaming.job import StreamJob


class _RunningAggregate(StreamJob):
    output_mode = "update"

    def __init__(self, output_dir: str, table: UpsertTable):
        super().__init__(output_dir)
        self.table = table

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.table.has_batch(batch_name):
            # The batch is already written, but it must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_name, batch_df)

    def results(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.table.read()


class HourlyTotals(_RunningAggregate):
    """Aggregate payment count, laundering count and laundering percentage by hour, with one state row per hour."""

    input_schema = project_payment_schema("tx_ts")
    _SCHEMA = "hour_start timestamp_ntz, total_transactions bigint, laundering_transactions bigint, laundering_pct double"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            output_dir,
            UpsertTable(
                spark, f"{output_dir}/hourly_totals", self._SCHEMA, ["hour_start"]
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        total_count = F.count("*")
        laundering_count = F.count_if(is_laundering())
        return (
            filter_valid_payments(stream_df)
            .groupBy(hour_start(F.col("tx_ts")).alias("hour_start"))
            .agg(
                total_count.alias("total_transactions"),
                laundering_count.alias("laundering_transactions"),
                (laundering_count * 100.0 / total_count).alias("laundering_pct"),
            )
        )


class SenderProfiles(_RunningAggregate):
    """Maintain per-sender features. Distinct counts use sketches, so state size is fixed even for hot keys."""

    input_schema = project_payment_schema(
        "from_account", "to_account", "payment_currency"
    )
    _SCHEMA = (
        "from_account string, from_tx_count bigint, from_tx_avg_amt double, from_tx_max_amt double, "
        "from_unique_destinations bigint, from_currency_diversity bigint"
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            output_dir,
            UpsertTable(spark, f"{output_dir}/senders", self._SCHEMA, ["from_account"]),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sender_profiles(filter_valid_payments(stream_df), exact=False)
