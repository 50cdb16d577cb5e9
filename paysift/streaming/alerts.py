"""Pattern alerts over a stream of typed payments.

State lives in a persisted table that each micro-batch joins, rather than in a per-account state store. Skewed
accounts are therefore pre-aggregated and split as in a batch job, and no state has to be evicted to fit in memory.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.concurrency import run_concurrently
from paysift.functions.clock import block_start, span_micros
from paysift.functions.rows import union_all
from paysift.operators.flows.relays import (
    DEFAULT_RELAY_RULE,
    RelayRule,
    find_pass_through_pairs,
)
from paysift.operators.flows.transfers import to_timed_transfers
from paysift.operators.graph.cycles import MAX_CYCLE_LENGTH, cycles_through
from paysift.operators.graph.edges import (
    to_payment_edges,
    explode_edge_endpoints,
    build_first_seen_edges,
)
from paysift.operators.graph.fans import FAN_THRESHOLD, get_fan_pattern
from paysift.operators.quality import filter_valid_payments
from paysift.schema import project_payment_schema
from paysift.sources.scratch import ScratchTable, materialize
from paysift.sources.tables import BatchTable, UpsertTable
from paysift.streaming.job import StreamJob


class FanAlerts(StreamJob):
    """Alert once when an account reaches `threshold` distinct payees or payers. Expects batches in tx_id order.

    Only an account's first `threshold` counterparties (five by default) are stored; the last triggers the alert.
    The state table is compacted as it grows, and each batch looks up only the accounts it contains.
    """

    input_schema = project_payment_schema("tx_ts", "from_account", "to_account")
    _SCHEMA = "account string, pattern string, tx_id bigint, tx_ts timestamp_ntz, counterparty string"
    _MEMORY = "account string, pattern string, known array<string>"

    def __init__(
        self, spark: SparkSession, output_dir: str, threshold: int = FAN_THRESHOLD
    ):
        super().__init__(output_dir)
        self._threshold = threshold
        self.memory = UpsertTable(
            spark,
            f"{output_dir}/counterparties",
            self._MEMORY,
            keys=["account", "pattern"],
        )
        self._alerts = BatchTable(spark, f"{output_dir}/fan_alerts", self._SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        endpoints_df = explode_edge_endpoints(
            to_payment_edges(filter_valid_payments(stream_df))
        )
        return endpoints_df.select(
            "account", get_fan_pattern(), "tx_id", "tx_ts", "counterparty"
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        key_cols = ["account", "pattern"]
        arrival_rank = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy("tx_id")
        )
        counterparties_df = materialize(
            batch_df.groupBy(*key_cols, "counterparty")
            .agg(
                F.min("tx_id").alias("tx_id"), F.min_by("tx_ts", "tx_id").alias("tx_ts")
            )
            .withColumn("place", arrival_rank)
            .filter(F.col("place") <= self._threshold)
            .groupBy(*key_cols)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(tx_id, tx_ts, counterparty))) AS firsts"
                )
            )
        )
        remaining_slots = f"{self._threshold} - size(known)"
        updates_df = materialize(
            counterparties_df.join(
                self.memory.look_up(counterparties_df), key_cols, "left"
            )
            .withColumn("known", F.expr("coalesce(known, array())"))
            .withColumn(
                "firsts",
                F.expr(
                    "filter(firsts, first -> NOT array_contains(known, first.counterparty))"
                ),
            )
            .withColumn("firsts", F.expr(f"slice(firsts, 1, {remaining_slots})"))
            .filter("size(firsts) > 0")
            .selectExpr(
                *key_cols,
                "known || firsts.counterparty AS known",
                "element_at(firsts, -1) AS latest",
            )
        )
        # Write alerts first, so a batch retried after a failure between the two writes sees the same state.
        self._alerts.append(
            batch_name,
            updates_df.filter(f"{remaining_slots} = 0").select(*key_cols, "latest.*"),
        )
        self.memory.upsert(batch_name, updates_df)

    def results(self) -> DataFrame:
        """Return each alert with the payment that triggered it."""
        return self._alerts.read()


class PassThroughAlerts(StreamJob):
    """Match incoming payments to the outgoing payments that forward them, regardless of arrival order or lateness.

    Transfers are partitioned by time block, and each batch reads only its own and adjacent blocks.
    """

    input_schema = project_payment_schema(
        "tx_ts", "from_account", "to_account", "payment_currency"
    )
    _TRANSFERS = "tx_id bigint, src string, dst string, at bigint, amount double, currency string, block bigint"
    _PAIRS = "in_tx_id bigint, out_tx_id bigint, account string, held_minutes int"

    def __init__(
        self, spark: SparkSession, output_dir: str, rule: RelayRule = DEFAULT_RELAY_RULE
    ):
        super().__init__(output_dir)
        self._rule = rule
        self._transfers = BatchTable(
            spark, f"{output_dir}/transfers", self._TRANSFERS, partition_by=["block"]
        )
        self._pairs = BatchTable(spark, f"{output_dir}/pass_through", self._PAIRS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        transfers_df = (
            to_timed_transfers(filter_valid_payments(stream_df))
            .drop("is_laundering")
            .dropna(subset="currency")
        )
        return transfers_df.withColumn(
            "block", block_start(F.col("at"), self._rule.max_gap)
        )

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self._transfers.append(batch_name, batch_df)
        new_df = self._transfers.read_batch(batch_name)
        gap_micros = span_micros(self._rule.max_gap)
        blocks_df = new_df.selectExpr(
            f"explode(array(block - {gap_micros}, block, block + {gap_micros})) AS block"
        )
        blocks_table = ScratchTable(
            blocks_df.distinct(), first=F.min("block"), last=F.max("block")
        )
        # The range filter prunes partitions at planning time and enables dynamic partition pruning in the join.
        in_range = F.col("block").between(
            blocks_table.measures["first"], blocks_table.measures["last"]
        )
        target_blocks_df = blocks_table.broadcast_if_few().filter(in_range)
        existing_df = self._transfers.read(without=batch_name).join(
            target_blocks_df, "block", "left_semi"
        )

        # Each pair is emitted by the batch containing whichever of its payments arrives last.
        searches = {
            "new receipts": lambda: find_pass_through_pairs(
                new_df, new_df.unionByName(existing_df), self._rule
            ),
            "earlier receipts": lambda: find_pass_through_pairs(
                existing_df, new_df, self._rule
            ),
        }
        self._pairs.append(
            batch_name,
            union_all(*run_concurrently(new_df.sparkSession, searches).values()),
        )

    def results(self) -> DataFrame:
        """Return each pair with its intermediary account and holding time in minutes."""
        return self._pairs.read()


class CycleAlerts(StreamJob):
    """Alert once per cycle, in the batch containing its closing edge. Expects batches in tx_id order."""

    input_schema = project_payment_schema("from_account", "to_account")
    _EDGES = "src string, dst string, first_tx_id bigint"
    _ALERTS = "accounts string, length int, closing_tx_id bigint"

    def __init__(
        self, spark: SparkSession, output_dir: str, max_length: int = MAX_CYCLE_LENGTH
    ):
        super().__init__(output_dir)
        self._max_length = max_length
        self.edges = BatchTable(spark, f"{output_dir}/edges", self._EDGES)
        self._alerts = BatchTable(spark, f"{output_dir}/cycle_alerts", self._ALERTS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_payments(stream_df)

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        existing_df = self.edges.read(without=batch_name)
        self.edges.append(
            batch_name,
            build_first_seen_edges(batch_df).join(
                existing_df, ["src", "dst"], "left_anti"
            ),
        )
        self._alerts.append(
            batch_name,
            cycles_through(
                existing_df, self.edges.read_batch(batch_name), self._max_length
            ),
        )

    def results(self) -> DataFrame:
        """Return each cycle with the payment that closed it."""
        return self._alerts.read()
