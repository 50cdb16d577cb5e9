"""Payment, edge and profile stores, initialized from historical data and updated incrementally from deliveries.

Updates write only what changed and are idempotent: replaying a delivery is a no-op. Each store
keeps a `DeliveryLog`, which deduplicates and orders the incoming lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from paysift.functions.numbers import zero_if_null
from paysift.functions.payment import finite_amount_received
from paysift.functions.rows import explode_rows, union_all
from paysift.functions.validity import is_laundering
from paysift.operators.graph.edges import aggregate_edges
from paysift.operators.quality import filter_valid_payments
from paysift.schema import PAYMENTS_SCHEMA
from paysift.sources.deliveries import DeliveryLog
from paysift.sources.payment_csv import parse_valid_payments
from paysift.sources.scratch import materialize, scratch_scope
from paysift.sources.tables import BatchTable, UpsertTable

HISTORY = "history"
DELIVERY = "delivery"


class PaymentStore:
    """Valid payments, partitioned by `origin` and `tx_date`. Delivered lines use their line_id as tx_id."""

    _SCHEMA = StructType(
        [
            *PAYMENTS_SCHEMA,
            StructField("origin", StringType()),
            StructField("tx_date", DateType()),
        ]
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(
            spark, path, self._SCHEMA, partition_by=["origin", "tx_date"]
        )
        self._log = DeliveryLog(spark, f"{path}/lines")

    def add_history(self, payments: DataFrame) -> None:
        """Append the valid historical payments, unless the history is already loaded."""
        self._table.append(
            HISTORY, self._labelled(filter_valid_payments(payments), HISTORY)
        )

    def add_delivery(self, lines: DataFrame) -> int:
        """Append accepted lines not yet stored, regardless of how files are batched, and return their count."""
        self._log.receive(lines)
        stored_batches = set(self._table.batch_names())
        pending_batches = [
            name for name in self._log.names() if name not in stored_batches
        ]
        for name in pending_batches:
            self._table.append(
                name,
                self._labelled(
                    parse_valid_payments(self._log.lines_of(name)), DELIVERY
                ),
            )
        return self._table.scan(pending_batches).count()

    def read(self) -> DataFrame:
        """Return all stored payments."""
        return self._table.read()

    def daily_counts(self) -> DataFrame:
        """Count the historical, delivered and laundering rows per day."""
        return (
            self.read()
            .groupBy("tx_date")
            .agg(
                F.count_if(F.col("origin") == HISTORY).alias("history_rows"),
                F.count_if(F.col("origin") == DELIVERY).alias("delivered_rows"),
                F.count_if(is_laundering()).alias("laundering_rows"),
            )
        )

    @staticmethod
    def _labelled(payments: DataFrame, origin: str) -> DataFrame:
        return payments.withColumns(
            {"origin": F.lit(origin), "tx_date": F.col("tx_ts").cast("date")}
        )


class EdgeStore:
    """Account graph edges with the latest payment per (src, dst). Deliveries always count as newer than the history."""

    _SCHEMA = (
        "src string, dst string, amount double, currency string, is_laundering int, payment_count bigint, "
        "last_tx_id bigint, in_history boolean, in_delivery boolean"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, self._SCHEMA, keys=["src", "dst"])
        self._log = DeliveryLog(spark, f"{path}/lines")

    def add_history(self, payments: DataFrame) -> None:
        """Upsert edges from the valid historical payments, unless the history is already loaded."""
        self._merge(
            HISTORY, aggregate_edges(filter_valid_payments(payments)), is_history=True
        )

    @scratch_scope()
    def add_delivery(self, name: str, lines: DataFrame) -> None:
        """Upsert edges from a delivery's accepted lines, unless a delivery with this name was already merged."""
        if not self.table.has_batch(f"{DELIVERY}-{name}"):
            self._log.receive(lines, name)
            edges = materialize(
                aggregate_edges(parse_valid_payments(self._log.lines_of(name)))
            )
            self._merge(f"{DELIVERY}-{name}", edges, is_history=False)

    def read(self) -> DataFrame:
        """Return the current edges, with `merge_action` showing whether deliveries kept, updated or inserted each."""
        action = (
            F.when(~F.col("in_delivery"), "kept")
            .when(F.col("in_history"), "updated")
            .otherwise("inserted")
        )
        return (
            self.table.read()
            .withColumn("merge_action", action)
            .drop("last_tx_id", "in_history", "in_delivery")
        )

    def _merge(self, batch_name: str, edges: DataFrame, is_history: bool) -> None:
        origin_flags = {
            "in_history": F.lit(is_history),
            "in_delivery": F.lit(not is_history),
        }
        self.table.merge(batch_name, edges.withColumns(origin_flags), self._combine)

    @staticmethod
    def _combine(edge_versions: DataFrame) -> DataFrame:
        latest_payment = F.max(
            F.struct("in_delivery", "last_tx_id", "amount", "currency", "is_laundering")
        )
        combined = edge_versions.groupBy("src", "dst").agg(
            latest_payment.alias("last"),
            F.sum("payment_count").alias("payment_count"),
            F.bool_or("in_history").alias("in_history"),
        )
        return combined.select("src", "dst", "payment_count", "in_history", "last.*")


class ProfileStore:
    """Exact account profiles that always match a full rebuild over all merged data.

    Totals are additive. Distinct counts are not, so a second table tracks the receivers and currencies that
    each sender has used; a delivery increments a distinct count by the number of entries it adds to that table.
    """

    _TOTALS = (
        "account string, from_tx_count bigint, paid double, from_tx_max_amt double, from_unique_destinations bigint, "
        "from_currency_diversity bigint, to_tx_count bigint, received double, receipts bigint, to_unique_sources bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark, f"{path}/totals", self._TOTALS, keys=["account"]
        )
        self._used = BatchTable(
            spark, f"{path}/used", "account string, is_receiver boolean, value string"
        )
        self._log = DeliveryLog(spark, f"{path}/lines")

    @scratch_scope()
    def add_history(self, payments: DataFrame) -> None:
        """Upsert profiles from the valid historical payments, unless the history is already loaded."""
        if not self.table.has_batch(HISTORY):
            self._merge(HISTORY, filter_valid_payments(payments))

    @scratch_scope()
    def add_delivery(self, name: str, lines: DataFrame) -> None:
        """Upsert profiles from a delivery's accepted lines, unless a delivery with this name was already merged."""
        if not self.table.has_batch(f"{DELIVERY}-{name}"):
            self._log.receive(lines, name)
            self._merge(
                f"{DELIVERY}-{name}",
                materialize(parse_valid_payments(self._log.lines_of(name))),
            )

    def read(self) -> DataFrame:
        """Return the eight profile features for each non-null account."""
        return self.table.read().select(
            "account",
            zero_if_null("from_tx_count").alias("from_tx_count"),
            F.try_divide("paid", "from_tx_count").alias("from_tx_avg_amt"),
            "from_tx_max_amt",
            zero_if_null("from_unique_destinations").alias("from_unique_destinations"),
            zero_if_null("from_currency_diversity").alias("from_currency_diversity"),
            zero_if_null("to_tx_count").alias("to_tx_count"),
            F.try_divide("received", "receipts").alias("to_tx_avg_amt"),
            zero_if_null("to_unique_sources").alias("to_unique_sources"),
        )

    def _merge(self, batch_name: str, payments: DataFrame) -> None:
        """Record each sender's new receivers and currencies, then upsert the account totals.

        A failure between the two writes is safe: the retry reads the entries stored by the first attempt.
        """
        usage_entries = explode_rows(
            {"is_receiver": True, "value": F.col("to_account")},
            {"is_receiver": False, "value": F.col("payment_currency")},
        )
        usage_df = (
            payments.select(F.col("from_account").alias("account"), usage_entries)
            .dropna()
            .distinct()
        )
        self._used.append(
            batch_name, usage_df.join(self._used.read(), usage_df.columns, "left_anti")
        )
        deltas = self._contributions(payments, self._used.read_batch(batch_name))
        self.table.merge(batch_name, materialize(self._combine(deltas)), self._combine)

    @staticmethod
    def _contributions(payments: DataFrame, new_entries: DataFrame) -> DataFrame:
        """Return the deltas to account totals from each payment and each newly used receiver or currency."""
        amount = finite_amount_received()
        sent = payments.selectExpr(
            "from_account AS account",
            "1 AS from_tx_count",
            "amount_paid AS paid",
            "amount_paid AS from_tx_max_amt",
        )
        received = payments.select(
            F.col("to_account").alias("account"),
            F.lit(1).alias("to_tx_count"),
            amount.alias("received"),
            amount.isNotNull().cast("int").alias("receipts"),
        )
        sender_distinct = new_entries.selectExpr(
            "account",
            "CAST(is_receiver AS INT) AS from_unique_destinations",
            "CAST(NOT is_receiver AS INT) AS from_currency_diversity",
        )
        receiver_distinct = new_entries.filter("is_receiver").selectExpr(
            "value AS account", "1 AS to_unique_sources"
        )
        return union_all(sent, received, sender_distinct, receiver_distinct).dropna(
            subset="account"
        )

    @staticmethod
    def _combine(subtotals: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in subtotals.columns
            if name not in ("account", "from_tx_max_amt")
        ]
        return subtotals.groupBy("account").agg(
            F.max("from_tx_max_amt").alias("from_tx_max_amt"), *sums
        )
