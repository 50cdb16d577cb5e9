"""Read payment CSV files as numbered lines and parse them into typed payments and rejected records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from paysift.functions.csv_fields import (
    unquote_field,
    parse_decimal,
    parse_integer,
    parse_minute,
    split_fields,
)
from paysift.schema import PAYMENT_FIELDS, PAYMENT_LINES_SCHEMA
from paysift.sources.scratch import ScratchTable, materialize

MISSING_LABEL = "missing_label"

_PARSERS = {
    TimestampNTZType(): parse_minute,
    DoubleType(): parse_decimal,
    IntegerType(): parse_integer,
}


def read_payment_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, directory or glob as numbered lines, treating file path order as arrival order.

    Large files are read in parallel splits. A line's number is its position within its split plus the
    line count of the preceding splits, so only the splits need sorting, not the lines.
    IDs restart at 1 on every read; use a `DeliveryLog` to keep them unique across deliveries.
    """
    raw_lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("raw_line"),
        )
    )
    split_keys = ["file_path", "split_start"]
    split_stats = raw_lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    cumulative_lines = F.sum("lines").over(Window.orderBy(*split_keys))
    cumulative_file_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_keys,
        (cumulative_lines - F.col("last_position")).alias("id_shift"),
        (cumulative_file_lines - F.col("last_position")).alias("number_shift"),
    )
    return raw_lines.join(ScratchTable(offsets).broadcast_if_few(), split_keys).select(
        (F.col("position") + F.col("id_shift")).alias("line_id"),
        "file_name",
        (F.col("position") + F.col("number_shift")).alias("line_no"),
        "raw_line",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines, then add the typed payment fields and a reject `reason` (null for valid lines)."""
    text_columns = {
        f"{name}_text": unquote_field(F.get("fields", index))
        for index, name in enumerate(PAYMENT_FIELDS.names)
    }
    field_parsers = {
        field.name: _PARSERS[field.dataType]
        for field in PAYMENT_FIELDS
        if field.dataType in _PARSERS
    }
    payment_columns = [
        name if name in field_parsers else F.col(f"{name}_text").alias(name)
        for name in PAYMENT_FIELDS.names
    ]
    return (
        lines.filter(F.col("line_no") != 1)
        .select("*", _evaluate_once(split_fields(F.col("raw_line")).alias("fields")))
        .withColumns(text_columns)
        .select(
            "*",
            _evaluate_once(
                *(
                    parse(F.col(f"{name}_text")).alias(name)
                    for name, parse in field_parsers.items()
                )
            ),
        )
        .select(
            *PAYMENT_LINES_SCHEMA.names,
            *payment_columns,
            _get_reject_reason().alias("reason"),
        )
    )


def parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Materialize `parse_lines` output for jobs that write several tables. Only rejected lines keep their raw text."""
    return materialize(
        parse_lines(lines).withColumn(
            "raw_line", F.expr("if(reason IS NULL, NULL, raw_line)")
        )
    )


def filter_accepted_lines(parsed_lines: DataFrame, *metadata_columns: str) -> DataFrame:
    """Return the valid payments with their line_id and any additional `metadata_columns`."""
    return parsed_lines.filter(F.col("reason").isNull()).select(
        "line_id", *metadata_columns, *PAYMENT_FIELDS.names
    )


def filter_scorable_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the payments a model can score: those that are valid or missing only a label."""
    is_scorable = F.col("reason").isNull() | (F.col("reason") == MISSING_LABEL)
    return parsed_lines.filter(is_scorable).select("line_id", *PAYMENT_FIELDS.names)


def filter_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, source metadata and reject reason."""
    return parsed_lines.filter(F.col("reason").isNotNull()).select(
        *PAYMENT_LINES_SCHEMA.names, "reason"
    )


def to_payments(typed_lines: DataFrame) -> DataFrame:
    """Rename line_id to tx_id so that typed lines match the payments schema."""
    return typed_lines.withColumnRenamed("line_id", "tx_id")


def parse_valid_payments(lines: DataFrame) -> DataFrame:
    """Parse raw lines and return the valid payments, with line_id renamed to tx_id."""
    return to_payments(filter_accepted_lines(parse_lines(lines)))


def _evaluate_once(*columns: Column) -> Column:
    """Wrap columns in a single-row generator so that downstream filters do not re-evaluate them per reference."""
    return F.inline(F.array(F.struct(*columns)))


def _get_reject_reason() -> Column:
    def is_malformed(name: str) -> Column:
        return F.col(name).isNull() & F.col(f"{name}_text").isNotNull()

    return (
        F.when(~F.array_size("fields").eqNullSafe(len(PAYMENT_FIELDS)), "bad_shape")
        .when(is_malformed("tx_ts"), "bad_timestamp")
        .when(
            is_malformed("amount_received") | is_malformed("amount_paid"), "bad_amount"
        )
        .when(is_malformed("is_laundering"), "bad_label")
        .when(
            F.col("amount_paid").isNull() | (F.col("amount_paid") <= 0),
            "amount_not_positive",
        )
        .when(F.col("is_laundering").isNull(), MISSING_LABEL)
    )
