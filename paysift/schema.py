"""Input table schemas and constants shared across pipeline stages."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Payment CSV fields, in file order. The header has duplicate names, so fields are mapped by position.
PAYMENT_FIELDS = StructType(
    [
        StructField("tx_ts", TimestampNTZType()),
        StructField("from_bank", StringType()),
        StructField("from_account", StringType()),
        StructField("to_bank", StringType()),
        StructField("to_account", StringType()),
        StructField("amount_received", DoubleType()),
        StructField("receiving_currency", StringType()),
        StructField("amount_paid", DoubleType()),
        StructField("payment_currency", StringType()),
        StructField("payment_format", StringType()),
        StructField("is_laundering", IntegerType()),
    ]
)

# tx_id is unique and increases in arrival order.
PAYMENTS_SCHEMA = StructType([StructField("tx_id", LongType()), *PAYMENT_FIELDS])

# Delivered CSV files, one row per line. line_id is unique and increases in arrival order.
PAYMENT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("raw_line", StringType()),
    ]
)

ACCOUNTS_SCHEMA = StructType(
    [
        StructField("account", StringType()),
        StructField("bank", StringType()),
        StructField("entity_id", LongType()),
        StructField("entity_name", StringType()),
        StructField("entity_type", StringType()),
    ]
)

SCREENING_SCORES_SCHEMA = StructType(
    [
        StructField("tx_id", LongType()),
        StructField("model", StringType()),
        StructField("score", DoubleType()),
    ]
)

BANKS_SCHEMA = StructType(
    [
        StructField("bank", StringType()),
        StructField("bank_name", StringType()),
        StructField("country", StringType()),
    ]
)

# Model input columns, in the order used by the feature table and the feature vector.
FEATURE_COLUMNS = (
    "amount_paid",
    "amount_received",
    "amount_ratio",
    "is_cross_currency",
    "is_night",
    "payment_format_idx",
    "from_tx_count",
    "from_tx_avg_amt",
    "from_tx_max_amt",
    "from_unique_destinations",
    "to_tx_count",
    "to_tx_avg_amt",
    "to_unique_sources",
    "from_currency_diversity",
)

# The eight laundering pattern types.
FAN_OUT = "FAN_OUT"
FAN_IN = "FAN_IN"
CYCLE = "CYCLE"
STACK = "STACK"
BIPARTITE = "BIPARTITE"
GATHER_SCATTER = "GATHER_SCATTER"
SCATTER_GATHER = "SCATTER_GATHER"
RANDOM = "RANDOM"
PATTERNS = (
    FAN_OUT,
    FAN_IN,
    CYCLE,
    STACK,
    BIPARTITE,
    GATHER_SCATTER,
    SCATTER_GATHER,
    RANDOM,
)
# Report label for a group of payments that matches none of these patterns.
NO_PATTERN = "OTHER"


def project_payment_schema(*columns: str) -> StructType:
    """Project PAYMENTS_SCHEMA to the given columns plus those needed to identify and validate a payment."""
    return StructType(
        [
            field
            for field in PAYMENTS_SCHEMA
            if field.name in ("tx_id", "amount_paid", "is_laundering", *columns)
        ]
    )
