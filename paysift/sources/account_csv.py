"""Read and write the account register as CSV files with headers, preserving values exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paysift.schema import ACCOUNTS_SCHEMA

# Embedded quotes are doubled, backslashes are literal, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Names may contain newlines, so files are not splittable. Cap the rows per file to keep reads parallel.
_ROWS_PER_FILE = 1_000_000


def write_account_files(accounts: DataFrame, path: str) -> None:
    """Export the account register to a new directory of CSV files with headers."""
    accounts.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_account_files(spark: SparkSession, path: str) -> DataFrame:
    """Read account CSV files using the header for column names. Empty strings become null.

    The schema is not inferred, because account numbers can look like integers or scientific notation.
    Known columns use the types in ACCOUNTS_SCHEMA and any others are read as strings. A mismatched
    header or malformed row fails the read to prevent silent data loss.
    """
    strict_options = {
        "multiLine": True,
        "lineSep": _detect_line_separator(spark, path),
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    options = _CSV_OPTIONS | strict_options
    header = spark.read.options(**options).csv(path).columns
    fields = [
        (
            ACCOUNTS_SCHEMA[name]
            if name in ACCOUNTS_SCHEMA.names
            else StructField(name, StringType())
        )
        for name in header
    ]
    accounts = spark.read.options(**options).schema(StructType(fields)).csv(path)
    return accounts.select(*(_empty_as_null(field) for field in fields))


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the header's line separator. The parser's auto-detection would also normalize newlines inside names."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _empty_as_null(field: StructField) -> Column:
    column = F.col("`" + field.name.replace("`", "``") + "`")
    return (
        F.nullif(column, F.lit("")).alias(field.name)
        if field.dataType == StringType()
        else column
    )
