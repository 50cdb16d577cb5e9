"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift import schema
from paysift.queries.catalogue import Query

TABLE_SCHEMAS = {
    "payments": schema.PAYMENTS_SCHEMA,
    "payment_lines": schema.PAYMENT_LINES_SCHEMA,
    "accounts": schema.ACCOUNTS_SCHEMA,
    "screening_scores": schema.SCREENING_SCORES_SCHEMA,
    "banks": schema.BANKS_SCHEMA,
}

# In the test session's time zone, DST starts the next day (02:00 skips to 03:00).
START_TIME = datetime(2024, 3, 9)
CSV_HEADER = (
    "Time,Bank,Account,Bank,Account,Received,Currency,Paid,Currency,Format,Flag"
)

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def make_payment(
    src: str | None = "A",
    dst: str | None = "B",
    hours: float = 0,
    amount: float | None = 100.0,
    **overrides,
) -> dict:
    """Build a valid, legitimate synthetic payment `hours` after START_TIME; `overrides` can set any column."""
    defaults = {
        "tx_ts": START_TIME + timedelta(hours=hours),
        "from_bank": "001",
        "from_account": src,
        "to_bank": "002",
        "to_account": dst,
        "amount_received": amount,
        "receiving_currency": "Crown",
        "amount_paid": amount,
        "payment_currency": "Crown",
        "payment_format": "Wire",
        "is_laundering": 0,
    }
    return defaults | overrides


def assign_tx_ids(payments: Iterable[dict]) -> list[dict]:
    """Assign each payment a tx_id in list order, preserving existing IDs."""
    return [{"tx_id": tx_id} | row for tx_id, row in enumerate(payments, start=1)]


def csv_line(row: dict) -> str:
    """Serialize a payment as a line of an input CSV file."""

    def format_field(value: object) -> str:
        if isinstance(value, datetime):
            return value.strftime("%Y/%m/%d %H:%M")
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_field(row[name]) for name in schema.PAYMENT_FIELDS.names)


def make_payment_lines(files: dict[str, list[str]], first_id: int = 1) -> list[dict]:
    """Build payment_lines rows from a mapping of file names to data lines, prepending a header to each file."""
    lines = [
        (name, line_number, text)
        for name, data_lines in files.items()
        for line_number, text in enumerate([CSV_HEADER, *data_lines], 1)
    ]
    return [
        dict(zip(schema.PAYMENT_LINES_SCHEMA.names, (line_id, *line)))
        for line_id, line in enumerate(lines, first_id)
    ]


def to_arrow_table(rows: Iterable[dict | tuple], table_schema: StructType) -> pa.Table:
    """Convert rows (dicts, or tuples in column order) to an Arrow table using a Spark schema."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(table_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def table(
    spark: SparkSession, rows: Iterable[dict | tuple], table_schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from rows and a StructType or DDL schema."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(to_arrow_table(rows, table_schema), table_schema)


def create_payments_df(spark: SparkSession, payments: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the payment history schema."""
    return table(spark, assign_tx_ids(payments), schema.PAYMENTS_SCHEMA)


def create_payment_lines_df(
    spark: SparkSession, files: dict[str, list[str]], first_id: int = 1
) -> DataFrame:
    """Create a DataFrame of numbered lines from the contents of input files."""
    return table(
        spark, make_payment_lines(files, first_id), schema.PAYMENT_LINES_SCHEMA
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            exact_values = [
                repr(value) for value in row if not isinstance(value, float)
            ]
            return exact_values, [
                f"{value:.6g}" for value in row if isinstance(value, float)
            ]

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual_rows = sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def run_duckdb_query(sql: str, data_dir: str):
    """Return a DuckDB relation for a SQL query over the tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_duckdb_query(sql, data_dir)
    expected_types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_rows_equal(actual_df, expected.fetchall())


def create_edges_df(
    spark: SparkSession, graph: dict[tuple[str, str], int]
) -> DataFrame:
    """Create an edge DataFrame from a mapping of edges to labels; first_tx_id follows insertion order."""
    rows = [
        (*edge, label, int(label == 1), tx_id)
        for tx_id, (edge, label) in enumerate(graph.items())
    ]
    return table(
        spark,
        rows,
        "src string, dst string, is_laundering int, any_laundering int, first_tx_id bigint",
    )


@contextmanager
def running(
    queries: Iterable[Query], spark: SparkSession, data_dir: str
) -> Iterator[Callable[[Query], list[Row]]]:
    """Run queries concurrently and yield a function that waits for a query's rows.

    On small tables, a single query would leave most cores idle.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).collect(), query
            )
            for query in queries
        }
        yield lambda query: futures[query].result()
