"""Helpers for generating rows and unioning DataFrames."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def explode_rows(*rows: dict[str, object]) -> Column:
    """Return a generator column that emits one row per dict. Keys must match; values are columns or literals.

    This scans the input once, whereas a union would scan it once per branch.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def create_literal_df(spark: SparkSession, *rows: dict[str, object]) -> DataFrame:
    """Create a small DataFrame from literals, such as model metrics, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(*rows))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
