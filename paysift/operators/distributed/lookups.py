"""Lookup tables for enriching rows with per-key attributes, such as account profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numbers import zero_if_null
from paysift.operators.distributed.joins import (
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    null_safe_join,
)
from paysift.session import get_conf_bytes
from paysift.sources.scratch import ScratchTable


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per string or bigint `key`, and its measured size.

    `weight` names the column holding each key's source row count.
    """

    rows: DataFrame
    key: str
    weight: str
    size_in_bytes: int

    @classmethod
    def store(cls, rows: DataFrame, key: str, weight: str) -> Lookup:
        """Create a lookup by writing rows to a scratch table, measuring their size during the write."""
        table = ScratchTable(rows, size=_estimate_size_bytes(rows))
        return cls(table.rows, key, weight, table.measures["size"])

    @classmethod
    def measure(cls, rows: DataFrame, key: str, weight: str) -> Lookup:
        """Create a lookup from already materialized rows, measuring their size."""
        return cls(rows, key, weight, rows.agg(_estimate_size_bytes(rows)).first()[0])

    def renamed(self, mapping: dict[str, str]) -> Lookup:
        """Return a copy of the lookup with all of its columns renamed."""
        return Lookup(
            self.rows.withColumnsRenamed(mapping),
            mapping[self.key],
            mapping[self.weight],
            self.size_in_bytes,
        )

    def fits_broadcast(self) -> bool:
        """Return whether the measured size is within the session's broadcast threshold."""
        return self.size_in_bytes <= get_conf_bytes(
            self.rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )

    def attach_to(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Left-join the lookup to `rows` using null-safe equality.

        The whole lookup is broadcast if its measured size is within the session's broadcast threshold.
        Otherwise, up to MAX_HOT_KEYS of the hottest keys are broadcast and the rest use a shuffle join, in which
        hot-key rows are distributed by a hash of `spread_by` to avoid skew. Both strategies give the same result.
        """
        if self.fits_broadcast():
            return null_safe_join(rows, F.broadcast(self.rows), [self.key], "left")

        values = F.struct(*(name for name in self.rows.columns if name != self.key))
        lookup_df = self.rows.select(
            F.col(self.key).alias("_key"), values.alias("_values")
        )
        weight = F.col("_values")[self.weight]
        hot_keys_df = (
            lookup_df.filter(weight >= HOT_KEY_ROWS)
            .orderBy(weight.desc(), "_key")
            .limit(MAX_HOT_KEYS)
        )
        broadcast_df = F.broadcast(hot_keys_df.toDF("_hot_key", "_hot_values"))
        salt = F.xxhash64(spread_by).cast(self.rows.schema[self.key].dataType)
        shuffle_key = F.when(F.col("_hot_values").isNull(), F.col(self.key)).otherwise(
            salt
        )
        return (
            rows.join(
                broadcast_df, F.col(self.key).eqNullSafe(F.col("_hot_key")), "left"
            )
            .join(lookup_df, shuffle_key.eqNullSafe(F.col("_key")), "left")
            .withColumn("_values", F.coalesce("_hot_values", "_values"))
            .select(*rows.columns, "_values.*")
        )


def _estimate_size_bytes(rows: DataFrame) -> Column:
    """Estimate the uncompressed size of numeric and string data: 8 bytes per value and per row, plus string bytes."""
    string_bytes = sum(
        zero_if_null(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return zero_if_null(F.sum(string_bytes + F.lit(8 * (len(rows.columns) + 1))))
