"""Build the feature table: one row per payment with the 14 model inputs.

Account profiles cover the full history, so a payment's features include data from later payments.
`history.point_in_time_profiles` computes the same features without this look-ahead bias.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.concurrency import run_concurrently
from paysift.functions.numbers import zero_if_null
from paysift.functions.payment import (
    amount_ratio,
    is_cross_currency,
    is_night,
    finite_amount_received,
)
from paysift.operators.distributed.lookups import Lookup
from paysift.operators.distributed.running import with_range_partitioned_prior_totals
from paysift.operators.features.profiles import (
    COUNT_FEATURES,
    receiver_profiles,
    sender_profiles,
)
from paysift.schema import FEATURE_COLUMNS

# The join key of each lookup table, and the column holding the payment count per key.
FORMAT_KEY = {"key": "payment_format", "weight": "payment_count"}
SENDER_KEY = {"key": "from_account", "weight": "from_tx_count"}
RECEIVER_KEY = {"key": "to_account", "weight": "to_tx_count"}


def with_row_features(payments: DataFrame) -> DataFrame:
    """Add the row-level features and `hour`. Non-finite `amount_received` values become null."""
    return payments.withColumns(
        {
            "amount_received": finite_amount_received(),
            "is_cross_currency": is_cross_currency().cast("double"),
            "amount_ratio": amount_ratio(),
            "hour": F.hour("tx_ts"),
            "is_night": is_night().cast("double"),
        }
    )


def format_codes(payments: DataFrame) -> DataFrame:
    """Return a 1-based index (byte order, nulls first) and a payment count for each payment format."""
    formats = payments.groupBy("payment_format").agg(
        F.count("*").alias("payment_count")
    )
    ranked = with_range_partitioned_prior_totals(
        formats.withColumn("formats", F.lit(1)),
        [],
        ["payment_format"],
        {"formats": F.sum},
    )
    code = (zero_if_null("formats_before") + 1).cast("double")
    return ranked.select(
        "payment_format", code.alias("payment_format_idx"), "payment_count"
    )


@dataclass(frozen=True)
class FeatureLookups:
    """Lookup tables for the features that depend on other payments: format codes and account profiles."""

    format_codes: Lookup
    senders: Lookup
    receivers: Lookup

    @classmethod
    def learn(
        cls, payments: DataFrame, *, exact: bool = False, codes: Lookup | None = None
    ) -> FeatureLookups:
        """Build the lookups. `exact` enables exact distinct counts, and `codes` overrides the format codes."""
        aggregations = {
            "format_codes": lambda: codes
            or Lookup.store(format_codes(payments), **FORMAT_KEY),
            "senders": lambda: Lookup.store(
                sender_profiles(payments, exact=exact), **SENDER_KEY
            ),
            "receivers": lambda: Lookup.store(
                receiver_profiles(payments, exact=exact), **RECEIVER_KEY
            ),
        }
        return cls(**run_concurrently(payments.sparkSession, aggregations))

    def features_of(self, payments: DataFrame) -> DataFrame:
        """Build the feature table for any payments. Unseen accounts get zero counts; unseen formats get a null code."""
        features = with_row_features(payments)
        for lookup in (self.format_codes, self.senders, self.receivers):
            features = lookup.attach_to(features, spread_by="tx_id")
        return features.select("tx_id", *FEATURE_COLUMNS, "is_laundering").fillna(
            0, list(COUNT_FEATURES)
        )


def build_feature_table(payments: DataFrame, *, exact: bool = False) -> DataFrame:
    """Build the feature table with lookups from the same payments. `exact` enables exact distinct counts."""
    return FeatureLookups.learn(payments, exact=exact).features_of(payments)
