"""Detect relays (pass-through transfers): funds forwarded soon after receipt, in the same currency, less a small fee.

Receipts and payments are bucketed into *cells* by account, currency, time block and amount band. A matching payment
falls in the same or next block and the same or next lower band, so each pair joins in exactly one cell. Three steps
limit the cost of high-volume accounts: rows with equal times and amounts are deduplicated into *points*, a sorted
scan prunes points with no match, and cells that are still large are split up by a grid join.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.clock import ONE_DAY, block_start, span_micros
from paysift.operators.distributed.joins import grid_join, salted_join
from paysift.sources.scratch import materialize

POINT_COLUMNS = ("is_receipt", "account", "currency", "at", "amount")

_CELL_KEYS = ("account", "currency", "block", "band")


@dataclass(frozen=True)
class RelayRule:
    """Relay thresholds: the receiver must forward at least `min_share` of a transfer within `max_gap`."""

    max_gap: timedelta = ONE_DAY
    min_share: float = 0.9

    def __post_init__(self) -> None:
        if self.max_gap <= timedelta(0) or not 0 < self.min_share < 1:
            raise ValueError(
                f"A relay needs a positive gap and a share between 0 and 1: {self}"
            )


DEFAULT_RELAY_RULE = RelayRule()


def find_pass_through_pairs(
    incoming: DataFrame, outgoing: DataFrame, rule: RelayRule = DEFAULT_RELAY_RULE
) -> DataFrame:
    """Return one row per relay with both transaction IDs, the intermediary account and the hold time in whole minutes.

    The inputs are scanned several times, so they should be materialized.
    """
    pairs = join_relay_pairs(
        build_candidate_points(build_transfer_endpoints(incoming, outgoing), rule), rule
    )
    for prefix, account_col, transfers in (
        ("in", "dst", incoming),
        ("out", "src", outgoing),
    ):
        prefixed_cols = [
            f"{name} AS {prefix}_{name}" for name in ("at", "amount", "tx_id")
        ]
        tx_id_lookup = transfers.selectExpr(
            f"{account_col} AS account", "currency", *prefixed_cols
        )
        pairs = grid_join(materialize(pairs), tx_id_lookup, tx_id_lookup.columns[:-1])
    return pairs.selectExpr(
        "in_tx_id",
        "out_tx_id",
        "account",
        "int((out_at - in_at) DIV 60000000) AS held_minutes",
    )


def build_transfer_endpoints(incoming: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Union incoming transfers as receipts (`account` = `dst`) with outgoing ones as payments (`account` = `src`)."""
    receipts = incoming.selectExpr("*", "true AS is_receipt", "dst AS account")
    return receipts.unionByName(
        outgoing.selectExpr("*", "false AS is_receipt", "src AS account")
    )


def build_candidate_points(endpoints: DataFrame, rule: RelayRule) -> DataFrame:
    """Materialize each point from `build_transfer_endpoints` in every cell where it may have a match.

    Within a cell, a point's matches are bounded on only one side in both time and amount, so a running minimum or
    maximum shows whether any exist. The only false positives come from the padding in the band width.
    """
    gap_micros = span_micros(rule.max_gap)
    amount = F.col("amount")
    is_receipt = F.col("is_receipt")
    # Bands are slightly wider than the maximum fee, so rounding errors cannot put a match two bands apart.
    band = F.floor(F.log(amount) / (-1.001 * math.log(rule.min_share)))
    # Shifting moves a receipt to its deadline in the next block, and a payment to the next higher band.
    is_shifted = F.col("is_shifted")
    bucketed = (
        endpoints.select(*POINT_COLUMNS, "tx_id")
        .dropna()
        .withColumn("is_shifted", F.explode(F.lit([False, True])))
        .withColumn(
            "moment",
            F.col("at") + F.when(is_receipt & is_shifted, gap_micros).otherwise(0),
        )
        .withColumn("block", block_start(F.col("moment"), rule.max_gap))
        .withColumn("band", band + (~is_receipt & is_shifted).cast("int"))
    )
    # Most cells contain only receipts or only payments, so prune them before sorting.
    cell_flags = bucketed.groupBy(*_CELL_KEYS).agg(
        (F.bool_or(is_receipt) > F.bool_and(is_receipt)).alias("has_both")
    )
    mixed_cells = materialize(cell_flags.filter("has_both").select(*_CELL_KEYS))
    points = (
        salted_join(bucketed, mixed_cells, _CELL_KEYS, "left_semi")
        .drop("tx_id")
        .distinct()
    )

    def has_match(look_ahead: bool) -> Column:
        sort_order = [
            (F.desc if look_ahead else F.asc)(name) for name in ("moment", "is_receipt")
        ]
        scan_window = (
            Window.partitionBy(*_CELL_KEYS)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        min_paid = F.min(F.when(~is_receipt & ~is_shifted, amount)).over(scan_window)
        max_paid = F.max(F.when(~is_receipt & is_shifted, amount)).over(scan_window)
        received = F.when(is_receipt & (is_shifted == look_ahead), amount)
        is_forwarded = (min_paid < amount) | (max_paid >= amount * rule.min_share)
        return (
            F.when(is_receipt, (is_shifted != look_ahead) & is_forwarded)
            .when(
                is_shifted, amount >= F.min(received).over(scan_window) * rule.min_share
            )
            .otherwise(amount < F.max(received).over(scan_window))
        )

    flagged_points = points.withColumn(
        "has_partner", has_match(look_ahead=False) | has_match(look_ahead=True)
    )
    return materialize(
        flagged_points.filter("has_partner").select(*POINT_COLUMNS, "block", "band")
    )


def join_relay_pairs(points: DataFrame, rule: RelayRule, *extra_keys: str) -> DataFrame:
    """Join receipts to the payments that relay them, matching on the cell keys and any `extra_keys`.

    Expects materialized points from `build_candidate_points`. Non-key columns are prefixed with `in_` or `out_`.
    """
    join_keys = [*_CELL_KEYS, *extra_keys]
    value_cols = [
        name for name in points.columns if name not in (*join_keys, "is_receipt")
    ]
    receipts, payments = (
        points.filter(condition).selectExpr(
            *join_keys, *(f"{name} AS {prefix}_{name}" for name in value_cols)
        )
        for prefix, condition in (("in", "is_receipt"), ("out", "NOT is_receipt"))
    )
    received = F.col("in_amount")
    paid = F.col("out_amount")
    is_within_gap = (F.col("out_at") - F.col("in_at")).between(
        1, span_micros(rule.max_gap)
    )
    pairs = grid_join(receipts, payments, join_keys)
    return pairs.filter(
        is_within_gap & (paid < received) & (paid >= received * rule.min_share)
    ).drop("block", "band")
