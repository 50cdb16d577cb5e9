"""Detect layering as chains of relays. Identical transfers are deduplicated into one *hop* during the search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.rows import union_all
from paysift.operators.distributed.joins import (
    broadcast_or_grid_join,
    grid_join,
    salted_join,
)
from paysift.operators.flows.relays import (
    POINT_COLUMNS,
    DEFAULT_RELAY_RULE,
    RelayRule,
    build_candidate_points,
    join_relay_pairs,
    build_transfer_endpoints,
)
from paysift.sources.scratch import ScratchTable, materialize

_HOP_COLUMNS = ("src", "dst", "at", "amount", "currency", "is_laundering")
_HOPS_PER_CHECKPOINT = 3


def find_stack_chains(
    transfers: DataFrame, rule: RelayRule = DEFAULT_RELAY_RULE
) -> DataFrame:
    """Find maximal relay chains of three or more transfers with no repeated account."""
    has_duplicates = (F.count("*") > 1).alias("has_copies")
    hops = materialize(
        transfers.groupBy(*_HOP_COLUMNS).agg(
            F.min("tx_id").alias("tx_id"), has_duplicates
        )
    )
    links = _build_chain_links(hops, rule)
    chains = _filter_maximal_chains(
        _expand_chains(_build_seed_chains(links), links), links
    )
    canonical_hops = hops.filter("has_copies").select(
        *_HOP_COLUMNS, F.col("tx_id").alias("original")
    )
    return _expand_duplicate_hops(
        chains,
        salted_join(transfers, canonical_hops, _HOP_COLUMNS).select(
            "original", "tx_id"
        ),
    ).selectExpr(
        "array_join(CAST(tx_ids AS ARRAY<STRING>), '>') AS tx_ids",
        "size(tx_ids) AS hops",
        "laundering_hops",
        "accounts[0] AS src",
        "element_at(accounts, -1) AS dst",
        "first_amount",
        "last_amount",
    )


def _build_chain_links(hops: DataFrame, rule: RelayRule) -> DataFrame:
    """Build the relay pairs that include a *middle* hop, one with both a predecessor and a successor.

    Every link in a chain of three or more hops has one, so the many dead-end pairs at a high-volume account are
    never materialized.
    """
    endpoints = build_transfer_endpoints(hops, hops)
    is_middle = F.expr(
        "bool_or(is_receipt) OVER (PARTITION BY tx_id) > bool_and(is_receipt) OVER (PARTITION BY tx_id)"
    )
    # A middle hop's payment can join any receipt; other payments can only join a middle hop's receipt.
    middle_join_key = F.expr(
        "explode(if(is_receipt, array_distinct(array(true, NOT is_middle)), array(is_middle)))"
    )
    candidates = salted_join(
        endpoints, build_candidate_points(endpoints, rule), POINT_COLUMNS
    ).withColumn("is_middle", is_middle)
    keyed_candidates = materialize(
        candidates.withColumn("meets_middle", middle_join_key).drop("is_middle")
    )
    return materialize(join_relay_pairs(keyed_candidates, rule, "meets_middle"))


def _build_seed_chains(links: DataFrame) -> DataFrame:
    """Build a single-hop chain for each hop that could start a maximal chain.

    A hop with a predecessor qualifies only if its chain returns to that predecessor's sender, which requires the
    sender to receive a later, smaller payment.
    """
    receipt_bounds = links.groupBy(F.col("out_dst").alias("in_src"), "currency").agg(
        F.max("out_at").alias("latest"), F.min("out_amount").alias("least")
    )
    non_seed_hops = (
        salted_join(links, receipt_bounds, ["in_src", "currency"], "left")
        .filter("latest IS NULL OR latest < out_at OR least > out_amount")
        .selectExpr("out_tx_id AS last_tx_id")
    )
    chains = links.filter("meets_middle").selectExpr(
        "in_tx_id AS last_tx_id",
        "array(in_tx_id) AS tx_ids",
        "array(in_src, in_dst) AS accounts",
        "array_repeat(in_tx_id, int(in_has_copies)) AS copied",
        "int(in_is_laundering <=> 1) AS laundering_hops",
        "in_amount AS first_amount",
        "in_amount AS last_amount",
    )
    return chains.distinct().join(non_seed_hops.distinct(), "last_tx_id", "left_anti")


def _expand_chains(seed_chains: DataFrame, links: DataFrame) -> DataFrame:
    """Enumerate all chains of three or more hops that start from a seed chain."""
    next_hops = links.selectExpr(
        "in_tx_id AS last_tx_id",
        *(name for name in links.columns if name.startswith("out_"))
    )
    frontier = materialize(seed_chains)
    length = 1
    checkpoints = []
    while True:
        levels = []
        for _ in range(_HOPS_PER_CHECKPOINT):
            frontier = _extend_by_one_hop(
                broadcast_or_grid_join(frontier, next_hops, ["last_tx_id"])
            )
            levels.append(frontier)
        length += _HOPS_PER_CHECKPOINT
        chains = ScratchTable(union_all(*levels), longest=F.max(F.size("tx_ids")))
        checkpoints.append(chains.rows)
        if chains.measures["longest"] != length:
            return union_all(*checkpoints).filter(F.size("tx_ids") >= 3)
        frontier = chains.rows.filter(F.size("tx_ids") == length)


def _extend_by_one_hop(chains_and_links: DataFrame) -> DataFrame:
    return chains_and_links.filter("NOT array_contains(accounts, out_dst)").selectExpr(
        "out_tx_id AS last_tx_id",
        "tx_ids || array(out_tx_id) AS tx_ids",
        "accounts || array(out_dst) AS accounts",
        "copied || array_repeat(out_tx_id, int(out_has_copies)) AS copied",
        "laundering_hops + int(out_is_laundering <=> 1) AS laundering_hops",
        "first_amount",
        "out_amount AS last_amount",
    )


def _filter_maximal_chains(chains: DataFrame, links: DataFrame) -> DataFrame:
    prefixes = chains.selectExpr(
        "slice(tx_ids, 1, size(tx_ids) - 1) AS tx_ids"
    ).distinct()
    terminal_chains = materialize(chains.join(prefixes, "tx_ids", "left_anti"))
    predecessor_senders = links.selectExpr(
        "out_tx_id AS first_tx_id", "in_src"
    ).distinct()
    suffixes = (
        broadcast_or_grid_join(
            terminal_chains.selectExpr(
                "tx_ids", "accounts", "tx_ids[0] AS first_tx_id"
            ),
            predecessor_senders,
            ["first_tx_id"],
        )
        .filter("NOT array_contains(accounts, in_src)")
        .select("tx_ids")
    )
    return terminal_chains.join(suffixes.distinct(), "tx_ids", "left_anti")


def _expand_duplicate_hops(chains: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one chain per combination of duplicate transfers, substituting one hop per iteration."""
    completed, duplicates_table = [], None
    while True:
        table = ScratchTable(chains, waiting=F.count_if(F.size("copied") > 0))
        completed.append(table.rows.filter("size(copied) = 0"))
        if not table.measures["waiting"]:
            return union_all(*completed)
        duplicates_table = duplicates_table or ScratchTable(duplicates)
        pending = table.rows.filter("size(copied) > 0").withColumn(
            "original", F.get("copied", 0)
        )
        column_updates = {
            "tx_ids": F.expr("transform(tx_ids, id -> if(id = original, tx_id, id))"),
            "copied": F.expr("array_remove(copied, original)"),
        }
        chains = (
            grid_join(pending, duplicates_table.rows, ["original"])
            .withColumns(column_updates)
            .drop("original", "tx_id")
        )
