"""Prune dead-end accounts, which have only outgoing or only incoming edges and so cannot be part of a cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.distributed.joins import HOT_KEY_ROWS, pinned_join
from paysift.operators.graph.edges import (
    build_degree_aggregates,
    build_degree_lookup,
    compute_degrees,
    explode_edge_endpoints,
    join_endpoints,
    look_up_endpoints,
)
from paysift.sources.scratch import ScratchTable

# Keep pruning while a pass retains less than this fraction of the edges. The stopping point does not affect results.
_TRIM_RATIO_THRESHOLD = 0.75
# Removing a few dead ends can expose many more, so each pass prunes several layers.
_LAYERS_PER_PASS = 3
_HAS_IN_AND_OUT_EDGES = "least(out_degree, in_degree) > 0"
# Rank by the integer log2 of the account's degree, with its unique numeric ID as the tiebreaker.
_RANK_EXPR = "shiftleft(bigint(log2(out_degree + in_degree)), 56) + account"


def trim_dead_ends(edges: DataFrame) -> ScratchTable:
    """Return the edges that may be part of a cycle, with `src_rank` and `dst_rank` added.

    `edges` must be materialized and deduplicated. Ranks uniquely identify accounts, and an account with a much
    higher degree has a higher rank. Only the first layer is pruned by account name; that step assigns numeric IDs
    to the remaining accounts, so later layers shuffle only those IDs.
    """
    # Keep high-degree dead ends in the lookup, with a null ID, so their edges are also spread across tasks.
    lookup_filter = (
        f"{_HAS_IN_AND_OUT_EDGES} OR out_degree + in_degree >= {HOT_KEY_ROWS}"
    )
    vertex_id = F.expr(
        f"if({_HAS_IN_AND_OUT_EDGES}, monotonically_increasing_id(), NULL)"
    )
    accounts = build_degree_lookup(
        compute_degrees(edges).filter(lookup_filter).withColumn("number", vertex_id)
    )
    indexed_edges = ScratchTable(
        look_up_endpoints(edges, accounts)
        .select(
            F.struct(*edges.columns).alias("link"),
            *(F.col(f"{end}_number").alias(end) for end in ("src", "dst")),
        )
        .dropna(subset=["src", "dst"])
    )
    core_accounts = _find_core_accounts(indexed_edges.rows)
    ranked_edges = join_endpoints(
        indexed_edges.rows,
        core_accounts.rows.selectExpr("account", f"{_RANK_EXPR} AS rank"),
    )
    remaining_edges = indexed_edges.replace(
        ranked_edges.select("link.*", "src_rank", "dst_rank")
    )
    core_accounts.discard()
    return remaining_edges


def _find_core_accounts(edges: DataFrame) -> ScratchTable:
    """Iteratively prune dead ends and return the degrees of the remaining accounts.

    Each has both an edge to and an edge from the accounts left by the previous iteration.
    """
    endpoints = ScratchTable(
        explode_edge_endpoints(edges).select("account", "counterparty", "is_outgoing")
    )
    remaining = endpoints.rows
    core = None
    prev_count = endpoints.count
    with pinned_join(endpoints, "counterparty") as join_pinned:
        while True:
            for _ in range(_LAYERS_PER_PASS):
                accounts = (
                    remaining.groupBy("account")
                    .agg(*build_degree_aggregates())
                    .filter(_HAS_IN_AND_OUT_EDGES)
                )
                remaining = join_pinned(accounts.selectExpr("account AS counterparty"))
            write = core.replace if core else ScratchTable
            core = write(
                accounts, ends=F.expr("coalesce(sum(out_degree + in_degree), 0)")
            )
            if not 0 < core.measures["ends"] < _TRIM_RATIO_THRESHOLD * prev_count:
                break
            remaining, prev_count = (
                join_pinned(core.rows.selectExpr("account AS counterparty")),
                core.measures["ends"],
            )
    endpoints.discard()
    return core
