"""Weakly connected components: connected groups of accounts, ignoring payment direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.rows import explode_rows
from paysift.functions.validity import is_laundering
from paysift.operators.distributed.joins import salted_join
from paysift.operators.distributed.lookups import Lookup
from paysift.operators.graph.edges import (
    compute_degrees,
    join_endpoints,
    look_up_endpoints,
)
from paysift.sources.scratch import ScratchTable, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `account` with its connected component label as `group`. `edges` should be materialized.

    `is_odd` is the parity of one walk from the account to the component's representative. If the component
    is bipartite, this gives its bipartition.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each account merges into the
    neighbour with the lowest hash, and the graph shrinks by a constant factor per iteration, so the number of
    iterations is logarithmic in its size regardless of its diameter.
    """
    parity_edges = edges.selectExpr("src", "dst", "src != dst AS is_odd")
    merges = [_choose_groups(parity_edges, seed=0)]
    contracted = ScratchTable(_contract_edges(parity_edges, merges[0]))
    while contracted.count:
        merges.append(_choose_groups(contracted.rows, seed=len(merges)))
        contracted = contracted.replace(_contract_edges(contracted.rows, merges[-1]))

    groups = merges.pop().rows.drop("degree")
    for merge in reversed(merges):
        final_groups = groups.toDF("group", "final_group", "final_is_odd")
        # A later level has no more rows than this one, so it can be broadcast whenever this one can.
        if merge.fits_broadcast():
            joined = merge.rows.join(F.broadcast(final_groups), "group", "left")
        else:
            joined = salted_join(merge.rows, final_groups, ["group"], "left")
        groups = joined.selectExpr(
            "account",
            "coalesce(final_group, group) AS group",
            "is_odd != coalesce(final_is_odd, false) AS is_odd",
        )
    return groups


def with_group_totals(members: DataFrame, *count_cols: str) -> DataFrame:
    """Add `group_id` (the smallest account) and `group_size`, and replace each of `count_cols` with its group sum."""
    sums = [F.sum(name).alias(name) for name in count_cols]
    totals = members.groupBy("group").agg(
        F.min("account").alias("group_id"), F.count("*").alias("group_size"), *sums
    )
    return Lookup.store(totals, "group", "group_size").attach_to(
        members.drop(*count_cols), spread_by="account"
    )


def compute_account_components(edges: DataFrame) -> DataFrame:
    """Return each account with its component's ID (the smallest account), account count and edge count."""
    edges = materialize(edges.select("src", "dst"))
    members = materialize(
        find_connected_components(edges).join(compute_degrees(edges), "account")
    )
    return with_group_totals(members, "out_degree").selectExpr(
        "account",
        "group_id AS component_id",
        "group_size AS account_count",
        "out_degree AS edge_count",
    )


def find_bipartite_groups(edges: DataFrame, min_side_size: int = 2) -> DataFrame:
    """Return the accounts in bipartite components with at least `min_side_size` accounts on each side.

    Side 0 contains the component's smallest account. A self-loop makes a component non-bipartite.
    """
    edges = materialize(edges.select("src", "dst", "is_laundering"))
    members = materialize(find_connected_components(edges))
    bipartite_groups = (
        join_endpoints(edges, members)
        .groupBy(F.col("src_group").alias("group"))
        .agg(
            F.bool_and(F.col("src_is_odd") != F.col("dst_is_odd")).alias("only_across"),
            F.count_if(is_laundering()).alias("laundering_edges"),
        )
        .filter("only_across")
    )
    group_stats = members.groupBy("group").agg(
        F.min(F.struct("account", "is_odd")).alias("smallest"),
        F.count("*").alias("group_size"),
        F.least(F.count_if("is_odd"), F.count_if(~F.col("is_odd"))).alias(
            "smaller_side"
        ),
    )
    qualifying_groups = materialize(
        group_stats.filter(F.col("smaller_side") >= min_side_size).join(
            bipartite_groups, "group"
        )
    )
    return salted_join(members, qualifying_groups, ["group"]).select(
        "account",
        F.col("smallest.account").alias("group_id"),
        (F.col("is_odd") != F.col("smallest.is_odd")).cast("int").alias("side"),
        "group_size",
        "laundering_edges",
    )


def _choose_groups(edges: DataFrame, seed: int) -> Lookup:
    def build_candidate(account_col: str, neighbour_col: str) -> dict[str, object]:
        account_hash, neighbour_hash = (
            F.expr(f"xxhash64({seed}, {endpoint})")
            for endpoint in (account_col, neighbour_col)
        )
        should_merge = neighbour_hash < account_hash
        return {
            "account": F.col(account_col),
            "draw": F.least(account_hash, neighbour_hash),
            "group": F.when(should_merge, F.col(neighbour_col)).otherwise(
                F.col(account_col)
            ),
            "is_odd": should_merge & F.col("is_odd"),
        }

    candidates = edges.select(
        explode_rows(build_candidate("src", "dst"), build_candidate("dst", "src"))
    )
    best_candidates = candidates.groupBy("account").agg(
        F.min(F.struct("draw", "group", "is_odd")).alias("best"),
        F.count("*").alias("degree"),
    )
    return Lookup.store(
        best_candidates.select("account", "best.group", "best.is_odd", "degree"),
        "account",
        "degree",
    )


def _contract_edges(edges: DataFrame, group_lookup: Lookup) -> DataFrame:
    return (
        look_up_endpoints(edges, group_lookup)
        .filter("src_group != dst_group")
        .groupBy(
            F.least("src_group", "dst_group").alias("src"),
            F.greatest("src_group", "dst_group").alias("dst"),
        )
        .agg(F.expr("max(is_odd != (src_is_odd != dst_is_odd)) AS is_odd"))
    )
