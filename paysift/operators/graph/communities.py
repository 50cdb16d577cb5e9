"""Community detection: groups of accounts with more internal edges than their degrees would predict."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numbers import zero_if_null
from paysift.functions.rows import explode_rows
from paysift.functions.validity import is_laundering
from paysift.operators.distributed.joins import salted_join
from paysift.operators.distributed.lookups import Lookup
from paysift.operators.distributed.running import with_range_partitioned_prior_totals
from paysift.operators.graph.edges import (
    explode_edge_endpoints,
    join_endpoints,
    drop_self_loops,
)
from paysift.sources.scratch import ScratchTable, materialize


def find_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.01
) -> DataFrame:
    """Return each `account` in the graph with its community label as `group`. Communities are connected.

    Uses agglomerative modularity optimisation (Auer and Bisseling, 2012). In each iteration, every group selects
    the neighbour with the highest modularity gain and merges into it if that neighbour is larger and is not itself
    moving. The graph is then contracted. Iteration stops once the gain is at most `tolerance` times the cumulative
    gain; with a tolerance of 0, it continues until no merge improves modularity. A higher `resolution` gives
    smaller communities.
    """
    unit_weight_edges = drop_self_loops(edges).withColumn("weight", F.lit(1))
    weighted_edges = ScratchTable(
        _to_undirected_edges(unit_weight_edges, F.col("src"), F.col("dst")),
        edges=F.sum("weight"),
    )
    null_model_scale = resolution / (2 * (weighted_edges.measures["edges"] or 1))
    merges, total_gain = [], 0.0
    for seed in itertools.count():
        proposals = ScratchTable(
            _propose_merges(weighted_edges.rows, null_model_scale, seed),
            gain=zero_if_null(F.sum("gain")),
        )
        source_groups = proposals.rows.selectExpr("account AS group")
        merges.append(
            materialize(
                salted_join(
                    proposals.rows, source_groups, ["group"], "left_anti"
                ).select("account", "group")
            )
        )
        total_gain += proposals.measures["gain"]
        if proposals.measures["gain"] <= tolerance * total_gain:
            break
        regrouped = join_endpoints(weighted_edges.rows, merges[-1], "left")
        weighted_edges = weighted_edges.replace(
            _to_undirected_edges(
                regrouped,
                F.coalesce("src_group", "src"),
                F.coalesce("dst_group", "dst"),
            )
        )

    # Resolve merges in reverse order, so each merged group inherits its target's final community.
    assignments = merges.pop()
    for merge in reversed(merges):
        resolved = salted_join(
            merge, assignments.toDF("group", "final_group"), ["group"], "left"
        )
        assignments = assignments.unionByName(
            materialize(
                resolved.selectExpr("account", "coalesce(final_group, group) AS group")
            )
        )
    members = (
        explode_edge_endpoints(edges)
        .select("account")
        .distinct()
        .join(assignments, "account", "left")
    )
    return materialize(
        members.selectExpr("account", "coalesce(group, account) AS group")
    )


def rank_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.01
) -> DataFrame:
    """Return each account with its community, ranked from 1 by the share of internal edges that are laundering.

    `community_id` is the community's smallest account, and `outer_edges` counts edges to or from other communities.
    Ties are broken by laundering edge count, descending. See `find_communities` for the parameters.
    """
    edges = materialize(edges.select("src", "dst", "is_laundering"))
    members = find_communities(edges, resolution, tolerance)
    is_internal = F.col("src_group") == F.col("dst_group")
    edge_stats = (
        join_endpoints(edges, members)
        .withColumn(
            "group", F.explode(F.array_distinct(F.array("src_group", "dst_group")))
        )
        .groupBy("group")
        .agg(
            F.count_if(is_internal).alias("inner_edges"),
            F.count_if(~is_internal).alias("outer_edges"),
            F.count_if(is_internal & is_laundering()).alias("laundering_edges"),
        )
        .withColumn(
            "laundering_share",
            zero_if_null(F.try_divide("laundering_edges", "inner_edges")),
        )
    )
    sizes = members.groupBy("group").agg(
        F.min("account").alias("community_id"), F.count("*").alias("account_count")
    )
    rank_order = [
        F.desc("laundering_share"),
        F.desc("laundering_edges"),
        "community_id",
    ]
    communities = sizes.join(edge_stats, "group").withColumn("places", F.lit(1))
    ranked = (
        with_range_partitioned_prior_totals(
            communities, [], rank_order, {"places": F.sum}
        )
        .withColumn("community_rank", zero_if_null("places_before") + 1)
        .drop("places", "places_before")
    )
    return (
        Lookup.store(ranked, "group", "account_count")
        .attach_to(members, spread_by="account")
        .drop("group")
    )


def _to_undirected_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def _propose_merges(edges: DataFrame, null_model_scale: float, seed: int) -> DataFrame:
    """Return groups (`account`) whose best merge target (`group`) is larger, with the gain in units of edges."""
    volumes = (
        explode_edge_endpoints(edges)
        .groupBy("account")
        .agg(F.sum("weight").alias("volume"))
    )
    gain = F.col("weight") - F.col("src_volume") * null_model_scale * F.col(
        "dst_volume"
    )
    dst_is_larger = F.expr(
        f"if(dst_volume = src_volume, xxhash64({seed}, dst) > xxhash64({seed}, src), dst_volume > src_volume)"
    )
    both_directions = explode_rows(
        {"account": F.col("src"), "group": F.col("dst"), "is_larger": dst_is_larger},
        {"account": F.col("dst"), "group": F.col("src"), "is_larger": ~dst_is_larger},
    )
    return (
        join_endpoints(drop_self_loops(edges), volumes)
        .filter(gain > 0)
        .select(
            gain.alias("gain"),
            F.expr(f"xxhash64({seed}, src, dst) AS draw"),
            both_directions,
        )
        .groupBy("account")
        .agg(F.max(F.struct("gain", "draw", "group", "is_larger")).alias("best"))
        .filter("best.is_larger")
        .select("account", "best.group", "best.gain")
    )
