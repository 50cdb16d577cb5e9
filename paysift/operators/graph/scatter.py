"""Scatter-gather: money leaves one account and reaches another through several intermediaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.validity import is_laundering
from paysift.operators.graph.edges import (
    compute_degrees,
    join_endpoints,
    drop_self_loops,
)
from paysift.sources.scratch import ScratchTable, materialize

# An account is a hub if both its degrees exceed the degree threshold, or their product exceeds the route threshold.
HUB_DEGREE_THRESHOLD = 32
HUB_ROUTE_THRESHOLD = 500_000


def find_scatter_gather_pairs(
    edges: DataFrame,
    min_intermediaries: int = 2,
    busy_degree: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return ordered account pairs with at least `min_intermediaries` two-hop routes, and their laundering edge counts.

    Routes through a non-hub account number at most `busy_degree` per edge, so they are enumerated directly.
    Enumerating those through a hub would produce a cross product of its payers and payees, although a pair
    qualifies only if it has a second route. A route through a hub that outranks both endpoints is therefore
    *deferred*: it is looked up only for pairs that have an enumerated route or share two such hubs.
    """
    if min_intermediaries < 2:
        raise ValueError("Scatter-gather needs at least 2 intermediaries.")
    labelled_edges = materialize(
        drop_self_loops(edges).select(
            "src", "dst", is_laundering().cast("long").alias("dirty")
        )
    )
    route_count = F.col("in_degree").cast("double") * F.col("out_degree")
    is_hub = (F.least("out_degree", "in_degree") > busy_degree) | (
        route_count > HUB_ROUTE_THRESHOLD
    )
    accounts = ScratchTable(
        compute_degrees(labelled_edges).select(
            "account",
            F.expr("out_degree + in_degree AS degree"),
            is_hub.alias("is_busy"),
        ),
        busy=F.count_if("is_busy"),
    )
    if accounts.measures["busy"]:
        routes = _find_hub_routes(
            materialize(join_endpoints(labelled_edges, accounts.rows))
        )
    else:
        routes = _select_first_hops(labelled_edges).join(
            _select_second_hops(labelled_edges), "via"
        )
    return (
        drop_self_loops(routes)
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("intermediaries"),
            F.expr("sum(first_dirty + second_dirty) AS laundering_edges"),
        )
        .filter(F.col("intermediaries") >= min_intermediaries)
    )


def _select_first_hops(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("src", "dst AS via", "dirty AS first_dirty")


def _select_second_hops(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("src AS via", "dst", "dirty AS second_dirty")


def _find_hub_routes(edges: DataFrame) -> DataFrame:
    """Return all routes for pairs with at least two. Some single-route pairs may also be included."""
    dst_outranks_src = F.expr(
        "dst_degree > src_degree OR (dst_degree = src_degree AND dst > src)"
    )
    enters_hub = F.col("dst_is_busy") & dst_outranks_src
    leaves_hub = F.col("src_is_busy") & ~dst_outranks_src
    hub_in_edges = _select_first_hops(edges.filter(enters_hub))
    hub_out_edges = _select_second_hops(edges.filter(leaves_hub))
    enumerated_routes = materialize(
        _select_first_hops(edges.filter(~enters_hub))
        .join(_select_second_hops(edges), "via")
        .unionByName(
            hub_in_edges.join(_select_second_hops(edges.filter(~leaves_hub)), "via")
        )
    )
    pairs_sharing_hubs = _build_hub_pairs(hub_in_edges, "src").join(
        _build_hub_pairs(hub_out_edges, "dst"), ["via", "other_via"]
    )
    candidates = (
        enumerated_routes.select("src", "dst")
        .union(pairs_sharing_hubs.select("src", "dst"))
        .distinct()
    )
    return enumerated_routes.unionByName(
        candidates.join(hub_in_edges, "src").join(hub_out_edges, ["via", "dst"])
    )


def _build_hub_pairs(hops: DataFrame, endpoint: str) -> DataFrame:
    """Return each pair of hubs adjacent to an account. With n edges, at most sqrt(2n) neighbours outrank it."""
    hubs = hops.select(endpoint, "via")
    return hubs.join(hubs.withColumnRenamed("via", "other_via"), endpoint).filter(
        "via < other_via"
    )
