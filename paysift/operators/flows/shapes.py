"""Classify connected components of laundering payments into the eight pattern types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.flows.relays import DEFAULT_RELAY_RULE
from paysift.operators.graph.edges import (
    build_degree_aggregates,
    explode_edge_endpoints,
)
from paysift.schema import (
    BIPARTITE,
    CYCLE,
    FAN_IN,
    FAN_OUT,
    GATHER_SCATTER,
    RANDOM,
    SCATTER_GATHER,
    STACK,
)

# Minimum fraction of a component's edges that a shape must cover. This tolerates a few unlabelled payments.
MIN_FIT = 0.8
# Minimum in-degree or out-degree within a component for an account to count as a hub.
HUB_DEGREE = 3


def classify_group_shapes(component_payments: DataFrame) -> DataFrame:
    """Classify each `group` from `cases.with_connected_components` and count its `nodes` and `hubs`.

    `shape` is the pattern type formed by its distinct edges, or null if none matches. `nearest` is the closest
    bipartite or fan pattern, for use as a fallback. Groups containing only self-loops are omitted.
    """
    node_count = F.col("nodes")
    edge_count = F.col("edges")
    relay_count = F.col("relays")
    hub_count = F.col("hubs")
    max_out_degree = F.col("widest_out")
    max_in_degree = F.col("widest_in")

    def meets_min_fit(count: Column) -> Column:
        return (count >= 2) & (count >= MIN_FIT * edge_count)

    is_chain = (
        (hub_count == 0) & (edge_count < node_count) & meets_min_fit(relay_count + 1)
    )
    has_two_fans = (
        (hub_count <= 2)
        & (edge_count >= node_count)
        & meets_min_fit(max_out_degree + max_in_degree)
        & meets_min_fit(2 * relay_count)
    )
    is_bipartite = F.col("only_across") & (edge_count >= node_count)
    shape = (
        F.when(
            F.col("has_ring") & (edge_count == node_count) & meets_min_fit(relay_count),
            CYCLE,
        )
        .when((hub_count <= 1) & meets_min_fit(F.col("widest_turn")), GATHER_SCATTER)
        .when((hub_count <= 1) & meets_min_fit(max_out_degree), FAN_OUT)
        .when((hub_count <= 1) & meets_min_fit(max_in_degree), FAN_IN)
        .when(
            has_two_fans & (max_out_degree >= 2) & (max_in_degree >= 2), SCATTER_GATHER
        )
        .when(is_bipartite & meets_min_fit(edge_count - F.col("leaves")), BIPARTITE)
        .when(is_chain & (F.col("skimming_relays") >= MIN_FIT * relay_count), STACK)
        .when(is_chain, RANDOM)
    )
    nearest_shape = (
        F.when(is_bipartite, BIPARTITE)
        .when(max_in_degree > max_out_degree, FAN_IN)
        .otherwise(FAN_OUT)
    )
    return _compute_group_stats(component_payments).select(
        "group", "nodes", "hubs", shape.alias("shape"), nearest_shape.alias("nearest")
    )


def _compute_group_stats(component_payments: DataFrame) -> DataFrame:
    edges = (
        component_payments.filter("from_account != to_account")
        .groupBy(
            "group",
            F.col("from_account").alias("src"),
            F.col("to_account").alias("dst"),
        )
        .agg(
            F.max(F.struct("amount_paid", "payment_currency")).alias("largest"),
            F.expr("bool_and(src_is_odd != dst_is_odd) AS is_across"),
        )
    )
    is_outgoing = F.col("is_outgoing")
    amount = F.col("largest.amount_paid")
    currency = F.col("largest.payment_currency")
    has_one_currency = (F.min(currency) == F.max(currency)) & (
        F.count(currency) == F.count("*")
    )
    outflow_ratio = F.sum(F.when(is_outgoing, amount)) / F.sum(
        F.when(~is_outgoing, amount)
    )
    account_stats = (
        explode_edge_endpoints(edges)
        .groupBy("group", "account")
        .agg(
            *build_degree_aggregates(),
            F.when(has_one_currency, outflow_ratio).alias("share"),
            F.bool_and("is_across").alias("across"),
        )
    )
    forwarded_share = F.col("share")
    degree = F.col("out_degree") + F.col("in_degree")
    min_degree = F.least("out_degree", "in_degree")
    return account_stats.groupBy("group").agg(
        F.count("*").alias("nodes"),
        F.sum("out_degree").alias("edges"),
        F.max("out_degree").alias("widest_out"),
        F.max("in_degree").alias("widest_in"),
        F.max(F.when(min_degree >= 2, degree)).alias("widest_turn"),
        F.count_if(F.greatest("out_degree", "in_degree") >= HUB_DEGREE).alias("hubs"),
        F.count_if(degree == 1).alias("leaves"),
        F.count_if(min_degree >= 1).alias("relays"),
        F.count_if(
            (forwarded_share >= DEFAULT_RELAY_RULE.min_share) & (forwarded_share < 1)
        ).alias("skimming_relays"),
        ((F.min("out_degree") > 0) | (F.min("in_degree") > 0)).alias("has_ring"),
        F.bool_and("across").alias("only_across"),
    )
