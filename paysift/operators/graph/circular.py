"""Strongly connected components: groups in which every account can reach every other, by paths of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.rows import union_all
from paysift.functions.validity import is_laundering
from paysift.operators.distributed.joins import pinned_join, salted_join
from paysift.operators.graph.components import with_group_totals
from paysift.operators.graph.edges import (
    explode_edge_endpoints,
    join_endpoints,
    drop_self_loops,
)
from paysift.operators.graph.trimming import trim_dead_ends
from paysift.sources.scratch import ScratchTable, materialize

_HOPS_PER_CHECKPOINT = 3
_LABEL_JOIN_KEYS = ("is_outgoing", "counterparty")


def find_circular_flow_groups(edges: DataFrame) -> DataFrame:
    """Return accounts in strongly connected components of two or more, with component size and internal edge counts."""
    non_loop_edges = materialize(
        drop_self_loops(edges).select("src", "dst", "is_laundering")
    )
    members = materialize(
        _find_intra_component_edges(non_loop_edges)
        .groupBy(F.col("src").alias("account"), "group")
        .agg(
            F.count("*").alias("inner_edges"),
            F.count_if(is_laundering()).alias("laundering_edges"),
        )
    )
    return with_group_totals(members, "inner_edges", "laundering_edges").select(
        "account", "group_id", "group_size", "inner_edges", "laundering_edges"
    )


def _find_intra_component_edges(edges: DataFrame) -> DataFrame:
    """Return the edges within each strongly connected component, with the component label as `group`.

    Each account gets a unique pseudorandom ID, and the minimum ID is propagated in both directions. An account
    whose downstream and upstream labels match belongs to that ID's component. Members of a component share both
    labels, so edges whose endpoints differ are dropped, and the next iteration searches all unresolved subgraphs.
    """
    resolved_dfs = []
    while True:
        # xxhash64 is a bijection on bigints, so the IDs stay unique.
        hashed_edges = trim_dead_ends(edges).rows.select(
            F.struct(*edges.columns).alias("link"),
            *(
                F.xxhash64(f"{endpoint}_rank").alias(endpoint)
                for endpoint in ("src", "dst")
            ),
        )
        group_expr = f"if(src_downstream = src_upstream, '{len(resolved_dfs)}:' || src_upstream, NULL) AS group"
        same_label_edges = ScratchTable(
            join_endpoints(hashed_edges, _propagate_min_labels(hashed_edges))
            .filter("src_downstream = dst_downstream AND src_upstream = dst_upstream")
            .selectExpr("link.*", group_expr),
            unsettled=F.count_if(F.col("group").isNull()),
        )
        resolved_dfs.append(same_label_edges.rows.filter("group IS NOT NULL"))
        if not same_label_edges.measures["unsettled"]:
            return union_all(*resolved_dfs)
        edges = same_label_edges.rows.filter("group IS NULL").drop("group")


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Return the minimum ID each account reaches (`downstream`) and is reached by (`upstream`), including its own.

    Each account reads labels from its neighbours and from the account its current label points to. This pointer
    jumping converges on a long cycle in far fewer steps than the cycle's length. In a giant component nearly all
    accounts point to the same label, so that join is salted to handle the skew. A label is sent to neighbours only
    if it has decreased since it was last sent. Propagation has converged when another hop changes no labels.
    """
    endpoints = explode_edge_endpoints(edges).select(
        "is_outgoing", "account", "counterparty"
    )
    self_loops = endpoints.selectExpr("account", "account AS counterparty").distinct()
    neighbours = ScratchTable(
        endpoints.unionByName(
            self_loops.withColumn("is_outgoing", F.explode(F.lit([True, False])))
        )
    )

    initial_label_exprs = (
        "is_outgoing",
        "account",
        "account AS label",
        "bigint(NULL) AS previous",
    )
    min_labels = neighbours.rows.filter("account = counterparty").selectExpr(
        *initial_label_exprs
    )
    labels = None
    with pinned_join(neighbours, *_LABEL_JOIN_KEYS) as join_neighbours:
        while labels is None or labels.measures["changed"]:
            if labels:
                pointers = labels.rows.selectExpr(
                    "is_outgoing", "account", "label AS counterparty", "previous"
                )
                min_labels = salted_join(
                    pointers,
                    _to_counterparty_labels(labels.rows).drop("is_news"),
                    _LABEL_JOIN_KEYS,
                )
            for _ in range(_HOPS_PER_CHECKPOINT):
                previous_label = F.expr(
                    "min(if(account = counterparty, label, NULL)) AS previous"
                )
                messages = join_neighbours(_to_counterparty_labels(min_labels)).filter(
                    "is_news OR account = counterparty"
                )
                min_labels = messages.groupBy("is_outgoing", "account").agg(
                    F.min("label").alias("label"), previous_label
                )
            checkpoint = labels.replace if labels else ScratchTable
            labels = checkpoint(
                min_labels, changed=F.expr("count_if(label < previous)")
            )
    neighbours.discard()
    return labels.rows.groupBy("account").agg(
        F.expr("min(if(is_outgoing, label, NULL)) AS downstream"),
        F.expr("min(if(is_outgoing, NULL, label)) AS upstream"),
    )


def _to_counterparty_labels(labels: DataFrame) -> DataFrame:
    return labels.selectExpr(
        "is_outgoing",
        "account AS counterparty",
        "label",
        "NOT label <=> previous AS is_news",
    )
