"""Queries for structural patterns in the account graph."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.graph import (
    circular,
    communities,
    components,
    cycles,
    edges,
    fans,
    flags,
    risk,
    scatter,
)
from paysift.plans.stages import run_graph_stage
from paysift.queries.inputs import read_edges, read_valid_payments
from paysift.sources.datasets import (
    read_accounts,
    read_banks,
    read_payment_lines,
    read_payments,
)
from paysift.sources.payment_csv import parse_valid_payments
from paysift.sources.scratch import (
    materialize,
    make_scratch_path,
    scratch_scope,
    without_leftovers,
)
from paysift.sources.tables import publish


def graph_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the graph stage: write edges, fans, cycles, samples and flagged accounts, and return summary counts."""
    return run_graph_stage(
        read_payments(spark, data_dir), make_scratch_path(spark, "graph")
    )


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge table: one row per (src, dst) account pair, with the attributes of its last payment."""
    return publish(
        read_edges(spark, data_dir).drop("first_tx_id", "last_tx_id"),
        make_scratch_path(spark, "edges"),
    )


def graph_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate node and edge counts cheaply, for sizing a graph run."""
    return edges.estimate_graph_size(read_valid_payments(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per degree, with cumulative counts showing how many each fan threshold would flag."""
    return edges.compute_degree_distribution(read_edges(spark, data_dir))


def fan_out_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that pay at least five distinct receivers."""
    return fans.find_fan_outs(read_edges(spark, data_dir))


def fan_in_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts paid by at least five distinct senders."""
    return fans.find_fan_ins(read_edges(spark, data_dir))


def owner_level_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owners who pay, or are paid by, at least five other owners across all their accounts."""
    return fans.find_owner_fans(
        read_edges(spark, data_dir), read_accounts(spark, data_dir)
    )


@without_leftovers
def payment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every cycle of 2 to 10 accounts, with its laundering edge count."""
    return cycles.labelled_cycles(_materialize_labelled_edges(spark, data_dir)).drop(
        "members"
    )


@without_leftovers
def cycles_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cycle and laundering counts by cycle length to show which lengths are worth reviewing."""
    return cycles.cycles_by_length(
        cycles.labelled_cycles(_materialize_labelled_edges(spark, data_dir))
    )


@without_leftovers
def cross_border_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles whose accounts span at least two countries."""
    cycles_df = cycles.labelled_cycles(_materialize_labelled_edges(spark, data_dir))
    return cycles.cross_border_cycles(
        cycles_df, read_accounts(spark, data_dir), read_banks(spark, data_dir)
    )


@without_leftovers
def new_cycles_from_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find only the cycles completed by the delivery's new edges, so known cycles are not reviewed again."""
    existing_edges = materialize(read_edges(spark, data_dir).select("src", "dst"))
    delivery_edges = edges.aggregate_edges(
        parse_valid_payments(read_payment_lines(spark, data_dir))
    )
    new_edges = materialize(
        delivery_edges.select("src", "dst", "first_tx_id").join(
            existing_edges, ["src", "dst"], "left_anti"
        )
    )
    return cycles.cycles_through(existing_edges, new_edges).drop("closing_tx_id")


@scratch_scope()
def flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of accounts flagged for fan-out, fan-in or cycle membership, with the reasons for each."""
    return publish(
        flags.find_flagged_accounts(read_edges(spark, data_dir)),
        make_scratch_path(spark, "flagged-accounts"),
    )


@without_leftovers
def largest_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest instances of each pattern: fan-out, fan-in and cycle."""
    edges_df = _materialize_labelled_edges(spark, data_dir)
    return flags.get_largest_patterns(
        fans.find_fan_outs(edges_df).unionByName(fans.find_fan_ins(edges_df)),
        cycles.labelled_cycles(edges_df),
    )


@without_leftovers
def pattern_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and severity of each graph pattern, with the total number of flagged accounts."""
    edges_df = _materialize_labelled_edges(spark, data_dir)
    return flags.classify_pattern_severity(
        flags.compute_graph_counts(
            flags.compute_flags_from_cycles(edges_df, cycles.labelled_cycles(edges_df))
        )
    )


@without_leftovers
def graph_flag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each graph pattern's precision and recall at detecting accounts involved in laundering."""
    return flags.evaluate_flags(read_edges(spark, data_dir))


@without_leftovers
def scatter_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs linked by two-hop paths through at least two distinct intermediaries."""
    return scatter.find_scatter_gather_pairs(read_edges(spark, data_dir))


@without_leftovers
def bipartite_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bipartite connected components of the account graph."""
    return components.find_bipartite_groups(read_edges(spark, data_dir))


@without_leftovers
def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to its connected component, which defines the scope of an investigation."""
    return components.compute_account_components(read_edges(spark, data_dir))


@without_leftovers
def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, which also cover cycles of more than 10 accounts."""
    return circular.find_circular_flow_groups(read_edges(spark, data_dir))


@without_leftovers
def account_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk propagated to each account from known laundering senders."""
    return risk.propagate_risk(read_edges(spark, data_dir))


@without_leftovers
def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a community and rank the communities by their share of laundering edges."""
    return communities.rank_communities(read_edges(spark, data_dir))


def _materialize_labelled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        read_edges(spark, data_dir).select("src", "dst", "is_laundering")
    )
