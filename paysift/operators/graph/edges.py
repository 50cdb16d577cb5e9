"""Build graph edges from payments. Accounts are identified without their bank, and self-loops count as edges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.rows import explode_rows
from paysift.functions.validity import is_laundering
from paysift.operators.distributed.joins import salted_join
from paysift.operators.distributed.lookups import Lookup

# 2 ** 14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def to_payment_edges(payments: DataFrame) -> DataFrame:
    """Rename the sender to `src` and the receiver to `dst`, dropping payments where either is null."""
    renamed = payments.withColumnsRenamed({"from_account": "src", "to_account": "dst"})
    return renamed.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only the edges between two different accounts."""
    return edges.filter(F.col("src") != F.col("dst"))


def aggregate_edges(payments: DataFrame) -> DataFrame:
    """Return one edge per ordered account pair, with the amount, currency and label of its latest payment."""
    return (
        to_payment_edges(payments)
        .groupBy("src", "dst")
        .agg(
            F.max_by("amount_paid", "tx_id").alias("amount"),
            F.max_by("payment_currency", "tx_id").alias("currency"),
            F.max_by("is_laundering", "tx_id").alias("is_laundering"),
            F.max(is_laundering().cast("int")).alias("any_laundering"),
            F.count("*").alias("payment_count"),
            F.sum("amount_paid").alias("total_paid"),
            F.min("tx_id").alias("first_tx_id"),
            F.max("tx_id").alias("last_tx_id"),
        )
    )


def build_first_seen_edges(payments: DataFrame) -> DataFrame:
    """Return one edge per ordered account pair, with only its `first_tx_id`."""
    return (
        to_payment_edges(payments)
        .groupBy("src", "dst")
        .agg(F.min("tx_id").alias("first_tx_id"))
    )


def explode_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint, adding `account`, `counterparty` and `is_outgoing`."""
    return edges.select(
        "*",
        explode_rows(
            {
                "account": F.col("src"),
                "counterparty": F.col("dst"),
                "is_outgoing": True,
            },
            {
                "account": F.col("dst"),
                "counterparty": F.col("src"),
                "is_outgoing": False,
            },
        ),
    )


def build_degree_aggregates() -> list[Column]:
    """Build the `out_degree` and `in_degree` aggregates for the output of `explode_edge_endpoints`."""
    return [
        F.count_if("is_outgoing").alias("out_degree"),
        F.count_if(~F.col("is_outgoing")).alias("in_degree"),
    ]


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute `out_degree` and `in_degree` for each `account` in the graph."""
    return (
        explode_edge_endpoints(edges).groupBy("account").agg(*build_degree_aggregates())
    )


def join_endpoints(
    edges: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by `account` to both endpoints, adding its columns as `src_<name>` and `dst_<name>`.

    Hub keys are salted to handle skew. Detecting them requires counting the edges, so `edges` should be materialized.
    """
    joined = edges
    for endpoint in ("src", "dst"):
        joined = salted_join(
            joined,
            accounts.withColumnsRenamed(_get_endpoint_aliases(endpoint, accounts)),
            [endpoint],
            how,
            counted=edges,
        )
    return joined


def look_up_endpoints(edges: DataFrame, account_lookup: Lookup) -> DataFrame:
    """Left join a lookup to distinct edges as in `join_endpoints`, using the lookup's weights to identify hubs."""
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        edges = account_lookup.renamed(
            _get_endpoint_aliases(endpoint, account_lookup.rows)
        ).attach_to(edges, spread_by=other_endpoint)
    return edges


def build_degree_lookup(account_degrees: DataFrame) -> Lookup:
    """Store the output of `compute_degrees`, plus the total `degree`, as a lookup for `look_up_endpoints`."""
    return Lookup.store(
        account_degrees.withColumn("degree", F.expr("out_degree + in_degree")),
        "account",
        "degree",
    )


def compute_degree_distribution(edges: DataFrame) -> DataFrame:
    """Count the accounts with each degree, and with at least that degree, per direction."""
    directions = explode_rows(
        {"direction": "OUT", "degree": F.col("out_degree")},
        {"direction": "IN", "degree": F.col("in_degree")},
    )
    counts = (
        compute_degrees(edges)
        .select(directions)
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("account_count"))
    )
    # n edges allow at most sqrt(2n) distinct degrees, so the window partitions are small.
    cumulative_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return counts.withColumn(
        "accounts_at_least", F.sum("account_count").over(cumulative_window)
    )


def estimate_graph_size(payments: DataFrame) -> DataFrame:
    """Return one row of approximate node and edge counts, from a single scan that shuffles only sketches."""

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)

    return to_payment_edges(payments).agg(
        F.count("*").alias("payment_count"),
        F.hll_sketch_estimate(
            F.hll_union(build_sketch("src"), build_sketch("dst"))
        ).alias("nodes"),
        F.hll_sketch_estimate(build_sketch("src", "dst")).alias("edges"),
    )


def _get_endpoint_aliases(endpoint: str, accounts: DataFrame) -> dict[str, str]:
    return {
        name: endpoint if name == "account" else f"{endpoint}_{name}"
        for name in accounts.columns
    }
