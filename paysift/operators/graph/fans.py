"""Fan-out and fan-in: one party that pays, or is paid by, many others."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.numbers import zero_if_null
from paysift.functions.validity import is_laundering
from paysift.operators.graph.edges import explode_edge_endpoints, join_endpoints
from paysift.schema import FAN_IN, FAN_OUT
from paysift.sources.scratch import materialize

# Minimum number of distinct counterparties in a fan.
FAN_THRESHOLD = 5


def get_fan_pattern() -> Column:
    """Return the `pattern` column (fan-out or fan-in) for rows from `explode_edge_endpoints`."""
    return F.when(F.col("is_outgoing"), FAN_OUT).otherwise(FAN_IN).alias("pattern")


def find_fan_outs(edges: DataFrame, threshold: int = FAN_THRESHOLD) -> DataFrame:
    """Return accounts with at least `threshold` outgoing edges, and how many of those are laundering."""
    return _find_fans(edges, "src", FAN_OUT, threshold)


def find_fan_ins(edges: DataFrame, threshold: int = FAN_THRESHOLD) -> DataFrame:
    """Return accounts with at least `threshold` incoming edges, and how many of those are laundering."""
    return _find_fans(edges, "dst", FAN_IN, threshold)


def find_completed_fans(
    existing_edges: DataFrame, new_edges: DataFrame, threshold: int = FAN_THRESHOLD
) -> DataFrame:
    """Return the `account`, `pattern` and triggering `tx_id` of each fan that `new_edges` bring up to `threshold`."""
    fan_keys = ["account", "pattern"]
    prior_degrees = (
        explode_edge_endpoints(existing_edges)
        .groupBy("account", get_fan_pattern())
        .agg(F.count("*").alias("degree"))
    )
    return (
        explode_edge_endpoints(new_edges)
        .select("account", get_fan_pattern(), F.col("first_tx_id").alias("tx_id"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(*fan_keys).orderBy("tx_id"))
        )
        .filter(F.col("place") <= threshold)
        .join(prior_degrees, fan_keys, "left")
        .filter(F.col("place") + zero_if_null("degree") == threshold)
        .select(*fan_keys, "tx_id")
    )


def find_owner_fans(
    edges: DataFrame, accounts: DataFrame, threshold: int = FAN_THRESHOLD
) -> DataFrame:
    """Find fans between account owners, including those split across several of an owner's accounts.

    An account listed under multiple owners is assigned to the smallest entity_id.
    """
    owners = materialize(
        accounts.dropna(subset=["account", "entity_id"])
        .groupBy("account")
        .agg(F.min("entity_id").alias("owner"))
    )
    cross_owner_edges = join_endpoints(edges.select("src", "dst"), owners).filter(
        F.col("src_owner") != F.col("dst_owner")
    )
    is_outgoing = F.col("is_outgoing")
    payer = F.col("src_owner")
    payee = F.col("dst_owner")
    endpoints = explode_edge_endpoints(materialize(cross_owner_edges)).select(
        F.when(is_outgoing, payer).otherwise(payee).alias("entity_id"),
        get_fan_pattern(),
        "account",
        F.when(is_outgoing, payee).otherwise(payer).alias("other_owner"),
    )
    fan_keys = ["entity_id", "pattern"]
    owner_degrees = endpoints.groupBy(*fan_keys).agg(
        F.count_distinct("other_owner").alias("degree")
    )
    account_stats = (
        endpoints.groupBy(*fan_keys, "account")
        .count()
        .groupBy(*fan_keys)
        .agg(
            F.count("*").alias("accounts_used"),
            F.max("count").alias("max_account_degree"),
        )
    )
    return owner_degrees.filter(F.col("degree") >= threshold).join(
        account_stats, fan_keys
    )


def _find_fans(
    edges: DataFrame, account_col: str, pattern: str, threshold: int
) -> DataFrame:
    return (
        edges.groupBy(F.col(account_col).alias("account"))
        .agg(
            F.count("*").alias("degree"),
            F.count_if(is_laundering()).alias("laundering_edges"),
        )
        .filter(F.col("degree") >= threshold)
        .select(
            "account", F.lit(pattern).alias("pattern"), "degree", "laundering_edges"
        )
    )
