"""Combined fan and cycle results: flagged accounts, pattern counts, samples and evaluation metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.numbers import safe_divide, zero_if_null
from paysift.functions.rows import explode_rows
from paysift.operators.graph.cycle_search import MAX_CYCLE_LENGTH, find_cycle_edges
from paysift.operators.graph.edges import (
    build_degree_aggregates,
    explode_edge_endpoints,
)
from paysift.operators.graph.fans import FAN_THRESHOLD
from paysift.schema import CYCLE, FAN_IN, FAN_OUT
from paysift.sources.scratch import materialize

GRAPH_COUNTS = (
    "nodes",
    "edges",
    "fan_out_count",
    "fan_in_count",
    "cycle_count",
    "flagged_accounts",
)
SAMPLE_SIZE = 20

# Pattern count thresholds (exclusive) for high and medium severity.
HIGH_SEVERITY_ABOVE = 10
MEDIUM_SEVERITY_ABOVE = 5


def find_flagged_accounts(
    edges: DataFrame,
    fan_threshold: int = FAN_THRESHOLD,
    max_cycle_length: int = MAX_CYCLE_LENGTH,
) -> DataFrame:
    """Return the accounts flagged for fan-out, fan-in or cycle membership, with a flag for each reason."""
    edges = materialize(edges.select("src", "dst"))
    return filter_flagged(
        compute_account_flags(
            edges, _find_cycle_accounts(edges, max_cycle_length), fan_threshold
        )
    )


def compute_account_flags(
    edges: DataFrame,
    cycle_members: DataFrame,
    fan_threshold: int = FAN_THRESHOLD,
    *extra_aggs: Column
) -> DataFrame:
    """Compute each account's degrees and flags, plus any `extra_aggs` over its `explode_edge_endpoints` rows.

    `cycle_members` may contain duplicate `account` values. It is unioned into the aggregation input, so an
    account on millions of cycles is reduced by map-side aggregation.
    """
    on_cycle = F.count_if(F.col("is_outgoing").isNull()) > 0
    return (
        explode_edge_endpoints(edges)
        .unionByName(cycle_members, allowMissingColumns=True)
        .groupBy("account")
        .agg(*build_degree_aggregates(), on_cycle.alias("on_cycle"), *extra_aggs)
        .withColumn("is_fan_out", F.col("out_degree") >= fan_threshold)
        .withColumn("is_fan_in", F.col("in_degree") >= fan_threshold)
        .withColumn(
            "is_flagged", F.col("is_fan_out") | F.col("is_fan_in") | F.col("on_cycle")
        )
    )


def compute_flags_from_cycles(
    edges: DataFrame, cycles: DataFrame, fan_threshold: int = FAN_THRESHOLD
) -> DataFrame:
    """Run `compute_account_flags` on enumerated cycles. `cycles_led` counts the cycles that start at the account."""
    members = cycles.select(F.posexplode("members").alias("position", "account"))
    return compute_account_flags(
        edges,
        members,
        fan_threshold,
        F.count_if(F.col("position") == 0).alias("cycles_led"),
    )


def filter_flagged(flags: DataFrame) -> DataFrame:
    """Return the flagged rows from `compute_account_flags`, with their three pattern flags."""
    return flags.filter("is_flagged").select(
        "account", "is_fan_out", "is_fan_in", "on_cycle"
    )


def compute_graph_counts(flags: DataFrame) -> DataFrame:
    """Aggregate `compute_flags_from_cycles` output into one row of GRAPH_COUNTS; all zeros for an empty graph."""
    return flags.agg(
        F.count("*").alias("nodes"),
        zero_if_null(F.sum("out_degree")).alias("edges"),
        F.count_if("is_fan_out").alias("fan_out_count"),
        F.count_if("is_fan_in").alias("fan_in_count"),
        zero_if_null(F.sum("cycles_led")).alias("cycle_count"),
        F.count_if("is_flagged").alias("flagged_accounts"),
    )


def classify_pattern_severity(counts: DataFrame) -> DataFrame:
    """Unpivot `compute_graph_counts` output into one row per pattern, with a severity level."""
    count_cols = {
        FAN_OUT: "fan_out_count",
        FAN_IN: "fan_in_count",
        CYCLE: "cycle_count",
    }
    pattern_rows = explode_rows(
        *(
            {"pattern": name, "pattern_count": F.col(column)}
            for name, column in count_cols.items()
        )
    )
    count = F.col("pattern_count")
    severity = F.when(count > HIGH_SEVERITY_ABOVE, "high").when(
        count > MEDIUM_SEVERITY_ABOVE, "medium"
    )
    return counts.select(pattern_rows, "flagged_accounts").select(
        "pattern",
        "pattern_count",
        severity.otherwise("low").alias("severity"),
        "flagged_accounts",
    )


def get_largest_patterns(
    fans: DataFrame, cycles: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the top records per pattern by edge count. Spark applies the rank limit before the shuffle."""
    fan_records = fans.selectExpr(
        "pattern", "account AS accounts", "degree AS edge_count", "laundering_edges"
    )
    cycle_records = cycles.selectExpr(
        "pattern", "accounts", "length AS edge_count", "laundering_edges"
    )
    rank_window = Window.partitionBy("pattern").orderBy(
        F.desc("edge_count"), "accounts"
    )
    return (
        fan_records.unionByName(cycle_records)
        .withColumn("sample_rank", F.row_number().over(rank_window))
        .filter(F.col("sample_rank") <= sample_size)
        .select("pattern", "sample_rank", "accounts", "edge_count", "laundering_edges")
    )


def evaluate_flags(
    edges: DataFrame,
    fan_threshold: int = FAN_THRESHOLD,
    max_cycle_length: int = MAX_CYCLE_LENGTH,
) -> DataFrame:
    """Compute precision and recall of each flag, and of their union, at finding accounts with a laundering payment."""
    edges = materialize(edges.select("src", "dst", "any_laundering"))
    has_laundering = (F.max("any_laundering") == 1).alias("launders")
    accounts = compute_account_flags(
        edges,
        _find_cycle_accounts(edges, max_cycle_length),
        fan_threshold,
        has_laundering,
    )
    flag_cols = {
        FAN_OUT: "is_fan_out",
        FAN_IN: "is_fan_in",
        CYCLE: "on_cycle",
        "ANY": "is_flagged",
    }
    pattern_metrics = [
        F.struct(
            F.lit(pattern).alias("pattern"),
            F.count_if(flag).alias("flagged"),
            F.count_if(F.col(flag) & F.col("launders")).alias("hits"),
            F.count_if("launders").alias("laundering_accounts"),
        )
        for pattern, flag in flag_cols.items()
    ]
    return (
        accounts.agg(F.array(*pattern_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("precision", safe_divide(F.col("hits"), F.col("flagged")))
        .withColumn("recall", safe_divide(F.col("hits"), F.col("laundering_accounts")))
    )


def _find_cycle_accounts(edges: DataFrame, max_length: int) -> DataFrame:
    return find_cycle_edges(edges, max_length).select(F.col("src").alias("account"))
