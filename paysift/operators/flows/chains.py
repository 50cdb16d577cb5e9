"""Time-ordered transfer chains: each hop is sent later by the previous hop's receiver, regardless of amount."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.clock import ONE_DAY, block_start, from_micros, span_micros
from paysift.functions.rows import union_all
from paysift.functions.validity import is_laundering
from paysift.operators.distributed.joins import pinned_join, salted_join
from paysift.operators.distributed.sliding import over_trailing_window, trailing_min
from paysift.operators.graph.cycle_search import MAX_CYCLE_LENGTH, find_cycles
from paysift.sources.scratch import ScratchTable, materialize


def find_chain_starts(
    transfers: DataFrame,
    min_hops: int = 3,
    max_hops: int = 10,
    max_gap: timedelta = ONE_DAY,
) -> DataFrame:
    """Find transfers that start a chain of at least `min_hops`, with at most `max_gap` between hops.

    `hops` is the longest chain length, capped at `max_hops`, and `last_tx_id` is the smallest ID that ends a chain
    of that length. Chains are never enumerated. A transfer starts a chain of n + 1 hops if its receiver starts one
    of n hops within `max_gap`, so each iteration takes a sliding minimum over the shrinking set of remaining starts.
    """
    starts = transfers.selectExpr(
        "tx_id", "src", "dst", "at", "is_laundering", "tx_id AS last_tx_id", "1 AS hops"
    )
    levels = [starts]
    for hops in range(2, max_hops + 1):
        level = ScratchTable(
            _extend_chains(levels[-1], max_gap).withColumn("hops", F.lit(hops))
        )
        if not level.count:
            break
        levels.append(level.rows)
    return (
        union_all(*levels)
        .filter(F.col("hops") >= min_hops)
        .groupBy("tx_id", F.col("src").alias("from_account"), "is_laundering")
        .agg(
            F.max("hops").alias("hops"),
            F.max_by("last_tx_id", "hops").alias("last_tx_id"),
        )
    )


def find_time_ordered_cycles(
    transfers: DataFrame,
    max_length: int = MAX_CYCLE_LENGTH,
    max_gap: timedelta = ONE_DAY,
) -> DataFrame:
    """Find time-ordered cycles with at most `max_gap` between hops, and the earliest completion time of each.

    The search prunes a path as soon as its edge timestamps rule out a time-ordered traversal. Each remaining cycle
    is traversed from every member. Arrivals at a hop within one time block are reduced to their first and last
    timestamps, since the next hop can occur anywhere in (first, last + gap]. Traversals of shorter cycles start in
    later iterations, so that all of them finish in the same iteration.
    """
    gap_micros = span_micros(max_gap)
    block = block_start(F.col("at"), max_gap).alias("block")
    traversal_keys = ["members", "length", "start"]
    interval_aggs = [F.min("at").alias("first_at"), F.max("at").alias("last_at")]
    intervals = transfers.groupBy("src", "dst", block).agg(*interval_aggs)
    edges = materialize(
        intervals.groupBy("src", "dst").agg(
            F.collect_list(F.struct("first_at", "last_at")).alias("spans")
        )
    )
    candidate_cycles = find_cycles(
        edges,
        max_length,
        F.col("spans"),
        admits=lambda intervals_by_edge: _count_min_restarts(
            intervals_by_edge, gap_micros
        )
        <= 1,
    )
    cycles = ScratchTable(
        candidate_cycles.select("members", "length"), longest=F.max("length")
    )

    def with_edge_at(traversals: DataFrame, offset: int) -> DataFrame:
        src, dst = (
            F.expr(f"members[pmod(start + {step}, length)]")
            for step in (offset, offset + 1)
        )
        return traversals.withColumns({"src": src, "dst": dst})

    starts = with_edge_at(
        cycles.rows.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        ),
        0,
    )
    cycle_transfers = salted_join(
        transfers,
        materialize(starts.select("src", "dst").distinct()),
        ["src", "dst"],
        "left_semi",
    )
    edge_times = materialize(
        cycle_transfers.select("src", "dst", block, "at").distinct()
    )
    first_hops = edge_times.groupBy("src", "dst", "block").agg(*interval_aggs)
    seed_traversals = materialize(
        salted_join(starts, first_hops, ["src", "dst"]).drop("src", "dst")
    )

    traversals = seed_traversals.limit(0)
    for remaining_hops in range((cycles.measures["longest"] or 2) - 1, 0, -1):
        traversals = (
            with_edge_at(
                traversals.unionByName(
                    seed_traversals.filter(F.col("length") == remaining_hops + 1)
                ),
                -remaining_hops,
            )
            .withColumn(
                "block", F.explode(F.array("block", F.col("block") + gap_micros))
            )
            .join(edge_times, ["src", "dst", "block"])
            .filter(
                (F.col("at") > F.col("first_at"))
                & (F.col("at") <= F.col("last_at") + gap_micros)
            )
            .groupBy(*traversal_keys, "block")
            .agg(*interval_aggs)
        )
    return (
        traversals.groupBy("members", "length")
        .agg(from_micros(F.min("first_at")).alias("first_closed_ts"))
        .select(
            F.array_join("members", ">").alias("accounts"), "length", "first_closed_ts"
        )
    )


def trace_laundered_funds(transfers: DataFrame) -> DataFrame:
    """Find all accounts reachable from a laundering payment via transfers with strictly increasing timestamps.

    `first_exposed_ts` is the earliest such receipt, and `is_direct` marks direct recipients of a laundering
    payment. Each iteration expands only the accounts whose earliest exposure time was just updated.
    """
    exposed = ScratchTable(
        transfers.filter(is_laundering())
        .groupBy(F.col("dst").alias("account"))
        .agg(
            F.min("at").alias("exposed_at"),
            F.lit(True).alias("is_direct"),
            F.lit(True).alias("has_improved"),
        ),
        improved=F.count("*"),
    )
    outgoing_transfers = ScratchTable(
        transfers.filter(~is_laundering())
        .selectExpr("src AS account", "dst", "at")
        .distinct()
    )
    with pinned_join(outgoing_transfers, "account") as join_transfers:
        while exposed.measures["improved"]:
            receipts = join_transfers(exposed.rows.filter("has_improved")).filter(
                "at > exposed_at"
            )
            previous_exposures = exposed.rows.selectExpr(
                "account", "exposed_at", "exposed_at AS known_at", "is_direct"
            )
            exposed = exposed.replace(
                receipts.selectExpr(
                    "dst AS account", "at AS exposed_at", "false AS is_direct"
                )
                .unionByName(previous_exposures, allowMissingColumns=True)
                .groupBy("account")
                .agg(
                    F.min("exposed_at").alias("exposed_at"),
                    F.bool_or("is_direct").alias("is_direct"),
                    F.expr("NOT min(exposed_at) <=> min(known_at) AS has_improved"),
                ),
                improved=F.count_if("has_improved"),
            )
    return exposed.rows.select(
        "account",
        from_micros(F.col("exposed_at")).alias("first_exposed_ts"),
        "is_direct",
    )


def _count_min_restarts(intervals_by_edge: Column, gap_micros: int) -> Column:
    """Count the minimum restarts needed to traverse a path in time order. A time-ordered cycle needs at most one."""

    def traverse_edge(acc: Column, intervals: Column) -> Column:
        def is_reachable(interval: Column) -> Column:
            def can_precede(previous: Column) -> Column:
                return (interval["last_at"] > previous["first_at"]) & (
                    interval["first_at"] <= previous["last_at"] + gap_micros
                )

            return F.exists(acc["reached"], can_precede)

        continued_state = F.struct(
            F.filter(intervals, is_reachable).alias("reached"),
            acc["restarts"].alias("restarts"),
        )
        restarted_state = F.struct(
            intervals.alias("reached"), (acc["restarts"] + 1).alias("restarts")
        )
        return F.when(F.exists(intervals, is_reachable), continued_state).otherwise(
            restarted_state
        )

    initial_state = F.struct(
        F.get(intervals_by_edge, 0).alias("reached"), F.lit(0).alias("restarts")
    )
    return F.aggregate(
        F.slice(intervals_by_edge, 2, F.size(intervals_by_edge)),
        initial_state,
        traverse_edge,
    )["restarts"]


def _extend_chains(starts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Keep starts followed by another start within `max_gap`, each with its successors' minimum `last_tx_id`."""
    gap_micros = span_micros(max_gap)
    outgoing = starts.selectExpr(
        "src AS account", "at", "last_tx_id", "false AS is_deadline"
    )
    deadlines = starts.selectExpr(
        "dst AS account", f"at + {gap_micros} AS at", "true AS is_deadline"
    )
    events = (
        outgoing.unionByName(deadlines, allowMissingColumns=True)
        .groupBy("account", "at")
        .agg(
            F.min("last_tx_id").alias("offered"),
            F.bool_or("is_deadline").alias("is_deadline"),
        )
    )
    successor_matches = (
        over_trailing_window(
            events, max_gap, last_tx_id=trailing_min("offered", ["account"])
        )
        .filter("is_deadline AND last_tx_id IS NOT NULL")
        .selectExpr("account AS dst", f"at - {gap_micros} AS at", "last_tx_id")
    )
    return starts.drop("last_tx_id").join(successor_matches, ["dst", "at"])
