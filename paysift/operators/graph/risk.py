"""Risk propagation from known laundering senders using personalised PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.numbers import zero_if_null
from paysift.functions.rows import create_literal_df
from paysift.operators.distributed.joins import pinned_join
from paysift.operators.graph.edges import (
    build_degree_aggregates,
    explode_edge_endpoints,
    join_endpoints,
    drop_self_loops,
)
from paysift.sources.scratch import ScratchTable, materialize

DAMPING = 0.85
ITERATIONS = 20

# Virtual node that holds the risk shared evenly by all seeds. Account node IDs start at 0.
_SEED_POOL = -1
_ITERATIONS_PER_CHECKPOINT = 5


def propagate_risk(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each account's `risk` and `is_seed` (whether it has sent a laundering payment to another account).

    Seeds start with equal risk summing to 1. In each iteration an account distributes the `damping` fraction of
    its risk evenly to its payees, and any undistributed risk teleports evenly back to the seeds.
    """
    non_loop_edges = materialize(
        drop_self_loops(edges).select("src", "dst", "any_laundering")
    )
    is_seed = F.bool_or(F.col("is_outgoing") & (F.col("any_laundering") == 1))
    account_stats = (
        explode_edge_endpoints(non_loop_edges)
        .groupBy("account")
        .agg(*build_degree_aggregates(), is_seed.alias("is_seed"))
    )
    indexed_accounts = account_stats.withColumn(
        "holder", F.monotonically_increasing_id()
    )
    accounts = ScratchTable(indexed_accounts, seeds=F.count_if("is_seed"))
    seed_count = accounts.measures["seeds"]
    if not seed_count:
        return accounts.rows.select("account", "is_seed", F.lit(0.0).alias("risk"))

    pooled_risk = F.sum(F.when(F.col("holder") == _SEED_POOL, F.col("risk")))
    initial_scores = create_literal_df(
        edges.sparkSession, {"holder": F.lit(_SEED_POOL).cast("long"), "risk": 1.0}
    )
    checkpoint = ScratchTable(initial_scores, pooled=pooled_risk)
    with pinned_join(
        ScratchTable(
            _build_transition_weights(
                non_loop_edges, accounts.rows, seed_count, damping
            )
        ),
        "holder",
    ) as join_weights:
        for completed_iterations in range(0, iterations, _ITERATIONS_PER_CHECKPOINT):
            scores = checkpoint.rows
            for _ in range(
                min(_ITERATIONS_PER_CHECKPOINT, iterations - completed_iterations)
            ):
                scores = (
                    join_weights(scores)
                    .groupBy("heir")
                    .agg(F.expr("sum(risk * share)"))
                    .toDF("holder", "risk")
                )
            checkpoint = checkpoint.replace(scores, pooled=pooled_risk)

    teleport_risk = F.when(
        F.col("is_seed"), checkpoint.measures["pooled"] / seed_count
    ).otherwise(0.0)
    risk = zero_if_null("risk") + teleport_risk
    return accounts.rows.join(checkpoint.rows, "holder", "left").select(
        "account", "is_seed", risk.alias("risk")
    )


def _build_transition_weights(
    edges: DataFrame, accounts: DataFrame, seed_count: int, damping: float
) -> DataFrame:
    """Build the transition weight (`share`) from each source node (`holder`) to each target node (`heir`).

    The seed pool is treated as a regular node whose weights are the average over all seeds. Each iteration is
    therefore one join and one sum, and needs no global total from the previous iteration.
    """
    edge_transitions = join_endpoints(edges, accounts).select(
        F.col("src_holder").alias("holder"),
        F.col("dst_holder").alias("heir"),
        (damping / F.col("src_out_degree")).alias("share"),
        F.col("src_is_seed").alias("is_seed"),
    )
    teleport_weight = F.when(F.col("out_degree") > 0, 1 - damping).otherwise(1.0)
    teleport_transitions = accounts.select(
        "holder",
        F.lit(_SEED_POOL).alias("heir"),
        teleport_weight.alias("share"),
        "is_seed",
    )
    account_transitions = edge_transitions.unionByName(teleport_transitions)
    pool_transitions = (
        account_transitions.filter("is_seed")
        .groupBy("heir")
        .agg((F.sum("share") / seed_count).alias("share"))
    )
    return account_transitions.drop("is_seed").unionByName(
        pool_transitions.withColumn("holder", F.lit(_SEED_POOL))
    )
