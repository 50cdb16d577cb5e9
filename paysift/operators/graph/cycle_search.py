"""Join-based search for directed cycles up to a maximum length. Three optimisations prune it without missing any.

* Each cycle is searched only from its *root*, the member with the highest rank. Walks never pass through an account
  that outranks their root, which avoids a cross product of a hub's payers and payees.
* The search is bidirectional: forward and backward walks from the root join at a *meeting point*, so a cycle of
  ten accounts needs walks of only five hops.
* During expansion, walks that reach the same account at the same depth are merged, and only the *arcs* they traverse
  are stored. Paths are reconstructed by backtracking from the meeting points only, which avoids dead ends.

The search reads its edges twice, so they should be materialized.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paysift.functions.rows import explode_rows, union_all
from paysift.operators.distributed.joins import (
    broadcast_or_grid_join,
    grid_join,
    pinned_join,
    salted_join,
)
from paysift.operators.graph.edges import drop_self_loops
from paysift.operators.graph.trimming import trim_dead_ends
from paysift.sources.scratch import ScratchTable, materialize

MAX_CYCLE_LENGTH = 10

# A walk's direction, root and current node, and whether it has traversed an edge matching `through`.
_WALK_STATE_KEYS = ("backward", "root", "head", "is_through")
_PREVIOUS_STATE_EXPRS = ("backward", "root", "tip AS head", "was_through AS is_through")
# Sentinel value: no account has this rank.
_MULTIPLE_ACCOUNTS = -1


def find_cycles(
    edges: DataFrame,
    max_length: int = MAX_CYCLE_LENGTH,
    mark: Column | None = None,
    through: Column | None = None,
    admits: Callable[[Column], Column] = lambda marks: F.lit(True),
) -> DataFrame:
    """Return one row per simple cycle of 2 to `max_length` accounts. `edges` must be distinct.

    `members` lists the accounts in payment direction from the smallest, `accounts` joins them with '>', `length`
    counts them, and `marks` holds the `mark` of each edge. Two predicates prune the search itself. `through` must
    hold for at least one edge of a cycle. `admits` receives the marks along each partial path, in payment
    direction, and must hold for every subpath of a matching cycle.
    """
    levels = _build_arcs_by_depth(
        edges,
        max_length,
        F.lit(0) if mark is None else mark,
        F.lit(True) if through is None else through,
    )
    half_paths = materialize(
        _build_half_paths(levels, _find_meeting_points(levels, max_length), admits)
    )

    # Each cycle has exactly one split point: its forward half is as long as its backward half, or one hop longer.
    forward_paths = half_paths.filter("NOT backward").drop("backward")
    forward_through_expr = (
        "true"
        if through is None
        else "explode(array_distinct(array(true, NOT goes_through)))"
    )
    backward_paths = (
        half_paths.filter("backward")
        .withColumn("depth", F.explode(F.array("depth", F.col("depth") + 1)))
        .withColumn("goes_through", F.expr(forward_through_expr))
        .withColumnsRenamed({"senders": "home_senders", "marks": "home_marks"})
    )
    cycles = (
        grid_join(
            forward_paths, backward_paths, ["root", "middle", "depth", "goes_through"]
        )
        .filter(
            f"depth + size(home_senders) <= {max_length} AND NOT arrays_overlap(senders, home_senders)"
        )
        .selectExpr("senders || home_senders AS ring", "marks || home_marks AS marks")
        .filter(admits(F.col("marks")))
    )
    canonical_rotation = (
        "slice(ring || ring, int(array_position(ring, array_min(ring))), size(ring))"
    )
    return cycles.selectExpr(f"{canonical_rotation} AS members", "marks").selectExpr(
        "array_join(members, '>') AS accounts",
        "size(members) AS length",
        "members",
        "marks",
    )


def find_cycle_edges(edges: DataFrame, max_length: int = MAX_CYCLE_LENGTH) -> DataFrame:
    """Return the edges (`src`, `dst`) that lie on at least one cycle, without enumerating the cycles.

    Every edge of a closed walk lies on a cycle no longer than that walk, so walks stay merged during backtracking.
    The cost is polynomial even in a dense subgraph with too many cycles to enumerate.
    """
    levels = _build_arcs_by_depth(
        edges, max_length, mark=F.col("dst"), through=F.lit(True)
    )
    meeting_points = _find_meeting_points(levels, max_length)
    cycle_arcs = []
    for depth in range(len(levels), 0, -1):
        predecessors = [
            arcs.selectExpr(*_PREVIOUS_STATE_EXPRS) for arcs in cycle_arcs[-1:]
        ]
        states = union_all(
            meeting_points.filter(F.col("depth") == depth).select(*_WALK_STATE_KEYS),
            *predecessors,
        ).distinct()
        arcs = levels[depth - 1].select(
            *_WALK_STATE_KEYS, "tip", "was_through", "src", "mark"
        )
        cycle_arcs.append(
            materialize(salted_join(arcs, states, _WALK_STATE_KEYS, "left_semi"))
        )
    return union_all(*cycle_arcs).selectExpr("src", "mark AS dst").distinct()


def _build_arcs_by_depth(
    edges: DataFrame, max_length: int, mark: Column, through: Column
) -> list[DataFrame]:
    """Return the arcs (`tip` to `head`) traversed from each root, per depth up to half of `max_length`.

    `via<n>` is the account that all walks merged in an arc visit at depth n, or _MULTIPLE_ACCOUNTS if they differ.
    Arcs never revisit such an account, and only lead to accounts ranked below the root.
    """
    if max_length < 2:
        raise ValueError(
            f"A cycle has at least 2 accounts, but max_length is {max_length}."
        )
    marked_edges = drop_self_loops(edges).select(
        "src", "dst", mark.alias("mark"), through.alias("is_through")
    )
    both_directions = explode_rows(
        {"backward": False, "tip": F.col("src_rank"), "head": F.col("dst_rank")},
        {"backward": True, "tip": F.col("dst_rank"), "head": F.col("src_rank")},
    )
    trimmed = trim_dead_ends(marked_edges)
    arcs = trimmed.replace(
        trimmed.rows.select("src", "mark", "is_through", both_directions)
    )

    levels = [
        arcs.rows.filter("head < tip").selectExpr(
            "*", "tip AS root", "false AS was_through"
        )
    ]
    with pinned_join(arcs, "backward", "tip") as join_arcs:
        for depth in range(1, math.ceil(max_length / 2)):
            frontier = _merge_walks(levels[-1], depth).withColumnsRenamed(
                {"head": "tip", "is_through": "was_through"}
            )
            level = ScratchTable(
                join_arcs(frontier)
                .filter(
                    " AND ".join(
                        [
                            "head < root",
                            *(f"head != {via}" for via in _get_via_columns(depth)),
                        ]
                    )
                )
                .withColumns(
                    {
                        "is_through": F.expr("is_through OR was_through"),
                        f"via{depth}": F.col("tip"),
                    }
                )
            )
            if not level.count:
                break
            levels.append(level.rows)
    return levels


def _get_via_columns(depth: int) -> list[str]:
    return [f"via{prior_depth}" for prior_depth in range(1, depth)]


def _merge_walks(arcs: DataFrame, depth: int, *extra_keys: str) -> DataFrame:
    """Merge arcs of up to `depth` into one row per walk state, keeping the accounts common to all merged walks."""
    via_aggs = [
        F.expr(
            f"if(min({via}) = max({via}), min({via}), {_MULTIPLE_ACCOUNTS}) AS {via}"
        )
        for via in _get_via_columns(depth)
    ]
    return (
        arcs.groupBy(*_WALK_STATE_KEYS, *extra_keys).agg(*via_aggs)
        if via_aggs
        else arcs.select(*_WALK_STATE_KEYS, *extra_keys)
    )


def _find_meeting_points(levels: list[DataFrame], max_length: int) -> DataFrame:
    """Return the walk states, with their `depth`, where a forward and a backward walk meet to form a closed walk."""
    arcs = union_all(
        *(
            level.withColumn("depth", F.lit(depth))
            for depth, level in enumerate(levels, start=1)
        )
    )
    via_cols = _get_via_columns(len(levels))
    forward_walks, backward_walks = (
        _merge_walks(arcs.filter(direction), len(levels), "depth").select(
            "root", "head", F.struct("*").alias(name)
        )
        for name, direction in (("out", "NOT backward"), ("home", "backward"))
    )
    conditions = [
        "(out.is_through OR home.is_through)",
        f"out.depth - home.depth IN (0, 1) AND out.depth + home.depth <= {max_length}",
        *(
            f"(out.{fwd_via} = home.{bwd_via} AND out.{fwd_via} != {_MULTIPLE_ACCOUNTS}) IS NOT TRUE"
            for fwd_via in via_cols
            for bwd_via in via_cols
        ),
    ]
    both_states = explode_rows(
        *(
            {name: F.col(side)[name] for name in (*_WALK_STATE_KEYS, "depth")}
            for side in ("out", "home")
        )
    )
    matched_walks = forward_walks.join(backward_walks, ["root", "head"]).filter(
        " AND ".join(conditions)
    )
    return materialize(matched_walks.select(both_states).distinct())


def _build_half_paths(
    levels: list[DataFrame],
    meeting_points: DataFrame,
    admits: Callable[[Column], Column],
) -> DataFrame:
    """Reconstruct the simple paths between each root and its meeting points, as `senders` and `marks` arrays."""
    empty_arrays = {
        name: F.array().cast(ArrayType(levels[0].schema[element_col].dataType))
        for name, element_col in (("senders", "src"), ("marks", "mark"))
    }
    initial_paths = meeting_points.selectExpr(
        "*", "head AS middle", "is_through AS goes_through"
    ).withColumns(empty_arrays)
    paths = initial_paths.limit(0)
    for depth in range(len(levels), 0, -1):
        arcs = levels[depth - 1].select(
            *_WALK_STATE_KEYS, "tip", "was_through", "src", "mark"
        )
        paths = (
            broadcast_or_grid_join(
                paths.unionByName(initial_paths.filter(F.col("depth") == depth)),
                arcs,
                _WALK_STATE_KEYS,
            )
            .filter("tip != middle AND NOT array_contains(senders, src)")
            .selectExpr(
                *_PREVIOUS_STATE_EXPRS,
                "depth",
                "middle",
                "goes_through",
                "if(backward, senders || array(src), array(src) || senders) AS senders",
                "if(backward, marks || array(mark), array(mark) || marks) AS marks",
            )
            .filter(admits(F.col("marks")))
        )
    return paths.drop("head", "is_through")
