"""Iterative proportional fitting (raking) of per-cell token counts to target marginals.

Cells have one `value<i>` column per target, plus `n_tokens`. A cell's probability is the product of one factor per
value, capped at 1. Each sweep rescales the factors of each column in turn, so that the expected token counts match
its marginal. `rake_in_memory` and `rake_on_cluster` run the same algorithm, on the driver and on the executors.
Both return the cells with their `probability`, and the maximum deviation from a target as a fraction of the budget.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysift.functions.numbers import zero_if_null
from paysift.functions.rows import explode_rows
from paysift.operators.distributed.joins import null_safe_join
from paysift.operators.distributed.lookups import Lookup
from paysift.sources.scratch import ScratchTable, materialize, store_result

# Weights by value, or an exponent applied to the current shares: 1 preserves them, 0 makes them uniform.
Target = Mapping[object, float] | float

TOLERANCE = 1e-6


def rake_in_memory(
    cells: DataFrame, targets: Sequence[Target], budget: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    """Rake cells on the driver. The caller must check that there are few enough to collect."""
    table = cells.toArrow().sort_by(
        [(f"value{margin}", "ascending") for margin in range(len(targets))]
    )
    tokens, margins = table["n_tokens"].to_numpy(), []
    for margin, target in enumerate(targets):
        values = (
            table[f"value{margin}"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        codes = values.indices.to_numpy()
        margins.append(
            (
                codes,
                _compute_target_weights(
                    target, values.dictionary.to_pylist(), np.bincount(codes, tokens)
                ),
            )
        )
    probabilities, deviation = _rake_arrays(tokens, margins, budget, max_sweeps)
    return (
        cells.sparkSession.createDataFrame(
            table.append_column("probability", pa.array(probabilities))
        ),
        deviation,
    )


def rake_on_cluster(
    cells: DataFrame, targets: Sequence[Target], budget: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    """Rake any number of materialized cells. Only sums are collected, and values with many cells cause no skew."""
    margins = range(len(targets))
    keys = {
        f"key{margin}": F.xxhash64(F.to_json(F.struct(f"value{margin}")))
        for margin in margins
    }
    state = ScratchTable(
        cells.withColumns(keys).withColumns(
            {"scatter": F.xxhash64(*keys), "log_rate": F.lit(0.0)}
        )
    )

    def apply_step(step, *args) -> None:
        nonlocal state
        state, previous_state = store_result(step, state.rows, *args), state
        previous_state.discard()

    for margin, target in enumerate(targets):
        apply_step(_with_weights, margin, target)
    is_eligible = F.expr(" AND ".join(f"weight{margin} > 0" for margin in margins))
    probability = F.when(is_eligible, F.exp(F.least("log_rate", F.lit(0.0)))).otherwise(
        0.0
    )
    expected = F.col("n_tokens") * probability
    budget = min(budget, state.rows.select(zero_if_null(F.sum(expected))).first()[0])
    if not budget:
        return state.rows.select(*cells.columns, F.lit(0.0).alias("probability")), 0.0

    for margin in margins:
        apply_step(_with_target_totals, margin, expected, budget)
    for _ in range(max_sweeps):
        for margin in margins:
            apply_step(_rescale_margin, margin, expected)
        deviation = _compute_max_deviation(state.rows, margins, expected) / budget
        if deviation <= TOLERANCE:
            break
    return (
        state.rows.select(*cells.columns, probability.alias("probability")),
        deviation,
    )


def _compute_target_weights(
    target: Target, values: list, tokens: np.ndarray
) -> np.ndarray:
    if isinstance(target, Mapping):
        return np.array([target.get(value, 0) for value in values], float)
    return np.maximum(tokens, 1) ** float(target)


def _rake_arrays(
    tokens: np.ndarray,
    margins: list[tuple[np.ndarray, np.ndarray]],
    budget: float,
    max_sweeps: int,
) -> tuple[np.ndarray, float]:
    """Rake NumPy arrays. Each margin is a pair of (value code per cell, weight per value)."""
    is_eligible = np.all([weights[codes] > 0 for codes, weights in margins], axis=0)
    tokens = tokens * is_eligible
    budget = min(budget, tokens.sum())
    if not budget:
        return np.zeros(len(tokens)), 0.0
    target_totals = [
        _allocate_capped_budget(weights, np.bincount(codes, tokens), budget)
        for codes, weights in margins
    ]
    log_rates = np.zeros(len(tokens))

    def expected(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, tokens * np.exp(np.minimum(log_rates, 0)))

    for _ in range(max_sweeps):
        for (codes, _), target in zip(margins, target_totals):
            log_rates += np.log(
                np.divide(
                    target, expected(codes), out=np.ones(len(target)), where=target > 0
                )
            )[codes]
        deviation = (
            max(
                np.abs(expected(codes) - target).max()
                for (codes, _), target in zip(margins, target_totals)
            )
            / budget
        )
        if deviation <= TOLERANCE:
            break
    return is_eligible * np.exp(np.minimum(log_rates, 0)), float(deviation)


def _allocate_capped_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget in proportion to the weights, capping each value at its available tokens."""
    allocations = available.astype(float)
    is_uncapped = available > 0
    while is_uncapped.any():
        proposed = (
            (budget - allocations[~is_uncapped].sum())
            * weights
            / weights[is_uncapped].sum()
        )
        exceeds_cap = is_uncapped & (proposed > available)
        if not exceeds_cap.any():
            return np.where(is_uncapped, proposed, allocations)
        is_uncapped &= ~exceeds_cap
    return allocations


def _aggregate_by_margin(
    cells: DataFrame, margin: int, tokens: Column, *extra_cols: str
) -> DataFrame:
    """Count `cells` and sum `tokens` per margin value, keeping `extra_cols`, which must be constant per value."""
    return cells.groupBy(f"key{margin}", *extra_cols).agg(
        F.count("*").alias("cells"), F.sum(tokens).alias("tokens")
    )


def _join_margin_values(
    cells: DataFrame, margin: int, values: DataFrame, lookup_col: Column
) -> DataFrame:
    key = f"key{margin}"
    return (
        Lookup.store(values.select(key, "cells", lookup_col), key, "cells")
        .attach_to(cells, "scatter")
        .drop("cells")
    )


def _with_weights(cells: DataFrame, margin: int, target: Target) -> DataFrame:
    value_col = f"value{margin}"
    values = _aggregate_by_margin(cells, margin, F.col("n_tokens"), value_col)
    if isinstance(target, Mapping):
        schema = (
            StructType()
            .add(value_col, cells.schema[value_col].dataType)
            .add("weight", "double")
        )
        weights = cells.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in target.items()], schema
        )
        values, weight = null_safe_join(
            values, weights, [value_col], "left"
        ), zero_if_null("weight")
    else:
        weight = F.pow(F.greatest("tokens", F.lit(1.0)), float(target))
    return _join_margin_values(cells, margin, values, weight.alias(f"weight{margin}"))


def _with_target_totals(
    cells: DataFrame, margin: int, available: Column, budget: float
) -> DataFrame:
    """Add a margin's target totals, as in `_allocate_capped_budget`.

    Uses water-filling: the tokens per unit of weight increase until no further value reaches its cap.
    """
    weight = F.col(f"weight{margin}")
    tokens = F.col("tokens")
    values = materialize(
        _aggregate_by_margin(cells, margin, available, f"weight{margin}")
    )
    scale = 0.0
    while True:
        is_capped = tokens <= scale * weight
        remaining_budget = budget - zero_if_null(F.sum(F.when(is_capped, tokens)))
        next_scale = values.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return _join_margin_values(
                cells,
                margin,
                values,
                F.least(tokens, scale * weight).alias(f"goal{margin}"),
            )
        scale = next_scale


def _rescale_margin(cells: DataFrame, margin: int, expected: Column) -> DataFrame:
    target_col = f"goal{margin}"
    log_factor = zero_if_null(F.log(F.try_divide(target_col, "tokens"))).alias("step")
    joined = _join_margin_values(
        cells,
        margin,
        _aggregate_by_margin(cells, margin, expected, target_col),
        log_factor,
    )
    return joined.withColumn("log_rate", F.col("log_rate") + F.col("step")).drop("step")


def _compute_max_deviation(cells: DataFrame, margins: range, expected: Column) -> float:
    margin_rows = explode_rows(
        *(
            {"margin": i, "key": F.col(f"key{i}"), "goal": F.col(f"goal{i}")}
            for i in margins
        )
    )
    totals = (
        cells.select(expected.alias("tokens"), margin_rows)
        .groupBy("margin", "key", "goal")
        .sum("tokens")
    )
    return totals.select(F.max(F.abs(F.col("sum(tokens)") - F.col("goal")))).first()[0]
