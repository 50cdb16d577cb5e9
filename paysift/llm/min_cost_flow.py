"""Minimum-cost transportation solver using successive shortest paths."""

import numpy as np


def solve_min_cost_transport(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow from each source to each sink.

    Supply, demand and unit costs must be integers, and total supply must equal total demand. Each iteration augments
    along a shortest path to the first sink with unmet demand, which may cancel earlier flow. Ties go to the first
    source, so uniform costs give fewer nonzero flows than there are nodes.
    """
    if supply.sum() != demand.sum():
        raise ValueError("Supply and demand must have the same total.")
    supply = supply.copy()
    flow = np.zeros(cost.shape, np.int64)
    for sink, unmet_demand in enumerate(demand.tolist()):
        while unmet_demand:
            forward_arcs, backward_arcs = _find_augmenting_path(
                supply > 0, flow > 0, cost, sink
            )
            source = forward_arcs[-1][0]
            amount = min(
                unmet_demand, supply[source], *(flow[arc] for arc in backward_arcs)
            )
            for arc in forward_arcs:
                flow[arc] += amount
            for arc in backward_arcs:
                flow[arc] -= amount
            supply[source] -= amount
            unmet_demand -= amount
    return flow


def _find_augmenting_path(
    has_supply: np.ndarray, has_flow: np.ndarray, cost: np.ndarray, target: int
) -> tuple[list, list]:
    """Run Bellman-Ford on the residual graph and return the forward and backward arcs, from `target` to the source."""
    num_sources, num_sinks = cost.shape
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(num_sinks, np.inf)
    source_pred = np.full(num_sources, -1)
    sink_pred = np.full(num_sinks, -1)
    improved = has_supply
    while improved.any():
        forward = source_dist[:, None] + cost
        improved = forward.min(axis=0) < sink_dist
        sink_dist = forward.min(axis=0)
        sink_pred = np.where(improved, forward.argmin(axis=0), sink_pred)
        backward = np.where(has_flow, sink_dist - cost, np.inf)
        improved = backward.min(axis=1) < source_dist
        source_dist = np.minimum(source_dist, backward.min(axis=1))
        source_pred = np.where(improved, backward.argmin(axis=1), source_pred)

    forward_arcs = [(sink_pred[target], target)]
    backward_arcs = []
    while (sink := source_pred[forward_arcs[-1][0]]) >= 0:
        backward_arcs.append((forward_arcs[-1][0], sink))
        forward_arcs.append((sink_pred[sink], sink))
    return forward_arcs, backward_arcs
