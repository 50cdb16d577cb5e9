"""Brute-force reference implementations of the graph algorithms in plain Python. A graph maps edges to labels."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable

Graph = dict[tuple[str, str], int]


def make_random_graph(
    seed: int, num_nodes: int, num_edges: int, prefix: str = ""
) -> Graph:
    """Generate a random graph, allowing self-loops, with about a third of its edges labelled as laundering."""
    rng = random.Random(seed)
    nodes = [f"{prefix}{i}" for i in range(num_nodes)]
    return {
        (rng.choice(nodes), rng.choice(nodes)): rng.choice([0, 1, 2])
        for _ in range(num_edges)
    }


def make_ring_graph(size: int, prefix: str) -> Graph:
    """Build a directed ring with nodes named in ascending order."""
    return {
        (f"{prefix}{i:03d}", f"{prefix}{(i + 1) % size:03d}"): 0 for i in range(size)
    }


def get_successors(edges: Iterable[tuple[str, str]]) -> dict[str, set[str]]:
    """Map each node to its direct successors."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    return successors


def compute_distances(start: str, neighbours: dict[str, set[str]]) -> dict[str, int]:
    """Return the distance from `start` to each reachable account using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for account in queue:
        for neighbour in neighbours[account] - distances.keys():
            distances[neighbour] = distances[account] + 1
            queue.append(neighbour)
    return distances


def enumerate_cycles(graph: Graph, max_length: int) -> list[list[str]]:
    """Return all simple cycles of length 2 to `max_length`, each starting at its smallest account."""
    successors, cycles = get_successors(graph), []

    def extend_path(path: list[str]) -> None:
        for successor in successors[path[-1]]:
            if successor == path[0] and len(path) > 1:
                cycles.append(path)
            elif (
                successor > path[0] and successor not in path and len(path) < max_length
            ):
                extend_path([*path, successor])

    for account in list(successors):
        extend_path([account])
    return cycles


def get_cycle_edges(cycle: list[str]) -> list[tuple[str, str]]:
    """Return the edges of a cycle, including the closing edge."""
    return list(zip(cycle, cycle[1:] + cycle[:1], strict=True))


def find_components(graph: Graph) -> list[dict[str, int]]:
    """Return each weakly connected component as a map of distances from its smallest account."""
    neighbours = get_successors([*graph, *((dst, src) for src, dst in graph)])
    components, visited = [], set()
    for account in sorted(neighbours):
        if account not in visited:
            components.append(compute_distances(account, neighbours))
            visited |= components[-1].keys()
    return components


def build_component_rows(graph: Graph) -> list[tuple[str, str, int, int]]:
    """Return each account with its component's ID (smallest account), account count and edge count."""
    rows = []
    for component in find_components(graph):
        summary = (
            min(component),
            len(component),
            sum(src in component for src, _ in graph),
        )
        rows += [(account, *summary) for account in component]
    return rows


def build_bipartite_rows(graph: Graph) -> list[tuple[str, str, int, int, int]]:
    """Return (account, component ID, side, component size, laundering edge count) rows for bipartite components."""
    rows = []
    for component in find_components(graph):
        side = {account: distance % 2 for account, distance in component.items()}
        edges = {edge: label for edge, label in graph.items() if edge[0] in component}
        if (
            all(side[src] != side[dst] for src, dst in edges)
            and 2 <= sum(side.values()) <= len(component) - 2
        ):
            num_laundering = list(edges.values()).count(1)
            rows += [
                (account, min(component), side[account], len(component), num_laundering)
                for account in component
            ]
    return rows


def find_strongly_connected_components(graph: Graph) -> set[frozenset[str]]:
    """Return the strongly connected components with at least two accounts."""
    successors = get_successors(graph)
    reachable = {
        account: compute_distances(account, successors)
        for edge in graph
        for account in edge
    }
    components = {
        frozenset(dst for dst in reachable[src] if src in reachable[dst])
        for src in reachable
    }
    return {component for component in components if len(component) > 1}


def compute_risks(graph: Graph, iterations: int) -> list[tuple[str, bool, float]]:
    """Return (account, is_seed, risk) rows using personalized PageRank seeded with laundering senders."""
    edges = {edge: label for edge, label in graph.items() if edge[0] != edge[1]}
    successors = get_successors(edges)
    seeds = {src for (src, _), label in edges.items() if label == 1}
    risk = Counter({seed: 1 / len(seeds) for seed in seeds})
    for _ in range(iterations):
        restart_mass = sum(
            score * (0.15 if successors[account] else 1)
            for account, score in risk.items()
        )
        next_risk = Counter({seed: restart_mass / len(seeds) for seed in seeds})
        for src, dst in edges:
            next_risk[dst] += 0.85 * risk[src] / len(successors[src])
        risk = next_risk
    return [
        (account, account in seeds, float(risk[account]))
        for account in {node for edge in edges for node in edge}
    ]


def compute_modularity(
    edges: Iterable[tuple[str, str]], membership: dict[str, str]
) -> float:
    """Compute Newman's modularity, ignoring direction and self-loops."""
    community_edges = [
        (membership[src], membership[dst]) for src, dst in edges if src != dst
    ]
    volumes = Counter(community for edge in community_edges for community in edge)
    expected = sum(
        (volume / (2 * len(community_edges))) ** 2 for volume in volumes.values()
    )
    return (
        sum(src == dst for src, dst in community_edges) / len(community_edges)
        - expected
    )


def find_relays(payments: list[dict]) -> list[tuple[int, int]]:
    """Return the 1-based (incoming, outgoing) payment IDs of all pass-through pairs."""
    return [
        (in_tx_id, out_tx_id)
        for in_tx_id, incoming in enumerate(payments, 1)
        for out_tx_id, outgoing in enumerate(payments, 1)
        if incoming["to_account"] == outgoing["from_account"]
        and 0 < (outgoing["tx_ts"] - incoming["tx_ts"]).total_seconds() <= 86_400
        and 0.9 * incoming["amount_paid"]
        <= outgoing["amount_paid"]
        < incoming["amount_paid"]
    ]


def find_stacks(payments: list[dict]) -> list[tuple[int, ...]]:
    """Return the maximal pass-through chains of at least three payments that visit no account twice."""
    successors, chains = get_successors(find_relays(payments)), [
        (tx_id,) for tx_id in range(1, len(payments) + 1)
    ]
    for chain in chains:
        seen = {payments[tx_id - 1]["from_account"] for tx_id in chain}
        chains += [
            (*chain, tx_id)
            for tx_id in successors[chain[-1]]
            if payments[tx_id - 1]["to_account"] not in seen
        ]
    subchains = {subchain for chain in chains for subchain in (chain[1:], chain[:-1])}
    return [chain for chain in chains if len(chain) >= 3 and chain not in subchains]
