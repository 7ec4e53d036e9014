"""Simple sequential reference implementations of the graph algorithms."""

from collections import Counter, defaultdict

import numpy as np


def find_reachable_nodes(edges):
    """Map each node to the set of nodes reachable from it, including itself."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
        successors[dst].add(dst)
    reachable = {}
    for start in successors:
        visited, frontier = {start}, {start}
        while (
            frontier := set().union(*(successors[node] for node in frontier)) - visited
        ):
            visited |= frontier
        reachable[start] = visited
    return reachable


def exact_pagerank(edges):
    """Solve the PageRank linear system for a list of (src, dst, weight) edges."""
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transition_matrix[index[dst], index[src]] += weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def modularity(edges, community):
    total_weight = sum(weight for _, _, weight in edges)
    volume = Counter()
    for src, dst, weight in edges:
        volume[community[src]] += weight
        volume[community[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if community[src] == community[dst]
    )
    return internal_weight / total_weight - sum(
        (value / (2 * total_weight)) ** 2 for value in volume.values()
    )


def louvain(edges):
    """Assign each node to a community using the Louvain method (Blondel et al., 2008)."""
    neighbours = defaultdict(Counter)
    degree = Counter()
    for src, dst, weight in edges:
        degree.update({src: weight})
        degree.update({dst: weight})
        if src != dst:
            neighbours[src][dst] += weight
            neighbours[dst][src] += weight
    community = {node: node for node in degree}
    volume = Counter(degree)
    total_degree = degree.total()
    moved = True
    while moved:
        moved = False
        for node in sorted(degree):
            current_community = community[node]
            volume[current_community] -= degree[node]
            weights = Counter({current_community: 0})
            for neighbour, weight in neighbours[node].items():
                weights[community[neighbour]] += weight
            community[node] = max(
                weights,
                key=lambda c: weights[c] * total_degree - degree[node] * volume[c],
            )
            volume[community[node]] += degree[node]
            moved |= community[node] != current_community
    if len(set(community.values())) == len(community):
        return community
    parent_community = louvain(
        [(community[src], community[dst], weight) for src, dst, weight in edges]
    )
    return {node: parent_community[community[node]] for node in community}
