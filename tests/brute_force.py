"""Brute-force reference implementations of graph algorithms over (member, group) pairs."""

from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np


def build_adjacency(memberships) -> dict[object, Counter]:
    """Build an adjacency map of members, with edges weighted by the number of shared groups."""
    adjacency = {member: Counter() for member, _ in memberships}
    members_by_group = defaultdict(set)
    for member, group in memberships:
        if group is not None:
            members_by_group[group].add(member)
    for members in members_by_group.values():
        for a, b in permutations(members, 2):
            adjacency[a][b] += 1
    return adjacency


def distances(adjacency, source) -> dict:
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency[vertex].keys() - hops.keys():
            hops[neighbour] = hops[vertex] + 1
            queue.append(neighbour)
    return hops


def components(adjacency) -> list[set]:
    result, unvisited = [], set(adjacency)
    while unvisited:
        result.append(set(distances(adjacency, min(unvisited))))
        unvisited -= result[-1]
    return result


def _adjacency_matrix(adjacency) -> tuple[list, np.ndarray]:
    ids = [vertex for vertex in adjacency if adjacency[vertex]]
    return ids, np.array(
        [[adjacency[a][b] for b in ids] for a in ids], dtype=float
    ).reshape(len(ids), len(ids))


def pagerank(adjacency) -> dict:
    ids, weights = _adjacency_matrix(adjacency)
    coefficients = np.eye(len(ids)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(ids, np.linalg.solve(coefficients, np.full(len(ids), 0.15)), strict=True)
    )


def colley(results) -> dict:
    """Compute Colley ratings from (team, game, won) tuples."""
    ids, games = _adjacency_matrix(
        build_adjacency([(team, game) for team, game, _ in results])
    )
    net_wins = [
        sum(1 if won else -1 for team, _, won in results if team == team_id)
        for team_id in ids
    ]
    ratings = np.linalg.solve(
        np.diag(2 + games.sum(axis=0)) - games, 1 + np.array(net_wins) / 2
    )
    return dict(zip(ids, ratings, strict=True))


def propagate_labels_locally(adjacency, steps: int) -> dict:
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(steps):
        votes = {vertex: Counter() for vertex in adjacency}
        for vertex, neighbours in adjacency.items():
            for neighbour, weight in neighbours.items():
                votes[vertex][labels[neighbour]] += weight
        labels = {
            vertex: max(sorted(counts), key=counts.get, default=vertex)
            for vertex, counts in votes.items()
        }
    return labels


def pairwise_overlaps(memberships) -> list[tuple]:
    """Return (larger member ID, smaller member ID, shared group count, Jaccard similarity) for every pair."""
    groups = defaultdict(set)
    for member, group in memberships:
        groups[member].add(group)
    return [
        (
            b,
            a,
            len(groups[a] & groups[b]),
            len(groups[a] & groups[b]) / len(groups[a] | groups[b]),
        )
        for a, b in combinations(sorted(groups), 2)
    ]
