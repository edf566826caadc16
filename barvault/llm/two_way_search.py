"""Bidirectional Dijkstra shortest-path search with deterministic tie-breaking."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from heapq import heappop, heappush
from typing import Any

Node = tuple[int, int]
# Maps a node to its edges as (label, cost, neighbour) tuples. Costs must be non-negative.
Edges = Callable[[Node], Iterable[tuple[Any, int, Node]]]


def find_shortest_path(
    start: Node, goal: Node, out_edges: Edges, in_edges: Edges
) -> tuple[int, list] | None:
    """Return the cost and edge labels of the shortest path, or None if there is no path.

    Ties are broken by the lexicographically smallest label sequence. A node's outgoing edges must
    have distinct labels, and every cycle must have a positive cost.

    The searches continue until the sum of their heap minimums exceeds the best path cost. Only then
    is every node on every shortest path settled by one of them, so that no tie can be missed.
    """
    forward = _Search(start, out_edges)
    backward = _Search(goal, in_edges)
    best_cost = 0 if start == goal else math.inf
    while (
        forward.heap and backward.heap and forward.reach + backward.reach <= best_cost
    ):
        searches = (
            (forward, backward)
            if forward.reach <= backward.reach
            else (backward, forward)
        )
        best_cost = min(best_cost, _Search.settle_next(*searches))
    if best_cost == math.inf:
        return None
    remaining_costs = _costs_to_goal(forward, backward, best_cost)
    labels, node = [], start
    while node != goal:
        label, node = min(
            (label, successor)
            for label, cost, successor in out_edges(node)
            if cost + remaining_costs[successor] == remaining_costs[node]
        )
        labels.append(label)
    return best_cost, labels


class _Search:
    """Dijkstra search in one direction, advanced one node at a time."""

    def __init__(self, origin: Node, edges: Edges):
        self.edges = edges
        self.heap = [(0, origin)]
        self.costs = {origin: 0}

    @property
    def reach(self) -> int:
        """The minimum cost in the heap. All nodes with a lower cost are settled."""
        return self.heap[0][0]

    def settle_next(self, other: "_Search") -> float:
        """Settle the next node and return the lowest cost of any new path that meets `other`."""
        node_cost, node = heappop(self.heap)
        best_cost = math.inf
        if node_cost == self.costs[node]:
            for _, cost, neighbour in self.edges(node):
                if node_cost + cost < self.costs.get(neighbour, math.inf):
                    self.costs[neighbour] = node_cost + cost
                    heappush(self.heap, (node_cost + cost, neighbour))
                    best_cost = min(
                        best_cost,
                        node_cost + cost + other.costs.get(neighbour, math.inf),
                    )
        return best_cost


def _costs_to_goal(
    forward: _Search, backward: _Search, best_cost: int
) -> dict[Node, float]:
    """Propagate the backward search's costs from all optimal meeting nodes back to the start."""
    remaining_costs = defaultdict(lambda: math.inf, backward.costs)
    pending = [
        node
        for node, cost in forward.costs.items()
        if cost + remaining_costs[node] == best_cost
    ]
    while pending:
        node = pending.pop()
        for _, cost, predecessor in backward.edges(node):
            new_cost = cost + remaining_costs[node]
            if (
                forward.costs.get(predecessor, math.inf) + new_cost == best_cost
                and new_cost < remaining_costs[predecessor]
            ):
                remaining_costs[predecessor] = new_cost
                pending.append(predecessor)
    return remaining_costs
