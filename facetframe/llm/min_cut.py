"""Optimal binary labelling of a small graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise the sum of their ``gains`` minus the total weight of the cut edges.

    A positive gain is the capacity from the source to a node, and a negative gain the capacity from the node to the
    sink. Flow is pushed along shortest augmenting paths until none remain. The nodes still reachable from the source
    form the smallest optimal selection.
    """
    excess = list(gains)
    residual = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    selected = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not selected[start]:
            predecessors, end = _search(start, excess, residual, selected)
            if end is None:
                # No later augmenting path can pass through these nodes, so future searches can skip them.
                for node in predecessors:
                    selected[node] = True
            else:
                _augment_path(start, end, predecessors, excess, residual)
    return selected


def _search(
    start: int, excess: list[int], residual: list[dict[int, int]], selected: list[bool]
) -> tuple[dict[int, int], int | None]:
    """Run BFS from ``start`` and return the predecessor map and the first node with capacity to the sink, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in predecessors and not selected[neighbour]:
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None


def _augment_path(
    start: int,
    end: int,
    predecessors: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path_edges, node = [], end
    while node != start:
        path_edges.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        excess[start],
        -excess[end],
        *(residual[tail][head] for tail, head in path_edges),
    )
    for tail, head in path_edges:
        residual[tail][head] -= flow
        residual[head][tail] += flow
    excess[start] -= flow
    excess[end] += flow
