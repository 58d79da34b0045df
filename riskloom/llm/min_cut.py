"""Optimal binary labelling of a graph via a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest node set that maximises its total terminal weight minus the weight of the cut edges.

    A positive terminal weight is a node's capacity from the source, and a negative one its capacity to the sink. Flow
    is pushed along shortest augmenting paths until none remain. The result is the set of nodes still reachable from
    the source in the residual graph.
    """
    excess = list(terminal_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    # Once a node cannot reach the sink it never will, so later searches skip it.
    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            predecessors, end = _search(start, excess, residual, source_side)
            if end is None:
                source_side.update(predecessors)
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _search(
    start: int, excess: list[int], residual: list[dict[int, int]], source_side: set[int]
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink.

    Returns the predecessor of each visited node, and the node found or None.
    """
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return predecessors, node
        for neighbor, capacity in residual[node].items():
            if (
                capacity
                and neighbor not in predecessors
                and neighbor not in source_side
            ):
                predecessors[neighbor] = node
                queue.append(neighbor)
    return predecessors, None
