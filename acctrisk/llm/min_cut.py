"""Minimum-cost binary labelling of graph nodes via minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable

Edge = tuple[int, int, int]


def min_cut_labels(
    gains: list[int],
    undirected_edges: Iterable[Edge],
    directed_edges: Iterable[Edge] = (),
) -> list[bool]:
    """Return the labels that maximise the total ``gains`` of true nodes minus the total weight of cut edges.

    An undirected edge is cut if its endpoints have different labels; a directed edge only if it runs from a true node
    to a false one. A positive gain is the capacity from the source to the node, and a negative gain is the capacity
    from the node to the sink. Nodes still reachable from the source after computing a maximum flow with Dinic's
    algorithm are labelled true. If several labellings are optimal, the one with the fewest true nodes is returned.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in undirected_edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    for u, v, weight in directed_edges:
        residual[u][v] = residual[u].get(v, 0) + weight
        residual[v].setdefault(u, 0)
    while True:
        level = _bfs_levels(excess, residual)
        if all(excess[node] >= 0 for node in level):
            return [node in level for node in range(len(gains))]
        level_graph = {
            node: [v for v in residual[node] if level.get(v) == level[node] + 1]
            for node in level
        }
        for start in level:
            _push_blocking_flow(start, excess, residual, level_graph)


def _bfs_levels(excess: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    level = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in level:
                level[neighbour] = level[node] + 1
                queue.append(neighbour)
    return level


def _push_blocking_flow(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push the excess at ``start`` through ``level_graph`` to the sink until no augmenting path remains."""
    path = [start]
    while path and excess[start] > 0:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            bottleneck = min(
                excess[start], -excess[node], *(residual[u][v] for u, v in path_edges)
            )
            excess[start] -= bottleneck
            excess[node] += bottleneck
            for u, v in path_edges:
                residual[u][v] -= bottleneck
                residual[v][u] += bottleneck
            path = [start]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
