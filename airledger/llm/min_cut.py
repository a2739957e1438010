"""Minimum s-t cut for small binary labelling graphs, using shortest augmenting paths."""


def min_cut_source_set(
    terminal_capacities: list[int], edges: list[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest source-side node set of a minimum cut.

    A positive terminal capacity connects a node to the source and a negative one to the sink; placing the node
    on the opposite side costs the absolute value. Cutting an edge (a, b, capacity) costs its capacity.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    # Nodes that can't reach the sink now never will, so later searches skip them.
    source_set: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_set:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_set
            )
            if end is None:
                source_set.update(predecessors)
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_set


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict], source_set: set[int]
) -> tuple[dict, int | None]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and neighbour not in source_set
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None
