"""Binary labelling of a small graph by max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity connects the source to a node, and a negative one connects the node to the
    sink. Edges are undirected ``(u, v, capacity)`` tuples. Each phase runs a breadth-first search from all
    nodes with remaining supply, and pushes as much flow as possible along the resulting shortest paths.
    """
    supply = list(terminal_capacities)
    residual = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        bfs_order = [node for node, amount in enumerate(supply) if amount > 0]
        parents, num_roots = dict.fromkeys(bfs_order), len(bfs_order)
        for node in bfs_order:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    bfs_order.append(neighbour)
        if all(supply[node] >= 0 for node in bfs_order):
            return [node in parents for node in range(len(supply))]

        demand = {node: max(-supply[node], 0) for node in bfs_order}
        for node in reversed(bfs_order[num_roots:]):
            demand[node] = min(demand[node], residual[parents[node]][node])
            demand[parents[node]] += demand[node]
        # Each node saturates its sink edge first, then pushes any temporary excess to its children.
        for node in bfs_order[num_roots:]:
            parent = parents[node]
            flow = min(demand[node], max(supply[parent], 0))
            supply[parent] -= flow
            supply[node] += flow
            residual[parent][node] -= flow
            residual[node][parent] += flow
