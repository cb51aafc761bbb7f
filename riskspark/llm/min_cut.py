"""Minimum-cost binary labelling of a small graph, using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that maximise the selected nodes' gains minus the cut edges' weights.

    A positive gain is the capacity of an arc from the source; a negative gain gives the capacity of
    an arc to the sink. Edges `(node, node, weight)` are undirected. Each iteration augments flow
    along all shortest paths found by one breadth-first search. Nodes still reachable from the
    source in the final residual graph are selected, so ties resolve to the fewest selected nodes.
    """
    terminal_capacity = list(gains)
    residual = [{} for _ in terminal_capacity]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    while True:
        queue = [
            node for node, capacity in enumerate(terminal_capacity) if capacity > 0
        ]
        parents = dict.fromkeys(queue)
        sink_nodes = []
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    (sink_nodes if terminal_capacity[neighbour] < 0 else queue).append(
                        neighbour
                    )
        if not sink_nodes:
            return [node in parents for node in range(len(terminal_capacity))]

        for sink_node in sink_nodes:
            path, node, flow = [], sink_node, -terminal_capacity[sink_node]
            while flow and (parent := parents[node]) is not None:
                path.append((parent, node))
                node, flow = parent, min(flow, residual[parent][node])
            if flow := flow and min(flow, terminal_capacity[node]):
                terminal_capacity[node] -= flow
                terminal_capacity[sink_node] += flow
                for parent, child in path:
                    residual[parent][child] -= flow
                    residual[child][parent] += flow
