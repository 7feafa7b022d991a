"""Minimum-cost maximum flow for sparse networks, using the primal-dual method."""

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Edge(NamedTuple):
    """A directed edge from `tail` to `head` with a `capacity` and a non-negative unit `cost`."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(edges: Sequence[Edge], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each edge in a minimum-cost maximum flow from `source` to `sink`.

    Each phase saturates all minimum-cost paths of the same length, so runtime is proportional to
    the number of edges when the network has few distinct costs.
    """
    network = _ResidualGraph(edges)
    while sink in (distances := network.distances_from(source)):
        network.fill_shortest_paths(source, sink, distances)
    return network.room[1::2]


class _ResidualGraph:
    """Residual graph in which edge n has forward arc 2n and reverse arc 2n + 1."""

    def __init__(self, edges: Sequence[Edge]):
        self.heads = [node for edge in edges for node in (edge.head, edge.tail)]
        self.room = [capacity for edge in edges for capacity in (edge.capacity, 0)]
        self.costs = [cost for edge in edges for cost in (edge.cost, -edge.cost)]
        self.leaving = defaultdict(list)
        for arc in range(len(self.heads)):
            self.leaving[self.heads[arc ^ 1]].append(arc)

    def distances_from(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hop count) to each reachable node, using Bellman-Ford."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            cost, hops = distances[node := queue.popleft()]
            for arc in self.leaving[node]:
                head = self.heads[arc]
                distance = (cost + self.costs[arc], hops + 1)
                if self.room[arc] and (
                    head not in distances or distance < distances[head]
                ):
                    distances[head] = distance
                    queue.append(head)
        return distances

    def fill_shortest_paths(
        self,
        source: Hashable,
        sink: Hashable,
        distances: dict[Hashable, tuple[int, int]],
    ) -> None:
        """Push a blocking flow by depth-first search, pruning saturated and dead-end arcs."""
        admissible_arcs = {
            node: [
                arc
                for arc in self.leaving[node]
                if distances.get(self.heads[arc]) == (cost + self.costs[arc], hops + 1)
            ]
            for node, (cost, hops) in distances.items()
        }
        path: list[int] = []
        while admissible_arcs[source]:
            node = self.heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(self.room[arc] for arc in path)
                for arc in path:
                    self.room[arc] -= bottleneck
                    self.room[arc ^ 1] += bottleneck
                path.clear()
            elif not admissible_arcs[node]:
                admissible_arcs[self.heads[path.pop() ^ 1]].pop()
            elif self.room[admissible_arcs[node][-1]]:
                path.append(admissible_arcs[node][-1])
            else:
                admissible_arcs[node].pop()
