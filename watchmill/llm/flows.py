"""Max-flow and min-cost flow solvers for small graphs, such as page blocks or table shards."""

import math
from collections import deque


class FlowNetwork:
    """A flow network with integer capacities. Edge ``e ^ 1`` is the reverse of edge ``e``."""

    def __init__(self, num_nodes: int):
        self._edges_from: list[list[int]] = [[] for _ in range(num_nodes)]
        self._head: list[int] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def connect(
        self, tail: int, head: int, capacity: int, back: int = 0, cost: int = 0
    ) -> int:
        """Add an edge and return its index. ``back`` is the capacity of the reverse edge."""
        edge = len(self._head)
        self._edges_from[tail].append(edge)
        self._edges_from[head].append(edge + 1)
        self._head += head, tail
        self._room += capacity, back
        self._cost += cost, -cost
        return edge

    def flow(self, edge: int) -> int:
        """Return the flow on an edge that was added with no reverse capacity."""
        return self._room[edge ^ 1]

    def minimum_cut(self, source: int, sink: int) -> set[int]:
        """Compute a maximum flow and return the nodes on the source side of the minimum cut."""
        return self._saturate(self._edges_from, source, sink)

    def send_cheapest(self, source: int, sink: int) -> None:
        """Compute a min-cost maximum flow, saturating all shortest paths in each phase."""
        while (distance := self._distances(source))[sink] < math.inf:
            admissible_edges = [
                [
                    e
                    for e in edges
                    if distance[node] + self._cost[e] == distance[self._head[e]]
                ]
                for node, edges in enumerate(self._edges_from)
            ]
            self._saturate(admissible_edges, source, sink)

    def _distances(self, source: int) -> list[float]:
        distance = [math.inf] * len(self._edges_from)
        distance[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for edge in self._edges_from[node]:
                head = self._head[edge]
                new_distance = distance[node] + self._cost[edge]
                if self._room[edge] and new_distance < distance[head]:
                    distance[head] = new_distance
                    queue.append(head)
        return distance

    def _saturate(
        self, edges_from: list[list[int]], source: int, sink: int
    ) -> set[int]:
        """Run Dinic's algorithm on the given edges and return the nodes that remain reachable."""
        while True:
            level = {source: 0}
            visited = [source]
            level_graph = {}
            for node in visited:
                level_graph[node] = []
                for edge in edges_from[node]:
                    if self._room[edge]:
                        head = self._head[edge]
                        if head not in level:
                            level[head] = level[node] + 1
                            visited.append(head)
                        if level[head] > level[node]:
                            level_graph[node].append(edge)
            if sink not in level:
                return set(visited)
            self._block(level_graph, source, sink)

    def _block(self, level_graph: dict[int, list[int]], source: int, sink: int) -> None:
        """Push a blocking flow, saturating an edge on every source-sink path in the level graph."""
        path: list[int] = []
        while level_graph[source]:
            node = self._head[path[-1]] if path else source
            if node == sink:
                bottleneck = min(self._room[edge] for edge in path)
                for edge in path:
                    self._room[edge] -= bottleneck
                    self._room[edge ^ 1] += bottleneck
                path.clear()
            elif not level_graph[node]:
                level_graph[self._head[path.pop() ^ 1]].pop()
            elif self._room[level_graph[node][-1]]:
                path.append(level_graph[node][-1])
            else:
                level_graph[node].pop()
