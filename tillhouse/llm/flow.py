"""Plan byte transfers between shards by solving a minimum-cost flow problem.

Planning needs only per-shard byte counts. Shards are connected through one node per zone and one
cluster-wide node, so the network size is linear in the number of shards.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

# Per-byte cost of moving data off its shard, and the additional cost of crossing zones.
MOVE_COST = 2
ZONE_COST = 1


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes. No data moves if ``source`` equals ``target``."""

    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Fit the old shards' ``sizes`` into the new shards' ``capacities``, minimizing bytes moved.

    Ties are broken by minimizing traffic between ``zones``. Raises ``ValueError`` if the total
    capacity is insufficient.
    """
    total = sum(sizes.values())
    if total > sum(capacities.values()):
        raise ValueError(
            f"{total} bytes do not fit capacities of {sum(capacities.values())}"
        )
    get_zone = (zones or {}).get
    network = _ResidualNetwork()
    for shard, size in sizes.items():
        network.connect("supply", ("old", shard), size, 0)
        network.connect(("old", shard), ("new", shard), size, 0)
        network.connect(("old", shard), ("zone", get_zone(shard)), size, MOVE_COST)
    for shard, capacity in capacities.items():
        network.connect(("zone", get_zone(shard)), ("new", shard), capacity, 0)
        network.connect(("new", shard), "demand", capacity, 0)
    for zone in dict.fromkeys(map(get_zone, [*sizes, *capacities])):
        network.connect(("zone", zone), "backbone", total, ZONE_COST)
        network.connect("backbone", ("zone", zone), total, 0)
    network.saturate("supply", "demand")
    flow_paths = network.take_paths("supply", "demand")
    return [
        Transfer(path[0].head[1], path[-2].head[1], size) for path, size in flow_paths
    ]


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    is_forward: bool
    back: "_Arc" = field(init=False, repr=False)


class _ResidualNetwork:
    """A residual network for the successive shortest path algorithm."""

    def __init__(self) -> None:
        self.arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        arc = _Arc(head, capacity, cost, True)
        reverse_arc = _Arc(tail, 0, -cost, False)
        arc.back, reverse_arc.back = reverse_arc, arc
        self.arcs[tail].append(arc)
        self.arcs[head].append(reverse_arc)

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Compute the min-cost max flow, augmenting multiple paths per shortest-path search."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                tail: [
                    arc
                    for arc in self.arcs[tail]
                    if distances.get(arc.head) == dist + arc.cost
                ]
                for tail, dist in distances.items()
            }
            for path, flow in _find_blocking_flow(admissible_arcs, source, sink):
                for arc in path:
                    arc.back.room += flow

    def take_paths(
        self, source: Hashable, sink: Hashable
    ) -> Iterator[tuple[list[_Arc], int]]:
        """Decompose the flow into ``(path, flow)`` pairs."""
        flow_arcs = {
            tail: [
                _Arc(arc.head, arc.back.room, arc.cost, True)
                for arc in arcs
                if arc.is_forward
            ]
            for tail, arcs in self.arcs.items()
        }
        return _find_blocking_flow(flow_arcs, source, sink)

    def _distances(self, source: Hashable) -> dict[Hashable, int]:
        distances, queue = {source: 0}, deque([source])
        while queue:
            tail = queue.popleft()
            for arc in self.arcs[tail]:
                new_distance = distances[tail] + arc.cost
                if arc.room and new_distance < distances.get(
                    arc.head, new_distance + 1
                ):
                    distances[arc.head] = new_distance
                    queue.append(arc.head)
        return distances


def _find_blocking_flow(
    arcs: dict[Hashable, list[_Arc]], source: Hashable, sink: Hashable
) -> Iterator[tuple[list[_Arc], int]]:
    """Yield augmenting paths by DFS, consuming residual capacity and pruning dead ends in place."""
    stack, path = [source], []
    while stack:
        out_arcs = arcs[stack[-1]]
        if stack[-1] == sink:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
            yield path, bottleneck
            stack, path = [source], []
        elif not out_arcs:
            stack.pop()
            if path:
                path.pop()
                arcs[stack[-1]].pop()
        elif out_arcs[-1].room and out_arcs[-1].head not in stack:
            path.append(out_arcs[-1])
            stack.append(out_arcs[-1].head)
        else:
            out_arcs.pop()
