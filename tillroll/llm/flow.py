"""Allocate document words to per-source quotas using min-cost flow."""

from collections import deque
from collections.abc import Hashable, Mapping

Source = Hashable
Pattern = tuple[Source, ...]


def solve_min_cost_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute a min-cost max flow from membership patterns to the quotas of their sources.

    A pattern supplies its words up to ``max_repeats`` times, with each pass costing more than the
    last. All other edges have zero cost, so the shortest augmenting paths start in the cheapest
    pass with remaining capacity. The result is optimal for any convex repetition cost.
    """
    graph = _ResidualGraph(capacities, quotas)
    for _ in range(max_repeats):
        for pattern, remaining in capacities.items():
            while remaining and (path := graph.path_from(pattern)):
                remaining -= graph.augment(path, remaining)
    return graph.flows


class _ResidualGraph:
    """Residual graph whose paths alternate patterns and sources, and end at an unmet quota."""

    def __init__(
        self, capacities: Mapping[Pattern, int], quotas: Mapping[Source, int]
    ) -> None:
        self.flows = {pattern: dict.fromkeys(pattern, 0) for pattern in capacities}
        self._unmet = dict(quotas)
        self._suppliers = {source: [] for source in quotas}
        for pattern in capacities:
            for source in pattern:
                self._suppliers[source].append(pattern)
        # Sources that cannot reach an unmet quota. Adding flow never changes this.
        self._closed = set()

    def path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path by BFS and return its forward edges, or ``[]`` if none exists.

        Each pattern after the first reroutes flow away from the preceding source.
        """
        queue = deque([(start, [])])
        visited_patterns = {start}
        visited_sources = set()
        while queue:
            pattern, path = queue.popleft()
            unvisited = [
                s for s in pattern if s not in visited_sources and s not in self._closed
            ]
            for source in unvisited:
                if self._unmet[source]:
                    return [*path, (pattern, source)]
            visited_sources.update(unvisited)
            for source in unvisited:
                for next_pattern in self._suppliers[source]:
                    if (
                        next_pattern not in visited_patterns
                        and self.flows[next_pattern][source]
                    ):
                        visited_patterns.add(next_pattern)
                        queue.append((next_pattern, [*path, (pattern, source)]))
        self._closed |= visited_sources
        return []

    def augment(self, path: list[tuple[Pattern, Source]], max_amount: int) -> int:
        reverse_edges = [
            (edge[0], prev_edge[1])
            for prev_edge, edge in zip(path, path[1:], strict=False)
        ]
        target = path[-1][1]
        amount = min(
            max_amount,
            self._unmet[target],
            *(self.flows[p][s] for p, s in reverse_edges),
        )
        for pattern, source in path:
            self.flows[pattern][source] += amount
        for pattern, source in reverse_edges:
            self.flows[pattern][source] -= amount
        self._unmet[target] -= amount
        return amount
