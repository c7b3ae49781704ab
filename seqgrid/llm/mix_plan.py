"""Compute token targets per source and allocate them across membership patterns.

Operates only on per-source and per-pattern totals; ``seqgrid.llm.mixing`` collects them and applies the plan.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Mapping

Source = str | None
Pattern = tuple[Source, ...]

# The repetition cost is a pattern's epoch count squared, approximated by this many linear segments per epoch.
COST_STEPS_PER_EPOCH = 16


def sort_sources(sources: Iterable[Source]) -> list[Source]:
    """Sort sources by code point, nulls last."""
    return sorted(sources, key=lambda source: (source is None, source))


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source)]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            float(max_epochs * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def route_tokens(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Compute a min-cost max-flow of tokens from patterns to source quotas, with repetition as the cost.

    Each pattern is supplied by parallel edges whose cost increases with repetition; all other edges
    have zero cost. Any augmenting path from the cheapest edge with residual capacity is therefore a
    shortest path, so the successive shortest path algorithm advances all patterns one cost step at a time.
    """
    network = _ResidualNetwork(quotas)
    allocated = dict.fromkeys(pattern_sizes, 0)
    for step in range(1, max_epochs * COST_STEPS_PER_EPOCH + 1):
        for pattern, size in pattern_sizes.items():
            capacity = (size * step + COST_STEPS_PER_EPOCH // 2) // COST_STEPS_PER_EPOCH
            allocated[pattern] += network.push(pattern, capacity - allocated[pattern])
    return network.inflow


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.inflow: dict[Source, dict[Pattern, int]] = {
            source: {} for source in quotas
        }
        self._unmet = dict(quotas)
        self._dead_ends: set[Source] = set()

    def push(self, pattern: Pattern, max_tokens: int) -> int:
        """Push up to ``max_tokens`` from the pattern to unmet quotas, rerouting existing flow. Return the amount pushed."""
        pushed = 0
        while pushed < max_tokens and (path := self._path_from(pattern)):
            reverse_edges = [
                (next_pattern, source)
                for (_, source), (next_pattern, _) in zip(path, path[1:])
            ]
            bottleneck = min(
                max_tokens - pushed,
                self._unmet[path[-1][1]],
                *(self.inflow[s][p] for p, s in reverse_edges),
            )
            for edge in path:
                self._add(*edge, bottleneck)
            for edge in reverse_edges:
                self._add(*edge, -bottleneck)
            self._unmet[path[-1][1]] -= bottleneck
            pushed += bottleneck
        return pushed

    def _add(self, pattern: Pattern, source: Source, amount: int) -> None:
        if flow := self.inflow[source].pop(pattern, 0) + amount:
            self.inflow[source][pattern] = flow

    def _path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path to an unmet quota by breadth-first search and return its forward edges.

        Consecutive forward edges are linked by a reverse edge, which cancels existing flow into a source.
        """
        visited = set()
        queue = deque([([start], [])])
        while queue:
            patterns, path = queue.popleft()
            for pattern in patterns:
                for source in pattern:
                    if self._unmet[source]:
                        return [*path, (pattern, source)]
                    if source not in visited and source not in self._dead_ends:
                        visited.add(source)
                        queue.append((self.inflow[source], [*path, (pattern, source)]))
        self._dead_ends |= visited
        return []
