"""Allocate tokens from membership patterns to source quotas while minimising repetition.

The flow network has one node per pattern and per source, so its size is independent of the document count. A pattern
supplies its tokens once per epoch, at a cost that increases with each epoch, and has a zero-cost edge to each of its
sources.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Hashable, Mapping
from itertools import pairwise

# The sources that a document belongs to.
Pattern = tuple[Hashable, ...]


def solve_min_cost_flow(
    tokens: Mapping[Pattern, int], quotas: Mapping[Hashable, int], max_epochs: int
) -> dict[tuple[Pattern, Hashable], int]:
    """Return the tokens allocated from each pattern to each source in a minimum-cost maximum flow.

    Uses successive shortest paths. Only edges into patterns have a cost, so the shortest path starts at the earliest
    epoch that can still reach an unfilled quota, and the flow is optimal for any increasing epoch costs.
    """
    remaining = Counter(quotas)
    flow = {source: Counter() for pattern in tokens for source in pattern}
    # Nodes that cannot reach an unfilled quota. Later paths never visit them, so they can be pruned permanently.
    pruned: set[Hashable] = set()
    for _ in range(max_epochs):
        for pattern, supply in tokens.items():
            while supply and (
                path := _find_augmenting_path(pattern, remaining, flow, pruned)
            ):
                back_edges = [
                    (supplier, source) for (_, source), (supplier, _) in pairwise(path)
                ]
                delta = min(
                    supply,
                    remaining[path[-1][1]],
                    *(flow[source][supplier] for supplier, source in back_edges),
                )
                for supplier, source in path:
                    flow[source][supplier] += delta
                for supplier, source in back_edges:
                    flow[source][supplier] -= delta
                supply -= delta
                remaining[path[-1][1]] -= delta
    edges = ((pattern, source) for pattern in tokens for source in pattern)
    return {
        (pattern, source): flow[source][pattern]
        for pattern, source in edges
        if flow[source][pattern]
    }


def _find_augmenting_path(
    start: Pattern,
    remaining: Counter,
    flow: Mapping[Hashable, Counter],
    pruned: set[Hashable],
) -> list[tuple[Pattern, Hashable]]:
    """Find an augmenting path from ``start`` to an unfilled quota using breadth-first search.

    Each ``(pattern, source)`` step adds flow to the source, freeing what the next step's pattern had allocated to it.
    If no path exists, adds the visited sources to ``pruned`` and returns an empty list.
    """
    paths: dict[Hashable, list[tuple[Pattern, Hashable]]] = {}
    queue, visited = deque([(start, [])]), {start}
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if source in paths or source in pruned:
                continue
            paths[source] = [*path, (pattern, source)]
            if remaining[source]:
                return paths[source]
            suppliers = [
                supplier
                for supplier, amount in flow[source].items()
                if amount and supplier not in visited
            ]
            visited.update(suppliers)
            queue.extend((supplier, paths[source]) for supplier in suppliers)
    pruned.update(paths)
    return []
