"""Two-label smoothing of a small graph by a minimum cut."""

from __future__ import annotations

from collections import deque


def smooth_labels(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling of least cost.

    A node with a positive score costs that much if it is labelled false, one with a negative
    score costs as much if it is labelled true, and an edge costs its weight if its ends differ.
    Nodes whose score outweighs all their edges are settled first; the rest is a maximum flow.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), w in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + w
    scores, label = list(scores), [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        a = waiting.popleft()
        if label[a] is None and abs(scores[a]) >= sum(near[a].values()):
            label[a] = scores[a] > 0
            for b, w in near[a].items():
                scores[b] += w if label[a] else -w
                del near[b][a]
                waiting.append(b)
            near[a] = {}
    rest = [a for a in range(len(scores)) if label[a] is None]
    if rest:
        for a in _source_side({a: scores[a] for a in rest}, {a: dict(near[a]) for a in rest}):
            label[a] = True
    return [bool(x) for x in label]


def _source_side(scores: dict[int, float], room: dict[int, dict[int, float]]) -> set[int]:
    """Nodes that the source still reaches once no more flow fits (Edmonds and Karp)."""
    supply = {a: s for a, s in scores.items() if s > 0}
    demand = {a: -s for a, s in scores.items() if s < 0}
    while True:
        before: dict[int, int | None] = {a: None for a, s in supply.items() if s > 1e-12}
        queue, end = deque(before), None
        while queue and end is None:
            a = queue.popleft()
            if demand.get(a, 0.0) > 1e-12:
                end = a
                break
            for b, w in room[a].items():
                if w > 1e-12 and b not in before:
                    before[b] = a
                    queue.append(b)
        if end is None:
            return set(before)
        path = [end]
        while before[path[-1]] is not None:
            path.append(before[path[-1]])
        flow = min([demand[end], supply[path[-1]], *(room[a][b] for b, a in zip(path, path[1:]))])
        demand[end] -= flow
        supply[path[-1]] -= flow
        for b, a in zip(path, path[1:]):
            room[a][b] -= flow
            room[b][a] += flow
