"""Brute-force reference implementations used to verify the distributed fuzzy matching."""

from collections.abc import Iterable


def edit_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance, or some value above ``max_distance`` if the distance exceeds it."""
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        if min(row) > max_distance:
            return max_distance + 1
    return row[-1]


def nearest_labels(
    seeds: Iterable[tuple[str, str]], texts: Iterable[str]
) -> dict[str, tuple[int, set[str]]]:
    """Return the hop count and nearest seed labels of each text reached by breadth-first search over single edits."""
    frontier, unvisited, visited, hops = list(seeds), set(texts), {}, 0
    while frontier:
        hops += 1
        frontier = {
            (text, label)
            for text in unvisited
            for source, label in frontier
            if edit_distance(text, source, 1) == 1
        }
        for text, label in frontier:
            visited.setdefault(text, (hops, set()))[1].add(label)
        unvisited -= visited.keys()
    return visited
