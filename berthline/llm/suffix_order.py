"""Suffix sorting in linear time by grouping."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_order(symbols: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``symbols`` in lexicographic order. The last
    symbol must be smaller than all others.

    First, suffixes are grouped by their Lyndon prefix. Groups begin as equal
    first symbols and are visited from the largest down. Each member points to
    the nearest suffix before it in a smaller group; suffixes pointed to move
    to a new group just above their old one, those with more pointers higher.

    Then the suffixes are visited in order. Each one settles, at the front of
    their groups, the suffixes before it along the pointers that have no place
    yet, so the order is complete after one visit, with nothing renamed.
    """
    n = len(symbols)
    first: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        first.setdefault(symbol, []).append(i)
    groups = [first[symbol] for symbol in sorted(first)]
    group = [0] * n
    for g, members in enumerate(groups):
        for i in members:
            group[i] = g
    above, below = [*range(1, len(groups)), -1], list(range(-1, len(groups) - 1))
    before, visited = list(range(-1, n - 1)), bytearray(n)
    current = len(groups) - 1
    while current >= 0:
        groups[current] = members = [i for i in groups[current] if group[i] == current]
        for i in members:
            visited[i] = 1
        pointers: dict[int, int] = {}
        for i in members:
            j = before[i]
            while j >= 0 and visited[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, count in pointers.items():
            moved.setdefault((count, group[j]), []).append(j)
        for count, old in sorted(moved, reverse=True):
            new = len(groups)
            groups.append(moved[count, old])
            for j in moved[count, old]:
                group[j] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        current = below[current]

    free, place, g = [0] * len(groups), 0, 0
    while g >= 0:
        free[g] = place
        place += len(groups[g])
        g = above[g]
    order, placed = [0] * n, bytearray(n)
    order[0], placed[n - 1] = n - 1, 1
    for i in range(n):
        j = order[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            order[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = before[j]
    return order
