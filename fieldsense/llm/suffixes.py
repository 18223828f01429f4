"""Suffix arrays by linear grouping, after Baier (2016).

Suffixes are grouped by their longest prefix that is a Lyndon word. Groups are
settled from the greatest down: each member points to the nearest suffix before
it in a lower group, whose own prefix then grows by that member's. A pass over
the finished groups, from the least up, puts the members of each in order.
"""

from __future__ import annotations

import numpy as np


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For every suffix the first place of its group, and the nearest suffix before it in a lower group (or -1)."""
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    ordered = symbols[by_symbol]
    firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    sizes = np.diff(np.append(firsts, n))
    group, place, size = (np.zeros(n, np.int64) for _ in range(3))
    group[by_symbol], place[by_symbol], size[firsts] = np.repeat(firsts, sizes), np.arange(n), sizes
    group, place, size, order = group.tolist(), place.tolist(), size.tolist(), by_symbol.tolist()
    smaller = [-1] * n

    def to_end(p: int, g: int) -> None:
        """Take suffix p out of group g, to the place behind what is left of it."""
        size[g] -= 1
        last, at = g + size[g], place[p]
        other = order[last]
        order[at], place[other] = other, at
        order[last], place[p] = p, last

    end = n
    while end > 0:
        first = group[order[end - 1]]
        if first == end - 1:
            i = order[first]
            p = i - 1
            while p >= 0 and group[p] >= first:
                p = smaller[p]
            smaller[i] = p
            if p >= 0 and size[g := group[p]] > 1:
                to_end(p, g)
                group[p] = g + size[g]
                size[group[p]] = 1
        else:
            grown: dict[int, int] = {}
            for i in sorted(order[first:end]):
                p = i - 1
                while p >= 0 and group[p] >= first:
                    p = smaller[p]
                smaller[i] = p
                if p >= 0:
                    grown[p] = grown.get(p, 0) + 1
            by_times: dict[int, list[int]] = {}
            for p, times in grown.items():
                by_times.setdefault(times, []).append(p)
            for times in sorted(by_times, reverse=True):  # the more often a prefix grew, the greater it is
                taken: dict[int, int] = {}
                for p in by_times[times]:
                    to_end(p, group[p])
                    taken[group[p]] = taken.get(group[p], 0) + 1
                for p in by_times[times]:
                    group[p] += size[group[p]]
                for g, number in taken.items():
                    size[g + size[g]] = number
        end = first
    return group, smaller


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order. The last symbol must be less than every other."""
    n = len(symbols)
    group, smaller = _lyndon_groups(symbols)
    free, order, placed = list(range(n)), [n - 1] * n, bytearray(n)
    placed[n - 1] = 1
    for r in range(n):
        i = order[r] - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = smaller[i]
    return np.array(order)
