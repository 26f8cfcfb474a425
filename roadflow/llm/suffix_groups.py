"""Suffix array of an integer text in linear time, by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in order; the last symbol must be smaller than all others.

    First, suffixes are grouped by their longest Lyndon prefix.  Groups start
    as the suffixes of one first symbol and are taken in descending order.
    Each suffix of the group points to the last suffix before it that lies in
    a smaller group; those are followed by the group's prefix, once for each
    suffix that points to them, and so move up into a new group of their own.
    Then the order within the groups follows from that of the suffixes behind
    the prefixes, from the smallest on.
    """
    size = len(text)
    symbols = sorted(set(text))
    number = {symbol: g for g, symbol in enumerate(symbols)}
    group = [number[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(symbols) - 1))  # the next smaller group
    above = [*range(1, len(symbols)), -1]
    done = [False] * len(symbols)
    smaller = [-1] * size

    at = len(symbols) - 1
    while at >= 0:
        done[at] = True
        followed: dict[int, int] = {}
        own = [i for i in members[at] if group[i] == at]
        own.sort()
        members[at] = own
        for i in own:
            j = i - 1
            while j >= 0 and done[group[j]]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                followed[j] = followed.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in followed.items():
            moved.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[times, old])
            for j in members[new]:
                group[j] = new
            done.append(False)
            up = above[old]
            below.append(old)
            above.append(up)
            above[old] = new
            if up >= 0:
                below[up] = new
        at = below[at]

    place = [0] * len(members)
    at, start = 0, 0
    while at >= 0:
        place[at] = start
        start += sum(group[i] == at for i in members[at])
        at = above[at]
    order = [-1] * size
    placed = [False] * size
    order[0], placed[size - 1] = size - 1, True
    for rank in range(size):
        j = order[rank] - 1
        while j >= 0 and not placed[j]:
            order[place[group[j]]] = j
            place[group[j]] += 1
            placed[j] = True
            j = smaller[j]
    return order


def common_prefixes(text: Sequence[int], order: Sequence[int]) -> list[int]:
    """For each suffix, the length of its longest common prefix with the suffix before it in ``order``."""
    size = len(text)
    before = [-1] * size
    for a, b in zip(order, order[1:]):
        before[b] = a
    lengths, same = [0] * size, 0
    for i in range(size):
        j = before[i]
        if j < 0:
            same = 0
            continue
        while text[i + same] == text[j + same]:
            same += 1
        lengths[i] = same
        same = max(same - 1, 0)
    return lengths
