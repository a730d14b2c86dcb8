"""Linear suffix sorting by Lyndon grouping, without recursion or renaming."""

from __future__ import annotations


def _lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The group of each suffix, its pointer to the nearest smaller suffix before it (-1 for
    none), and the first place of each group in the suffix array.

    Suffixes begin in groups of one symbol, which are processed from the greatest down. Each
    suffix of the current group points to the nearest one before it in a lower group, whose
    prefix grows by the group's prefix for every pointer it gets. So what gets more pointers
    than the rest of its group moves to a greater group just above.
    """
    members: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        members.setdefault(symbol, []).append(i)
    groups = [members[symbol] for symbol in sorted(members)]
    below = list(range(-1, len(groups) - 1))
    above = [*range(1, len(groups)), -1]
    group = [0] * len(symbols)
    for g, own in enumerate(groups):
        for i in own:
            group[i] = g
    before = [-1] * len(symbols)
    done = bytearray(len(symbols))
    places = [0] * len(groups)
    end = len(symbols)
    g = len(groups) - 1
    while g >= 0:
        own = [i for i in groups[g] if group[i] == g]  # the others have moved up
        end -= len(own)
        places[g] = end
        for i in own:
            done[i] = 1
        pointers: dict[int, int] = {}
        for i in own:
            p = i - 1
            while p >= 0 and done[p]:
                p = before[p]
            before[i] = p
            if p >= 0:
                pointers[p] = pointers.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, count in pointers.items():
            moved.setdefault((-count, group[p]), []).append(p)
        for key in sorted(moved):  # most pointers first; those with fewer come in below them
            old, new = key[1], len(groups)
            groups.append(moved[key])
            for p in moved[key]:
                group[p] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            places.append(0)
        g = below[g]
    return group, before, places


def suffix_array(symbols: list[int]) -> list[int]:
    """The suffixes of ``symbols`` in ascending order; an end sorts before any symbol.

    With the groups final, only the order inside them is open. Going through the suffixes in
    ascending order, the one before each, and those along its pointers, take the next free
    places of their groups.
    """
    group, before, free = _lyndon_groups(symbols)
    order = [-1] * len(symbols)
    placed = bytearray(len(symbols))
    at, i = -1, len(symbols) - 1
    while True:
        while i >= 0 and not placed[i]:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = before[i]
        at += 1
        if at == len(symbols):
            return order
        i = order[at] - 1
