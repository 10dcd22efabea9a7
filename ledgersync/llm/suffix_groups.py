"""Suffix arrays of many short texts side by side, by linear grouping of suffixes with equal Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop, one range after the other."""
    sizes = stops - starts
    shifts = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return shifts + np.arange(len(shifts))


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where a new run of equal keys starts."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


class SuffixGroups:
    """Suffixes of each set's texts in sorted order.

    ``letters`` holds the texts with a 0 before the first and after each of them,
    and ``sets`` the set of each letter, falling nowhere. A suffix ends at the 0 after it.
    The sets are independent; each numpy step handles one group of every set, so
    the number of steps is that of the largest set's groups.

    A suffix belongs to the group of its longest prefix that is a Lyndon word. That
    word is the suffix's letter followed by the words of its children: the later
    suffixes whose previous smaller suffix it is. Groups are therefore completed from
    the highest to the lowest: each hands its word to its members' previous smaller
    suffixes, which move to the top of the groups that they share so far.
    """

    def __init__(self, letters: np.ndarray, sets: np.ndarray):
        n = len(letters)
        self.ends = letters == 0
        self.order = np.argsort(sets.astype(np.int64) * 512 + letters, kind="stable")
        self.slot = np.empty(n, np.int64)
        self.slot[self.order] = np.arange(n)
        starts = _changes(sets[self.order], letters[self.order])
        sizes = np.diff(np.append(starts, n))
        self.size = np.zeros(n, np.int64)
        self.size[starts] = sizes
        self.group = np.empty(n, np.int64)
        self.group[self.order] = np.repeat(starts, sizes)
        self.group[self.ends] = -1
        self.stop = np.arange(1, n + 1)
        bounds = _changes(sets)
        self._complete(bounds + np.add.reduceat(self.ends, bounds), np.append(bounds[1:], n))
        self._emit(sets)
        self.order = self.order[~self.ends[self.order]]

    def _complete(self, low: np.ndarray, top: np.ndarray) -> None:
        """Complete the groups of each set between the slots low and top, from the highest down."""
        before = np.arange(-1, len(self.order) - 1)
        moving = np.zeros(len(self.order), bool)
        while True:
            open_sets = top > low
            low, top = low[open_sets], top[open_sets]
            if not len(top):
                return
            start = self.group[self.order[top - 1]]
            members = self.order[ranges(start, top)]
            at, floor = members, np.repeat(start, top - start)
            while len(at):
                known = before[at]
                higher = self.group[known] >= floor
                at, floor = at[higher], floor[higher]
                before[at] = before[known[higher]]
            top = start
            parents = before[members]
            inside = self.group[parents] >= 0
            if inside.any():
                self._extend(parents[inside], self.stop[members[inside]], moving)

    def _extend(self, parents: np.ndarray, stops: np.ndarray, moving: np.ndarray) -> None:
        """Append a completed group's word to the words of its parents, as often as they have a child in it."""
        by_parent = np.argsort(parents, kind="stable")
        parents = parents[by_parent]
        firsts = _changes(parents)
        times = np.diff(np.append(firsts, len(parents)))
        parents = parents[firsts]
        self.stop[parents] = np.maximum.reduceat(stops[by_parent], firsts)
        groups = self.group[parents]
        shared = self.size[groups] > 1
        if not shared.any():
            return
        parents, groups, times = parents[shared], groups[shared], times[shared]
        by_group = np.lexsort((times, groups))
        parents, groups, times = parents[by_group], groups[by_group], times[by_group]
        firsts = _changes(groups)
        counts = np.diff(np.append(firsts, len(groups)))
        old = groups[firsts]
        tops = old + self.size[old]
        targets = ranges(tops - counts, tops)
        slots = self.slot[parents]
        vacated = np.sort(slots[slots < np.repeat(tops - counts, counts)])
        moving[parents] = True
        there = self.order[targets]
        displaced = there[~moving[there]]
        moving[parents] = False
        self.order[vacated] = displaced
        self.slot[displaced] = vacated
        self.order[targets] = parents
        self.slot[parents] = targets
        firsts = _changes(groups, times)
        sizes = np.diff(np.append(firsts, len(groups)))
        self.size[old] -= counts
        self.size[targets[firsts]] = sizes
        self.group[parents] = np.repeat(targets[firsts], sizes)

    def _emit(self, sets: np.ndarray) -> None:
        """Order each group, from the lowest up, by what follows its word: a smaller suffix, already in its place."""
        starts = np.flatnonzero((self.size > 1) & ~self.ends[self.order])
        if not len(starts):
            return
        owner = sets[self.order[starts]]
        firsts = _changes(owner)
        turn = np.arange(len(starts)) - np.repeat(firsts, np.diff(np.append(firsts, len(starts))))
        by_turn = np.argsort(turn, kind="stable")
        starts, turns = starts[by_turn], np.append(_changes(turn[by_turn]), len(starts))
        waiting = np.zeros(len(self.order), bool)
        filled = np.zeros(len(self.order), np.int64)
        for first, last in zip(turns[:-1], turns[1:], strict=True):
            now = starts[first:last]
            members = self.order[ranges(now, now + self.size[now])]
            waiting[members] = True
            while len(members):
                ready = ~waiting[self.stop[members]]
                members, later = members[ready], members[~ready]
                after = self.stop[members]
                rank = np.where(self.ends[after], -1, self.slot[after])
                members = members[np.lexsort((rank, self.group[members]))]
                groups = self.group[members]
                firsts = _changes(groups)
                counts = np.diff(np.append(firsts, len(groups)))
                place = groups + filled[groups] + ranges(np.zeros_like(counts), counts)
                filled[groups[firsts]] += counts
                self.order[place] = members
                self.slot[members] = place
                waiting[members] = False
                members = later
