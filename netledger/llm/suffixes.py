"""Sorted suffixes of many sequences at once, by prefix doubling on whole arrays."""

from __future__ import annotations

import numpy as np


class SuffixTable:
    """The suffixes of sequences that lie one after the other in ``symbols``.

    ``ends`` gives for every place the end of its sequence. Places of different sequences must
    hold different symbols if their suffixes aren't to be compared. ``levels[k]`` ranks the
    first 2^k symbols of every suffix: ranks are equal where these symbols are, and rise in
    suffix order. A suffix shorter than that equals no other. The last level tells all
    suffixes apart: it is the inverse suffix array ``rank``, and ``order`` is the suffix array.
    """

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        size = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        ordered = symbols[self.order]
        heads = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], np.arange(size), 0)) \
            if size else np.zeros(0, np.int64)
        rank = np.full(size + 1, -1, np.int64)  # the place behind the last symbol equals no other
        rank[self.order] = heads
        self.levels = [rank]
        open_ = _tied(heads)  # slots of the order that hold suffixes not yet told apart
        width = 1
        while len(open_):
            places = self.order[open_]
            behind = places + width
            after = np.where(behind < ends[places], rank[np.minimum(behind, size)], -1 - places)
            by = np.lexsort((after, heads[open_]))
            places, after, old = places[by], after[by], heads[open_]
            self.order[open_] = places
            fresh = np.r_[True, (after[1:] != after[:-1]) | (old[1:] != old[:-1])]
            heads[open_] = np.maximum.accumulate(np.where(fresh, open_, 0))
            rank = rank.copy()
            rank[places] = heads[open_]
            self.levels.append(rank)
            open_ = open_[_tied(heads[open_])]
            width *= 2
        self.rank = rank

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at two different places have in common."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            length += (self.levels[k][a + length] == self.levels[k][b + length]).astype(np.int64) << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols right before two different places are the same."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = a - length - (1 << k), b - length - (1 << k)
            inside = (x >= 0) & (y >= 0)
            length += (inside & (self.levels[k][x * inside] == self.levels[k][y * inside])).astype(np.int64) << k
        return length


def _tied(heads: np.ndarray) -> np.ndarray:
    """Where neighbours in sorted order have the same head."""
    same = heads[1:] == heads[:-1]
    return np.flatnonzero(np.r_[same, False] | np.r_[False, same]) if len(heads) else np.zeros(0, np.int64)


def nearest_below(values: np.ndarray, at: np.ndarray, step: int, strict: bool = True) -> np.ndarray:
    """For each place in ``at`` the nearest one in direction ``step`` (-1 or 1) with a smaller
    value, or one as small if not ``strict``. All places jump over stretches already known to
    be larger until none moves; ``values`` must begin and end with values below all others."""
    jump = np.arange(len(values)) + step
    moving = at
    while len(moving):
        target = jump[moving]
        higher = values[target] >= values[moving] if strict else values[target] > values[moving]
        moving, target = moving[higher], target[higher]
        jump[moving] = jump[target]
    return jump[at]
