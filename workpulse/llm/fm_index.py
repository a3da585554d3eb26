"""An FM-index over a sequence of word numbers, in numpy."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts of a symbol before a place, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(1, int(symbols.max(initial=0)).bit_length())
        self._ones, self._zeros = [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level) & 1
            self._ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self._zeros.append(len(bit) - int(self._ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before ``place``."""
        first = np.zeros_like(place)
        for level, (ones, zeros) in enumerate(zip(self._ones, self._zeros, strict=True)):
            one = (symbol >> (self.levels - 1 - level)) & 1 == 1
            place = np.where(one, zeros + ones[place], place - ones[place])
            first = np.where(one, zeros + ones[first], first - ones[first])
        return place - first

    def symbol(self, place: np.ndarray) -> np.ndarray:
        """The symbol at ``place``."""
        found = np.zeros_like(place)
        for ones, zeros in zip(self._ones, self._zeros, strict=True):
            one = ones[place + 1] - ones[place]
            place = np.where(one == 1, zeros + ones[place], place - ones[place])
            found = 2 * found + one
        return found


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sorted suffixes of ``text`` by prefix doubling; each 0 counts as a symbol of its own."""
    breaks = text == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, breaks.sum() + text)
    width = 1
    while True:
        later = np.zeros_like(rank)
        later[:-width or None] = rank[width:] + 1 if width < len(rank) else 0
        key = rank * (rank.max() + 2) + later
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == len(text) - 1:
            return order
        width *= 2


class FMIndex:
    """Finds phrases in ``text``: numbers from 1 on, with a 0 after each stretch.

    Phrases hold no 0.  Every ``sample``-th suffix position is kept, and that
    of each stretch's first word, so a walk back never leaves a stretch.
    """

    def __init__(self, text: np.ndarray, sample: int = 8):
        suffixes = suffix_array(text)
        before = text[suffixes - 1]
        self._tree = WaveletTree(before)
        counts = np.bincount(text, minlength=2 ** self._tree.levels + 1)
        self._first = np.cumsum(counts) - counts
        self._size = len(text)
        self._kept = (suffixes % sample == 0) | (before == 0)
        self._positions = suffixes[self._kept]
        self._rank = np.cumsum(self._kept) - 1

    def count(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases`` the suffixes that begin with it, from the first up to the second.

        Short phrases stand at the right, after zeros.  All words must be
        below the number of counted symbols.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self._size)
        for word in phrases.T[::-1]:
            open_ = np.flatnonzero((word > 0) & (low < high))
            known = word[open_] < 2 ** self._tree.levels
            high[open_[~known]] = low[open_[~known]]
            open_ = open_[known]
            symbol = word[open_]
            low[open_] = self._first[symbol] + self._tree.rank(symbol, low[open_])
            high[open_] = self._first[symbol] + self._tree.rank(symbol, high[open_])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where in the text the given sorted suffixes begin."""
        found, steps = np.zeros(len(suffixes), np.int64), np.zeros(len(suffixes), np.int64)
        at, left = suffixes.copy(), np.arange(len(suffixes))
        while len(left):
            kept = self._kept[at[left]]
            done, left = left[kept], left[~kept]
            found[done] = self._positions[self._rank[at[done]]] + steps[done]
            symbol = self._tree.symbol(at[left])
            at[left] = self._first[symbol] + self._tree.rank(symbol, at[left])
            steps[left] += 1
        return found
