"""A minimal perfect hash over integer keys, with fingerprints that tell unknown keys."""

from __future__ import annotations

import numpy as np

from .words import mix

_STEP = 0x9E3779B97F4A7C15


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * _STEP % 2**64)) % np.uint64(size)).astype(np.int64)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(_STEP)) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Gives each of n distinct keys its own slot from 0 to n-1.

    Each level is a bit array of twice as many places as it has keys.  A key
    alone at its place sets the bit there; the others go to the next level.  A
    key's slot is the number of bits set before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray, prints: np.ndarray):
        self.sizes, self.bits, self.prints = sizes, bits, prints
        self._before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct 64-bit integers."""
        keys = keys.astype(np.int64).view(np.uint64)
        sizes, levels, left = [], [], keys
        while len(left):
            sizes.append(2 * len(left) + 1)
            places = _place(left, len(sizes) - 1, sizes[-1])
            levels.append(np.bincount(places, minlength=sizes[-1]) == 1)
            left = left[~levels[-1][places]]
        made = cls(sizes, np.concatenate([np.zeros(0, bool), *levels]), np.zeros(0, np.uint32))
        made.prints = np.zeros(len(keys), np.uint32)
        made.prints[made._slots(keys)] = _fingerprint(keys)
        return made

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            places = start + _place(keys[open_], level, size)
            hit = self.bits[places]
            slots[open_[hit]] = self._before[places[hit]]
            open_, start = open_[~hit], start + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the hash wasn't built from.

        An unknown key passes for a known one once in four billion times.
        """
        keys = keys.astype(np.int64).view(np.uint64)
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == _fingerprint(keys[known])
        return np.where(known, slots, -1)
