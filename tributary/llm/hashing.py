"""Hashes of many spans of text at once, and a table to look them up in."""

from __future__ import annotations

import numpy as np

BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64; kept for later calls."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``symbols[start:end]``; equal spans get equal hashes wherever they stand.

    Running sums of symbol times power give each span's polynomial by one
    subtraction; the inverse power moves it to the origin.
    """
    terms = mixed(symbols.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(symbols))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(symbols) + 1)[starts])


class Table:
    """An open hash table from 64-bit keys to small numbers, for whole arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        """``keys`` must differ from each other."""
        self.missing = missing
        self.size = 0
        self._make(1 << 12)
        self.add(keys, values)

    def _make(self, slots: int) -> None:
        self.mask = np.uint64(slots - 1)
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.full(slots, self.missing, np.int32)
        self.used = np.zeros(slots, bool)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.size += len(keys)
        if 3 * self.size > len(self.keys):
            old, old_values = self.keys[self.used], self.values[self.used]
            self._make(1 << (4 * self.size).bit_length())
            keys, values = np.concatenate([old, keys]), np.concatenate([old_values, values])
        slots = keys & self.mask
        while len(keys):
            free = ~self.used[slots]
            self.keys[slots[free]] = keys[free]
            self.used[slots[free]] = True
            here = free & (self.keys[slots] == keys)
            self.values[slots[here]] = values[here]
            keys, values, slots = keys[~here], values[~here], (slots[~here] + np.uint64(1)) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = keys & self.mask
        found = np.where(self.keys[slots] == keys, self.values[slots], self.missing)
        left = np.flatnonzero(self.used[slots] & (self.keys[slots] != keys))
        while len(left):
            slots[left] = (slots[left] + np.uint64(1)) & self.mask
            at = slots[left]
            same = self.keys[at] == keys[left]
            found[left[same]] = self.values[at[same]]
            left = left[self.used[at] & ~same]
        return found
