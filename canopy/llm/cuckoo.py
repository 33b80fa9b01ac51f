"""A cuckoo filter over numpy arrays, for many items at once."""

from __future__ import annotations

import numpy as np

_SLOTS = 4
_FULL = 0.85


class CuckooFilter:
    """How often each of many fingerprints was added, in five bytes or so for each.

    A fingerprint (a 32-bit number, 0 counts as 1) stands in one of two buckets of four
    slots.  Both follow from the fingerprint itself, so a filter that fills up moves
    to a larger table without seeing its items again.  An item can have up to
    two copies; what was added can be removed again.  Counts are never too small;
    they are too large where two items share a fingerprint.
    """

    def __init__(self, stored: bytes | None = None):
        self.table = np.frombuffer(stored, dtype="<u4").reshape(-1, _SLOTS).copy() if stored else \
            np.zeros((2, _SLOTS), dtype=np.uint32)

    def stored(self) -> bytes:
        return self.table.astype("<u4").tobytes()

    def _buckets(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = prints.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        last = np.uint64(len(self.table) - 1)
        first = (mixed >> np.uint64(32)) & last
        other = first ^ (((mixed >> np.uint64(8)) | np.uint64(1)) & last)
        return first.astype(np.int64), other.astype(np.int64)

    def count(self, prints: np.ndarray) -> np.ndarray:
        """Copies of each fingerprint."""
        prints = np.maximum(prints.astype(np.uint32), 1)
        return sum((self.table[b] == prints[:, None]).sum(axis=1) for b in self._buckets(prints))

    def add(self, prints: np.ndarray) -> None:
        left = np.maximum(prints.astype(np.uint32), 1)
        size = len(self.table)
        while (np.count_nonzero(self.table) + len(left)) > _FULL * size * _SLOTS:
            left, size = np.concatenate([left, self.table[self.table > 0]]), 2 * size
            self.table = np.zeros((size, _SLOTS), dtype=np.uint32)
        while len(left := self._place(left)):  # no room found: twice the size
            left = np.concatenate([left, self.table[self.table > 0]])
            self.table = np.zeros((2 * len(self.table), _SLOTS), dtype=np.uint32)

    def _place(self, left: np.ndarray, turns: int = 200) -> np.ndarray:
        """Put fingerprints into their buckets and return those without room."""
        at = self._buckets(left)[0]
        for turn in range(turns):
            if not len(left):
                break
            order = np.argsort(at, kind="stable")
            left, at = left[order], at[order]
            first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            rank = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
            free = self.table[at] == 0
            nth = free.cumsum(axis=1)
            fits = nth[:, -1] > rank
            slot = np.argmax(free & (nth == rank[:, None] + 1), axis=1)
            self.table[at[fits], slot[fits]] = left[fits]
            left, at = left[~fits], at[~fits]
            # One of those left at each full bucket takes the place of another; all go on to their other bucket.
            leads = np.flatnonzero(np.r_[True, at[1:] != at[:-1]][:len(at)])
            out = self.table[at[leads], turn % _SLOTS]
            self.table[at[leads], turn % _SLOTS] = left[leads]
            left[leads] = out
            one, two = self._buckets(left)
            at = np.where(at == one, two, one)
        return left

    def remove(self, prints: np.ndarray) -> None:
        """Take out one copy for each fingerprint given; all must have been added."""
        prints = np.sort(np.maximum(prints.astype(np.uint32), 1))
        while len(prints):
            new = np.r_[True, prints[1:] != prints[:-1]]
            once, prints = prints[new], prints[~new]
            for side in (0, 1):
                buckets = self._buckets(once)[side]
                held = self.table[buckets] == once[:, None]
                found = held.any(axis=1)
                self.table[buckets[found], np.argmax(held[found], axis=1)] = 0
                once = once[~found]
