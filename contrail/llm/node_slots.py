"""Slots for nodes of a tree in flat arrays, found by the nodes' digests.

A minimal perfect hash gives each of n known keys its own slot from 0 to n - 1.  Keys are hashed into a
bitmap of twice their number; those that meet no other get a slot, and the rest go on to another bitmap with
another hash.  A found slot is checked against the key stored there, so unknown keys are told apart.
"""

from __future__ import annotations

import numpy as np

from contrail.llm.text_arrays import mix

_LEVEL_STEP = 0xD6E8FEB86659FD93


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of values once."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


class SlotTable:
    """Slots for distinct keys of two 64-bit halves."""

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.a, self.b = np.zeros_like(a), np.zeros_like(b)
        self._levels: list[np.ndarray] = []
        taken = 0
        while len(a):
            at = self._place(a, b, len(self._levels), 2 * len(a) + 1)
            alone = np.bincount(at, minlength=2 * len(a) + 1) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            self._levels.append(slots)
            placed = alone[at]
            mine = slots[at[placed]]
            self.a[mine], self.b[mine] = a[placed], b[placed]
            taken += len(mine)
            a, b = a[~placed], b[~placed]

    def __len__(self) -> int:
        return len(self.a)

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.uint64((level + 1) * _LEVEL_STEP % 2**64)
        return (mix(mix(a.view(np.uint64) + step) ^ b.view(np.uint64)) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for keys that have none."""
        found = np.full(len(a), -1)
        open_ = np.arange(len(a))
        for level, slots in enumerate(self._levels):
            found[open_] = slots[self._place(a[open_], b[open_], level, len(slots))]
            open_ = open_[found[open_] < 0]
        known = found >= 0
        found[known] = np.where((self.a[found[known]] == a[known]) & (self.b[found[known]] == b[known]), found[known], -1)
        return found
