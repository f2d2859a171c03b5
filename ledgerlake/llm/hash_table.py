"""A read-only map from 64-bit keys to rows, looked up for whole arrays at once."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.words import mix


class HashTable:
    """Open addressing over distinct non-zero keys; ``find`` gives each key's position or -1."""

    def __init__(self, keys: np.ndarray):
        keys = np.ascontiguousarray(keys).astype(np.uint64, copy=False)
        self.mask = np.uint64((1 << max(4, int(2 * len(keys)).bit_length())) - 1)
        self.keys = np.zeros(int(self.mask) + 1, np.uint64)
        self.rows = np.full(int(self.mask) + 1, -1, np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        slots = mix(keys) & self.mask
        while len(left):
            free = self.rows[slots] < 0
            self.rows[slots[free]] = left[free]
            placed = self.rows[slots] == left
            self.keys[slots[placed]] = keys[left[placed]]
            left, slots = left[~placed], (slots[~placed] + np.uint64(1)) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = mix(keys) & self.mask
        held = self.keys[slots]
        rows = np.where(held == keys, self.rows[slots], -1)
        open_keys = ((held != keys) & (held != 0)).nonzero()[0]
        slots = slots[open_keys]
        while len(open_keys):
            slots = (slots + np.uint64(1)) & self.mask
            held = self.keys[slots]
            same = held == keys[open_keys]
            rows[open_keys[same]] = self.rows[slots[same]]
            more = ~same & (held != 0)
            open_keys, slots = open_keys[more], slots[more]
        return rows
