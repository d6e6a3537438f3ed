"""Minimal perfect hash function that maps n distinct 64-bit keys to slots 0 to n - 1, using about five bits per key.

Keys are hashed into a bitmap. Collision-free keys set their bit, and colliding keys are rehashed into a smaller bitmap
at the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it (Limasset et al., "Fast
and scalable minimal perfect hashing for massive key sets", 2017). A lookup probes 1.6 bitmaps on average, regardless of
the number of keys.
"""

from __future__ import annotations

import numpy as np

from planchet.llm.batches import lengths_to_offsets, splitmix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Minimal perfect hash. ``words`` holds the concatenated bitmaps and ``sizes`` their lengths in 64-bit words."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("Keys must be distinct")
        bitmaps = []
        while len(keys):
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_position(keys, len(bitmaps), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            bitmaps.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.array(list(map(len, bitmaps)), "<i8"),
            np.concatenate([np.empty(0, "<u8"), *bitmaps]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to either -1 or another key's slot."""
        slots = np.full(len(keys), -1, np.int64)
        pending_rows = np.arange(len(keys))
        for level, (word_offset, n_words) in enumerate(
            zip(lengths_to_offsets(self.sizes), self.sizes)
        ):
            if not len(pending_rows):
                break
            positions = _bit_position(keys[pending_rows], level, 64 * n_words)
            word_idx = word_offset + (positions >> 6)
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = (self.words[word_idx] & bit_mask) != 0
            ranks = self._set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (bit_mask - np.uint64(1))
            )
            slots[pending_rows[is_set]] = ranks[is_set]
            pending_rows = pending_rows[~is_set]
        return slots


def _bit_position(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (splitmix64(splitmix64(keys) + np.uint64(level)) % np.uint64(n_bits)).astype(
        np.int64
    )
