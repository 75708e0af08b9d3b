"""A minimal perfect hash of 128-bit keys using cascaded bit arrays (Limasset et al., SEA 2017).

Each level hashes the remaining keys into a bit array with two bits per key. Keys without a
collision set their bit, and colliding keys move to the next level. A key's slot is the rank of its
bit, so `n` keys map exactly to slots 0 to n - 1. This takes about three bits per key, and the keys
themselves are not stored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from auditloom.llm.words import combine_hashes

_WORD_BITS = 64


class PerfectHash:
    """A minimal perfect hash function over keys given as rows of two unsigned 64-bit words.

    Build one with `of`, or deserialize one by passing its `levels` to the constructor.
    """

    def __init__(self, levels: Sequence[bytes]):
        self.levels = list(levels)
        self._words = np.frombuffer(b"".join(levels), "<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash for `keys`, which must be distinct."""
        levels = []
        while len(keys):
            n_bits = -(-2 * len(keys) // _WORD_BITS) * _WORD_BITS
            positions = _hash_to_positions(keys, len(levels), n_bits)
            collision_free = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(collision_free, bitorder="little").tobytes())
            keys = keys[~collision_free[positions]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        word_offset = 0
        for level_index, level in enumerate(self.levels):
            word_index, bit_index = np.divmod(
                _hash_to_positions(keys[unresolved], level_index, 8 * len(level)),
                _WORD_BITS,
            )
            word_index = word_index + word_offset
            mask = 1 << bit_index.astype(np.uint64)
            is_set = self._words[word_index] & mask != 0
            ranks = self._ones_before[word_index] + np.bitwise_count(
                self._words[word_index] & (mask - 1)
            )
            slots[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
            word_offset = word_offset + len(level) // 8
        return slots


def _hash_to_positions(keys: np.ndarray, level_index: int, n_bits: int) -> np.ndarray:
    return (
        combine_hashes(combine_hashes(keys[:, 0], level_index), keys[:, 1]) % n_bits
    ).astype(np.int64)
