"""A minimal perfect hash function built from multi-level bit arrays (Limasset et al., 2017).

Keys are hashed into a level with two bits per key. A key with no collision sets its bit, and
colliding keys move on to the next level. A key's slot is its rank, the number of set bits before
its own, so `n` keys map to slots 0 to `n - 1` using about 3.3 bits each. Keys are 128-bit hashes,
passed as an array with two rows.
"""

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash, stored as concatenated 64-bit `words` and a word count per level."""

    def __init__(self, words: np.ndarray, level_words: np.ndarray):
        self.words = words.view(np.uint64)
        self.level_words = level_words
        self._ranks = lengths_to_offsets(np.bitwise_count(self.words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for one or more distinct keys."""
        levels = []
        while keys.size:
            n_bits = 64 * (1 + _BITS_PER_KEY * keys.shape[1] // 64)
            positions = _hash_positions(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[:, ~is_unique[positions]]
        return cls(np.concatenate(levels), np.array([len(level) for level in levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(keys.shape[1], -1)
        pending = np.arange(keys.shape[1])
        for level, level_offset in enumerate(lengths_to_offsets(self.level_words)[:-1]):
            positions = _hash_positions(
                keys[:, pending], level, 64 * int(self.level_words[level])
            )
            word_idx = level_offset + positions // 64
            prefix_bits = self.words[word_idx] << (63 - positions % 64).astype(
                np.uint64
            )
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._ranks[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
        return slots


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(keys[0] ^ mix64(keys[1] + level)) % n_bits).astype(np.int64)
