"""A minimal perfect hash function mapping ``n`` known keys to ``0 .. n - 1`` in about 3.5 bits per key.

Implements Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Each level hashes the remaining keys into a bit array and sets the bits that have no collision.
A key's index is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from yearloom.llm.words import counts_to_offsets, mix64

_BITS_PER_KEY_AND_LEVEL = 2


def hash_with_seed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit keys; different seeds give independent hashes."""
    return mix64(mix64(keys.view(np.uint64)) + np.uint64(seed))


class PerfectHash:
    """A minimal perfect hash, stored as level sizes (in 64-bit words) and concatenated bit arrays."""

    def __init__(self, level_words: Sequence[int], words: np.ndarray) -> None:
        self.level_words = list(level_words)
        self.words = words
        self._ranks = counts_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from distinct 64-bit keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys):
            num_words = -(-_BITS_PER_KEY_AND_LEVEL * len(keys) // 64)
            positions = _compute_bit_positions(keys, len(levels), num_words)
            collision_free = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize a hash function from the start of ``data``."""
        num_levels = int.from_bytes(data[:8], "little")
        sizes = np.frombuffer(data, "<u8", num_levels, offset=8).tolist()
        return cls(
            sizes, np.frombuffer(data, "<u8", sum(sizes), offset=8 + 8 * num_levels)
        )

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bit arrays as little-endian 64-bit integers."""
        header = np.array([len(self.level_words), *self.level_words], "<u8")
        return header.tobytes() + self.words.tobytes()

    def __len__(self) -> int:
        return int(self._ranks[-1])

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's index. An unknown key maps to -1 or to the index of some known key."""
        indexes = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, num_words in enumerate(self.level_words):
            if len(pending) == 0:
                break
            positions = _compute_bit_positions(keys[pending], level, num_words)
            word_index = offset + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            rank = self._ranks[word_index] + np.bitwise_count(
                self.words[word_index] & (mask - np.uint64(1))
            )
            found = (self.words[word_index] & mask) > 0
            indexes[pending[found]] = rank[found]
            pending = pending[~found]
            offset = offset + num_words
        return indexes


def _compute_bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (hash_with_seed(keys, level + 1) % np.uint64(64 * num_words)).view(np.int64)
