"""A minimal perfect hash function using about 3.3 bits per key (Limasset et al., 2017)."""

from __future__ import annotations

from typing import BinaryIO

import numpy as np

from peerrank.llm.batches import lengths_to_offsets
from peerrank.llm.words import mix64

# Bits per remaining key at each level. With 2, each level places about 60% of its keys.
LOAD = 2


class PerfectHash:
    """Maps `n` distinct keys to slots 0 to `n - 1`. Each key is a row of two 64-bit hashes.

    Each level sets the bits that exactly one key hashes to; colliding keys move to the next level.
    A key's slot is its rank: the number of set bits before its own. A lookup probes 1.6 levels on
    average, regardless of the number of keys.
    """

    def __init__(self, words_per_level: np.ndarray, words: np.ndarray) -> None:
        self._level_words = words_per_level
        self._words = words
        self._ranks = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for a set of distinct keys."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys):
            n_words = LOAD * len(keys) // 64 + 1
            positions = _bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        words = np.concatenate([np.zeros(0, "<u8"), *levels])
        return cls(np.array(list(map(len, levels)), "<u8"), words)

    @classmethod
    def read(cls, file: BinaryIO) -> PerfectHash:
        """Deserialize the output of `to_bytes`, leaving the file positioned just after it."""
        n_levels = int.from_bytes(file.read(8), "little")
        words_per_level = np.frombuffer(file.read(8 * n_levels), "<u8")
        return cls(
            words_per_level,
            np.frombuffer(file.read(8 * int(words_per_level.sum())), "<u8"),
        )

    def to_bytes(self) -> bytes:
        """Serialize the level count, words per level and bitmap words as little-endian uint64."""
        header = len(self._level_words).to_bytes(8, "little")
        return header + self._level_words.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key returns -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            word, bit = np.divmod(
                64 * word_offset + _bit_positions(keys[pending], level, n_words), 64
            )
            shifted = self._words[word] >> bit.astype(np.uint64)
            is_set = shifted & 1 == 1
            slots[pending[is_set]] = (
                self._ranks[word + 1] - np.bitwise_count(shifted)
            )[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(64 * n_words)).astype(np.int64)
