"""Chunk-level caching to avoid re-tokenizing frequent words."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa

from peerrank.llm.batches import from_byte_buffers, lengths_to_offsets, to_byte_buffers
from peerrank.llm.words import is_alphanumeric, is_space, mix64

CACHE_SLOTS = 1 << 20
# Cache key width. The last byte stores the length, so a cached chunk must be shorter than this.
KEY_BYTES = 24


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition so it can be serialized with the tasks.

    Relative paths are resolved against `TOKENIZER_DIR`, if that environment variable is set.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text("utf-8")


class ChunkCache:
    """Converts texts to bytes chunk by chunk, caching the result for each chunk.

    `convert` maps a list of chunks to their bytes. The cache is a fixed-size hash table in which a
    new chunk evicts the entry in its slot. Results of `result_bytes` or more are not cached.
    """

    def __init__(
        self,
        convert: Callable[[list[str]], list[bytes] | pa.Array],
        result_bytes: int = 2 * KEY_BYTES,
    ) -> None:
        self._convert = convert
        self._keys = np.zeros((CACHE_SLOTS, KEY_BYTES // 8), np.uint64)
        self._results = np.zeros((CACHE_SLOTS, result_bytes), np.uint8)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated output bytes and the per-text offsets into them."""
        chunks, chunk_offsets = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        data, offsets = to_byte_buffers(
            self._converted(encoded.dictionary).take(encoded.indices)
        )
        return data, offsets[chunk_offsets]

    def _converted(self, chunks: pa.Array) -> pa.Array:
        padded, has_key = _to_padded_rows(chunks, KEY_BYTES)
        keys = padded.view(np.uint64)
        hashes = reduce(lambda acc, part: mix64(acc ^ part), keys.T, 0)
        slots = (hashes % CACHE_SLOTS).astype(np.int64)
        is_hit = has_key & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached = _from_padded_rows(self._results.take(slots[hits], axis=0))
        uncached_chunks = chunks.take(misses).to_numpy(zero_copy_only=False).tolist()
        computed = pa.array(self._convert(uncached_chunks), pa.large_binary())

        results, fits = _to_padded_rows(computed, self._results.shape[1])
        cacheable = np.flatnonzero(fits & has_key[misses])
        write_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        self._keys[write_slots], self._results[write_slots] = (
            keys[misses[cacheable[first_idx]]],
            results[cacheable[first_idx]],
        )
        input_order = np.argsort(np.concatenate([hits, misses]), kind="stable")
        return pa.concat_arrays([cached, computed]).take(input_order)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts and the index of each text's first chunk.

    Texts are split where a word-splitting tokenizer always starts a new token: before ASCII
    whitespace that follows a non-whitespace character, and between an ASCII letter or digit and a
    period or comma.
    """
    data, offsets = to_byte_buffers(texts)
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    is_boundary[1:-1] |= is_alphanumeric(data[:-1]) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    # Characters with these UTF-8 lead bytes may be non-ASCII whitespace.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries, pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def preserves_added_tokens(definition: dict) -> bool:
    """Return whether every added token of a tokenizer matches verbatim and within one chunk."""
    added = definition["added_tokens"]
    options = ("lstrip", "rstrip", "single_word", "normalized")
    chunks, _ = split_chunks(
        pa.array([f"a{token['content']}" for token in added], pa.string())
    )
    return len(chunks) == len(added) and not any(
        t[option] for t in added for option in options
    )


def _to_padded_rows(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded rows ending in a length byte, and a mask of the values that fit."""
    data, offsets = to_byte_buffers(values)
    lengths = np.diff(offsets)
    fits = lengths < width
    rows = np.zeros((len(values), width), np.uint8)
    rows[:, -1] = lengths * fits
    rows[np.arange(width, dtype=np.uint8) < rows[:, -1:]] = data[
        np.repeat(fits, lengths)
    ]
    return rows, fits


def _from_padded_rows(rows: np.ndarray) -> pa.Array:
    data = rows[np.arange(rows.shape[1], dtype=np.uint8) < rows[:, -1:]]
    return from_byte_buffers(data, lengths_to_offsets(rows[:, -1]), pa.large_binary())
