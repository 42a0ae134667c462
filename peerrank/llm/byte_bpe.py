"""Encode many short chunks with a byte-level tokenizer, with little overhead beyond BPE merges."""

from __future__ import annotations

from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from peerrank.llm.batches import from_byte_buffers, to_byte_buffers
from peerrank.llm.chunks import preserves_added_tokens

# One word with optional leading whitespace and trailing punctuation. Limited to Latin, Greek and
# Cyrillic letters, as the Unicode versions in `tokenizers` and Arrow may disagree on later ones.
PLAIN_WORD = r"^[ \n]?[^\P{L}\x{0500}-\x{10FFFF}]+[.,:;!?]*$"

# `tokenizers` uses about 1 KB of memory per input chunk.
_CHUNK_BATCH_SIZE = 2048
_PIECE_BATCH_SIZE = 128

# Byte-level vocabularies map visible bytes to themselves and the rest to code points from 256 up.
_IS_REMAPPED_BYTE = np.array(
    [not chr(byte).isprintable() or byte == 0x20 for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_REMAPPED_BYTE, 255 + np.cumsum(_IS_REMAPPED_BYTE), np.arange(256)
).astype("<u2")
# This byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = 0xFF


def is_byte_level(config: dict) -> bool:
    """Check that the tokenizer produces the same IDs chunk by chunk as it does on the full text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    is_standard = (
        config["normalizer"] is None and expected.items() <= pre_tokenizer.items()
    )
    return is_standard and preserves_added_tokens(config)


class ChunkEncoder:
    """Encode each chunk as token IDs packed into bytes.

    `tokenizers` spends two thirds of its time on pre-tokenization and offset tracking. Plain words
    split predictably, so they are joined with a separator that never merges and passed directly
    to the BPE model. All other chunks go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._merges = (
            Tokenizer(tokenizer.model) if _supports_separator(tokenizer) else None
        )

    def __call__(self, chunks: list[str]) -> pa.Array:
        """Return one binary value per chunk, in input order."""
        if self._merges is None:
            return self._tokenized(chunks)
        values = pa.array(chunks, pa.large_string())
        is_plain = pc.match_substring_regex(values, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        fallback_ids = self._tokenized(values.filter(~is_plain).to_pylist())
        combined_ids = pa.concat_arrays(
            [fallback_ids, self._merged(values.filter(is_plain))]
        )
        positions = np.where(
            is_plain, len(fallback_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
        )
        return combined_ids.take(positions - 1)

    def _tokenized(self, chunks: list[str]) -> pa.Array:
        results, bytes_per_id = [], self._id_type.itemsize
        for batch in map(list, batched(chunks, _CHUNK_BATCH_SIZE)):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            data = np.array(encoded.ids, self._id_type).tobytes()
            offsets = (
                np.searchsorted(encoded.word_ids, np.arange(len(batch) + 1))
                * bytes_per_id
            )
            results += [data[start:end] for start, end in pairwise(offsets.tolist())]
        return pa.array(results, pa.large_binary())

    def _merged(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(words)
        is_punct_or_newline = (data < ord("A")) & (data != ord(" "))
        is_boundary = np.diff(is_punct_or_newline, prepend=False, append=False)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        delimited = (
            _BYTE_TO_UNICODE[np.insert(data, boundaries, _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (boundaries + np.arange(len(boundaries)))[::_PIECE_BATCH_SIZE].tolist()
        # A single-string batch is encoded on the task's own thread.
        encoded = (
            self._merges.encode_batch_fast(
                [delimited[start:end]], add_special_tokens=False
            )[0].ids
            for start, end in pairwise([*starts, len(delimited)])
        )
        ids = np.fromiter(chain.from_iterable(encoded), self._id_type)

        is_separator = ids == self._merges.token_to_id(chr(_SEPARATOR_BYTE))
        token_offsets = np.flatnonzero(is_separator) - np.arange(len(boundaries))
        byte_offsets = (
            token_offsets[np.searchsorted(boundaries, offsets)] * self._id_type.itemsize
        )
        return from_byte_buffers(
            ids[~is_separator].view(np.uint8), byte_offsets, pa.large_binary()
        )


def _supports_separator(tokenizer: Tokenizer) -> bool:
    """Check that the model uses only position-independent merges and never merges the separator."""
    model = tokenizer.model
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if not isinstance(model, BPE) or any(getattr(model, option) for option in options):
        return False
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    has_all_bytes = all(chr(code_point) in vocab for code_point in _BYTE_TO_UNICODE)
    return has_all_bytes and sum(chr(_SEPARATOR_BYTE) in token for token in vocab) == 1
