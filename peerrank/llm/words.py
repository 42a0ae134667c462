"""Vectorized word tokenization and shingling for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from peerrank.llm.batches import from_byte_buffers, lengths_to_offsets, to_byte_buffers

# Matches a word delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded.

    Word `i` is `vocabulary[codes[i]]` and spans `data[starts[i]:ends[i]]`. Text `t` starts at
    byte `offsets[t]` and contains the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace, without normalization."""
        return cls._split(texts, lambda data: ~is_space(data), lambda words: words)

    @classmethod
    def normalized(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on whitespace and punctuation, and lowercase the words."""
        return cls._split(texts, _is_letter, pc.utf8_lower)

    @classmethod
    def _split(
        cls, texts: pa.Array, is_word_byte: Callable, normalize: Callable
    ) -> TokenizedTexts:
        data, offsets = to_byte_buffers(texts)
        in_word = is_word_byte(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = in_word[boundaries[:-1]]
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        words = from_byte_buffers(
            data[in_word], lengths_to_offsets(ends - starts), pa.large_string()
        )
        encoded = words.dictionary_encode()
        vocabulary = normalize(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        return cls(
            vocabulary,
            codes,
            starts,
            ends,
            np.searchsorted(starts, offsets),
            data,
            offsets,
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def of_text(self, text_index: int) -> list[str]:
        """Return the words of the text at `text_index`."""
        codes = self.codes[self.bounds[text_index] : self.bounds[text_index + 1]]
        return self.vocabulary.take(codes).to_pylist()

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash and text index of every `width`-word shingle within a text."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[self.codes]
        n_shingles = max(len(word_hashes) - width + 1, 0)
        shingle_hashes = np.zeros(n_shingles, np.uint64)
        for shift in range(width):
            shingle_hashes *= _GOLDEN_GAMMA
            shingle_hashes += word_hashes[shift : shift + n_shingles]
        text_indices = self.owners()
        in_same_text = text_indices[:n_shingles] == text_indices[width - 1 :]
        return (
            mix64(shingle_hashes[in_same_text]),
            text_indices[:n_shingles][in_same_text],
        )

    def char_offsets(self, texts: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into `data` to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[texts]
        extra_bytes = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, text_starts
        )
        return (byte_offsets - text_starts - extra_bytes).astype(np.int32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits."""
    lower = data | 0x20
    return ((lower >= ord("a")) & (lower <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes: ASCII alphanumerics, and all non-ASCII characters outside the
    punctuation blocks U+0080-00BF, U+2000-207F and U+3000-303F."""
    in_word = is_alphanumeric(data) | (data >= 0x80)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    lead = data[lead_offsets]
    second = data[lead_offsets + 1]
    is_three_byte_punct = ((lead == 0xE2) & (second <= 0x81)) | (
        (lead == 0xE3) & (second == 0x80)
    )
    in_word[lead_offsets[lead == 0xC2, None] + np.arange(2)] = False
    in_word[lead_offsets[is_three_byte_punct, None] + np.arange(3)] = False
    return in_word
