"""Exact BPE token counts for every prefix of a word, computed by dynamic programming.

Dropping the last token of a BPE encoding leaves the encoding of the shorter text. Each prefix is
therefore determined by its last token: the unique token that ends there and forms a valid BPE pair
with the last token of the preceding text (van Antwerpen and Neubeck, 2024).
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Callable, Hashable
from itertools import pairwise
from operator import sub

from tokenizers import Tokenizer, pre_tokenizers

from peerrank.llm.chunks import preserves_added_tokens

# Supported pre-tokenizer regex: contractions, letters, a single digit, or other symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Supported normalizers, as they appear in tokenizer JSON files.
NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)

_MAX_MEMO_ENTRIES = 400_000


def check_supported(config: dict) -> None:
    """Raise ValueError unless the tokenizer is byte-level BPE over words and drops whitespace."""
    model = config["model"]
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer_steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if not (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(
            step in NORMALIZERS for step in normalizer.get("normalizers", [normalizer])
        )
        and [step["type"] for step in pre_tokenizer_steps] == ["Split", "ByteLevel"]
        and pre_tokenizer_steps[0]["pattern"] == {"Regex": WORD_PATTERN}
        and preserves_added_tokens(config)
    ):
        raise ValueError(
            "prefix counts need a byte-level BPE over words that drops white space"
        )


class MemoCache(dict):
    """A memoization cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable):
        if len(self) >= _MAX_MEMO_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class WordPrefixes:
    """Computes prefix token counts for one word at a time, in the vocabulary's byte alphabet.

    DP entries for the prefix shared with the previous word are reused, so sorted input mostly
    requires computing only the suffixes.
    """

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        self._size = max(model["vocab"].values()) + 1
        suffix = model["end_of_word_suffix"] or ""
        self._inner = vocab
        self._final = {
            t.removesuffix(suffix): n for t, n in vocab.items() if t.endswith(suffix)
        }
        # Map each token pair to its merge rank, and each merged token to (rank, left, right).
        self._merges, self._halves = {}, [
            (-1, token, token) for token in range(self._size)
        ]
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges[vocab[left] * self._size + vocab[right]] = rank
            self._halves[vocab[left + right]] = (rank, vocab[left], vocab[right])
        self._can_follow = MemoCache(self._follows)
        self._is_reachable = MemoCache(self._reachable)
        self._word = ""
        self._last_tokens = [-1]
        self._open_counts = [0]
        self._counts = [0]

    def counts(self, word: str) -> list[int]:
        """Return the token count of each prefix, from length 0, encoded as a complete word."""
        common_length = 0
        for char, prev_char in zip(word, self._word):
            if char != prev_char:
                break
            common_length += 1
        self._word = word
        last_tokens = self._last_tokens
        open_counts = self._open_counts
        counts = self._counts
        del (
            last_tokens[common_length + 1 :],
            open_counts[common_length + 1 :],
            counts[common_length + 1 :],
        )
        for end in range(common_length + 1, len(word) + 1):
            # End-of-word tokens differ from word-internal ones, so solve each prefix for both.
            start, _ = self._last_token(end, self._final)
            counts.append(open_counts[start] + 1)
            start, token = self._last_token(end, self._inner)
            open_counts.append(open_counts[start] + 1)
            last_tokens.append(token)
        return counts.copy()

    def _last_token(self, end: int, vocab: dict[str, int]) -> tuple[int, int]:
        word = self._word
        last_tokens = self._last_tokens
        size = self._size
        can_follow = self._can_follow
        start = end - 1
        while start:
            token = vocab.get(word[start:end])
            if token is not None and can_follow[last_tokens[start] * size + token]:
                return start, token
            start -= 1
        return 0, vocab[word[:end]]

    def _follows(self, pair_key: int) -> bool:
        left, right = divmod(pair_key, self._size)
        return self._is_reachable[right] and self._apart(left, right, math.inf)

    def _apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge across the two tokens' boundary precedes those within them."""
        while self._merges.get(left * self._size + right, math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._halves[left]
            right_rank, right_prefix, _ = self._halves[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # When ranks tie, the leftmost merge is applied first.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _reachable(self, token: int) -> bool:
        """Return True if BPE encodes the token's own text as that single token."""
        rank, left, right = self._halves[token]
        if rank < 0:
            return True
        children_reachable = self._is_reachable[left] and self._is_reachable[right]
        return children_reachable and self._apart(left, right, rank)


class ChunkPrefixes:
    """Maps per-word prefix token counts to code point positions in raw text.

    Words are determined by the tokenizer's own normalizer and pre-tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._words = WordPrefixes(config["model"])
        # Strip the vocabulary so the tokenizer loads quickly.
        minimal_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        byte_encoder = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = MemoCache(
            lambda code_point: byte_encoder.pre_tokenize_str(chr(code_point))[0][0]
        )
        self._plain = MemoCache(self._plain_form)
        self._kinds = MemoCache(self._kind)
        self._shapes = MemoCache(self._word_spans)

    def steps(self, chunks: list[str]) -> list[bytes]:
        """Return each chunk's token count deltas, one per code point, packed as int16."""
        deltas = {}
        for chunk in sorted(chunks, key=lambda chunk: chunk.lstrip().lower()):
            # Most chunks normalize character by character. The rest lose a character here, so the
            # length check sends them to the slow path.
            normalized = chunk.translate(self._plain)
            use_fast_path = len(normalized) == len(chunk) and not self._special.search(
                chunk
            )
            counts = (
                self._normalized_counts(normalized)
                if use_fast_path
                else self._raw_counts(chunk)
            )
            deltas[chunk] = array("h", map(sub, counts[1:], counts)).tobytes()
        return [deltas[chunk] for chunk in chunks]

    def _normalized_counts(self, text: str) -> list[int]:
        """Return the token count of each prefix of normalized text, including the empty prefix."""
        counts = [0]
        for start, end in self._spans(text):
            word, base_count = text[start:end], counts[-1]
            counts += [base_count] * (start + 1 - len(counts))
            word_counts = self._word_counts(word)
            if len(word) == 3 and word[0] == "'":
                # A truncated contraction splits into an apostrophe and a letter.
                word_counts[2] = self._normalized_counts(word[:2])[-1]
            counts += (
                [base_count + count for count in word_counts[1:]]
                if base_count
                else word_counts[1:]
            )
        return counts + [counts[-1]] * (len(text) + 1 - len(counts))

    def _word_counts(self, word: str) -> list[int]:
        counts_by_byte = self._words.counts(word.translate(self._bytes))
        if word.isascii():
            return counts_by_byte
        return [
            count
            for count, byte in zip(counts_by_byte, word.encode() + b" ")
            if byte >> 6 != 0b10
        ]

    def _raw_counts(self, chunk: str) -> list[int]:
        """Count prefix tokens in raw text with special tokens or composing/expanding characters."""
        counts, parts = [0], self._special.split(chunk)
        for text, special_token in zip(parts[::2], [*parts[1::2], ""]):
            boundaries = [
                i
                for i, char in enumerate(text)
                if not i or not _is_combining_char(char)
            ]
            clusters = [
                text[start:end] for start, end in pairwise([*boundaries, len(text)])
            ]
            base_count = counts[-1]
            counts += [
                base_count + count
                for count in self._cluster_counts(clusters, special_token)
            ]
        return counts

    def _cluster_counts(self, clusters: list[str], special_token: str) -> list[int]:
        normalized_clusters = list(map(self._normalize, clusters))
        text = "".join(normalized_clusters)
        table = self._normalized_counts(text)
        starts = [0, 0, *(s for s, _ in self._spans(text))]

        def count_with_suffix(offset: int, raw_suffix: str) -> int:
            """Count the tokens in `text[:offset]` plus `raw_suffix`, which may affect two words."""
            suffix = self._normalize(raw_suffix)
            if text.startswith(suffix, offset):
                return table[offset + len(suffix)]
            start = starts[bisect_left(starts, offset, 2) - 2]
            return (
                table[start] + self._normalized_counts(text[start:offset] + suffix)[-1]
            )

        counts, offset = [], 0
        for cluster, normalized in zip(clusters, normalized_clusters):
            counts += [
                count_with_suffix(offset, cluster[:end])
                for end in range(1, len(cluster))
            ]
            offset += len(normalized)
            counts.append(table[offset])
        counts += [
            count_with_suffix(offset, special_token[:end])
            for end in range(1, len(special_token))
        ]
        return counts + [table[offset] + 1] * bool(special_token)

    def _spans(self, text: str) -> list[tuple[int, int]]:
        # Apart from apostrophes, splitting depends only on character classes.
        if "'" in text or len(text) > 64:
            return self._word_spans(text)
        return self._shapes[text.translate(self._kinds)]

    def _word_spans(self, text: str) -> list[tuple[int, int]]:
        return [span for _, span in self._split(text)]

    def _kind(self, code_point: int) -> str:
        """Classify a character as "a" or "!" if it forms a word with either; else return it."""
        matches = (
            probe
            for probe in "a!"
            if self._word_spans(probe + chr(code_point)) == [(0, 2)]
        )
        return next(matches, chr(code_point))

    def _plain_form(self, code_point: int) -> str | None:
        normalized = self._normalize(chr(code_point))
        return (
            normalized
            if len(normalized) == 1 and not _is_combining_char(chr(code_point))
            else None
        )


def _is_combining_char(char: str) -> bool:
    """Return True for marks and trailing Hangul jamo, which can compose with the previous char."""
    return unicodedata.category(char).startswith("M") or "\u1160" <= char <= "\u11ff"
