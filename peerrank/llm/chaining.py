"""Seed chaining and word-level alignment between two documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, islice, pairwise, product
from operator import ne
from typing import NamedTuple

# Penalty per word between two chained matches, in either document. Each match scores 1.
GAP_COST = 1 / 256
# Edit limits: the maximum edit distance of a gap, and the X-drop threshold for end extension.
MAX_GAP_EDITS = 12
MAX_END_EDITS = 3

# Floating-point tolerance, so one edit in five words does not fall just below 0.8 identity.
_ROUNDING = 1e-9
# Number of words compared at a time in long runs of matching words.
_STRIDE = 16


class Alignment(NamedTuple):
    """A word span from `start` to `end`, aligned to a source span with `edits` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def identity(self) -> float:
        """Return one minus the ratio of edits to the length of the longer span."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )

    def extended(
        self, left: tuple[int, int, int], right: tuple[int, int, int]
    ) -> Alignment:
        """Return a copy extended at each end by (words, source words, edits)."""
        return Alignment(
            self.start - left[0],
            self.end + right[0],
            self.source_start - left[1],
            self.source_end + right[1],
            self.edits + left[2] + right[2],
        )


class PrefixMaxTree:
    """A Fenwick tree of (score, match) entries with O(log n) prefix-maximum queries."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self.NOTHING] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        """Record `entry` at the zero-based `rank`."""
        nodes, node = self._nodes, rank + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best_below(self, rank: int) -> tuple[float, int]:
        """Return the maximum entry over all ranks below `rank`."""
        best = self.NOTHING
        while rank:
            best = max(best, self._nodes[rank])
            rank &= rank - 1
        return best


def collinear_chains(
    matches: Sequence[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Split matches into chains that ascend in both documents, highest-scoring chain first.

    `matches` are (position, source position) pairs with distinct, ascending positions. The gap cost
    is a difference of one term per endpoint, so the best predecessor of a match is a prefix
    maximum over source positions. Every match belongs to exactly one chain.
    """
    chainable = (
        b < y and GAP_COST * (x - a + y - b) < 1 for (a, b), (x, y) in pairwise(matches)
    )
    if matches and all(chainable):
        yield list(matches)
        return

    ranks = {pos: rank for rank, pos in enumerate(sorted({pos for _, pos in matches}))}
    tree = PrefixMaxTree(len(ranks))
    scores = []
    predecessors = []
    for index, (pos, source_pos) in enumerate(matches):
        gap_term = GAP_COST * (pos + source_pos)
        best, predecessor = tree.best_below(ranks[source_pos])
        scores.append(1 + max(best - gap_term, 0))
        predecessors.append(predecessor if best > gap_term else -1)
        tree.offer(ranks[source_pos], (scores[-1] + gap_term, index))

    is_used = [False] * len(matches)
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and not is_used[index]:
            is_used[index] = True
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    words: Sequence,
    source: Sequence,
    chain: Sequence[tuple[int, int]],
    seed_words: int,
    min_identity: float,
    min_words: int = 0,
) -> list[Alignment]:
    """Align the gaps between the seeds of a chain and extend the result at both ends.

    The chain is split where a gap needs too many edits or would drop the identity below
    `min_identity`, so two passages separated by unrelated text are both found. Seeds whose words
    differ are skipped. An alignment shorter than `min_words` is extended using its remaining edit
    budget, provided it then reaches that length.
    """
    (first, source_first), (last, source_last) = chain[0], chain[-1]
    full_span = Alignment(
        first, last + seed_words, source_first, source_last + seed_words, 0
    )
    if _is_exact_match(words, source, full_span):
        return _finalize_alignments(words, source, [full_span], min_identity, min_words)

    alignments: list[Alignment] = []
    diagonals = (
        list(seeds) for _, seeds in groupby(chain, lambda seed: seed[0] - seed[1])
    )
    anchors = [
        seed
        for seeds in diagonals
        for seed in _prune_seeds(words, source, seeds, seed_words)
    ]
    for start, source_start in anchors:
        seed = Alignment(
            start, start + seed_words, source_start, source_start + seed_words, 0
        )
        if not _is_exact_match(words, source, seed):
            continue
        merged = (
            _try_merge_seed(words, source, alignments[-1], seed) if alignments else None
        )
        if merged and merged.identity() >= min_identity:
            alignments[-1] = merged
        else:
            alignments.append(seed)
    return _finalize_alignments(words, source, alignments, min_identity, min_words)


def _prune_seeds(
    words: Sequence, source: Sequence, seeds: list[tuple[int, int]], seed_words: int
) -> list[tuple[int, int]]:
    """Drop most of a diagonal's seeds that lie inside an exactly matching run."""
    if len(seeds) <= 2:
        return seeds
    (first, source_first), (last, source_last) = endpoints = [seeds[0], seeds[-1]]
    if (
        words[first : last + seed_words]
        == source[source_first : source_last + seed_words]
    ):
        return endpoints
    halves = seeds[: len(seeds) // 2], seeds[len(seeds) // 2 :]
    return [
        seed
        for half in halves
        for seed in _prune_seeds(words, source, half, seed_words)
    ]


def _finalize_alignments(
    words: Sequence,
    source: Sequence,
    alignments: list[Alignment],
    min_identity: float,
    min_words: int,
) -> list[Alignment]:
    finalized: list[Alignment] = []
    for span in alignments:
        span = _extend_alignment(words, source, span, min_identity)
        if span.end - span.start < min_words:
            span = _extend_to_min_length(words, source, span, min_identity, min_words)
        finalized.append(span)
    return finalized


def _is_exact_match(words: Sequence, source: Sequence, span: Alignment) -> bool:
    return words[span.start : span.end] == source[span.source_start : span.source_end]


def _try_merge_seed(
    words: Sequence, source: Sequence, span: Alignment, seed: Alignment
) -> Alignment | None:
    overlap = max(0, span.end - seed.start, span.source_end - seed.source_start)
    gap = words[span.end : seed.start + overlap]
    source_gap = source[span.source_end : seed.source_start + overlap]
    bounds = span.start, seed.end, span.source_start, seed.source_end
    if gap == source_gap:
        return Alignment(*bounds, span.edits)
    # Lower bound: each word of the longer side needs an edit unless it aligns with an equal word.
    n_shared = sum(map(set(source_gap).__contains__, gap))
    min_edits = max(len(gap), len(source_gap)) - min(n_shared, len(source_gap))
    if min_edits > MAX_GAP_EDITS:
        return None
    if sum(map(ne, gap, source_gap)) + abs(len(gap) - len(source_gap)) == min_edits:
        return Alignment(*bounds, span.edits + min_edits)
    for edits, front in zip(range(MAX_GAP_EDITS + 1), _wavefronts(gap, source_gap)):
        if front.get(len(source_gap) - len(gap)) == len(gap):
            return Alignment(*bounds, span.edits + edits)
    return None


def _extend_alignment(
    words: Sequence, source: Sequence, span: Alignment, min_identity: float
) -> Alignment:
    before = words[: span.start][::-1], source[: span.source_start][::-1]
    after = words[span.end :], source[span.source_end :]
    return span.extended(
        _xdrop_extension(*before, min_identity), _xdrop_extension(*after, min_identity)
    )


def _extend_to_min_length(
    words: Sequence,
    source: Sequence,
    span: Alignment,
    min_identity: float,
    min_words: int,
) -> Alignment:
    """Return the longest extension of `span` with at least `min_words`, or `span` if none exists."""
    first = max(span.start - min_words, 0)
    source_first = max(span.source_start - min_words, 0)
    last = span.end + min_words
    source_last = span.source_end + min_words
    # Bigram count filter: an edit breaks at most two bigrams.
    bigrams = set(pairwise(source[source_first:source_last]))
    n_shared = sum(map(bigrams.__contains__, pairwise(words[first:last])))
    if n_shared + 1 + _ROUNDING < (2 * min_identity - 1) * min_words:
        return span
    lefts = _candidate_extensions(
        words[first : span.start][::-1], source[source_first : span.source_start][::-1]
    )
    rights = _candidate_extensions(
        words[span.end : last], source[span.source_end : source_last]
    )
    candidates = (span.extended(left, right) for left, right in product(lefts, rights))
    valid = [
        x
        for x in candidates
        if x.end - x.start >= min_words and x.identity() >= min_identity
    ]
    if not valid:
        return span
    longest = max(valid, key=lambda x: (x.end - x.start - x.edits, -x.edits))
    return _extend_alignment(words, source, longest, min_identity)


def _candidate_extensions(
    words: Sequence, source: Sequence
) -> list[tuple[int, int, int]]:
    """Return the lengths and edits of prefixes that are empty or end in a matching bigram."""
    extensions = {(0, 0): 0}
    if not set(pairwise(words)).isdisjoint(pairwise(source)):
        for edits, front in enumerate(
            islice(_wavefronts(words, source), MAX_GAP_EDITS + 1)
        ):
            for diagonal, length in front.items():
                source_length = length + diagonal
                if min(length, source_length) < 2:
                    continue
                if (
                    words[length - 2 : length]
                    == source[source_length - 2 : source_length]
                ):
                    extensions.setdefault((length, source_length), edits)
    return [(*lengths, edits) for lengths, edits in extensions.items()]


def _xdrop_extension(
    words: Sequence, source: Sequence, min_identity: float
) -> tuple[int, int, int]:
    """Return the prefix lengths and edits that maximize the unused edit budget (X-drop)."""
    fronts = _wavefronts(words, source)
    n_exact = next(fronts)[0]
    best = (n_exact, n_exact, 0)
    best_score = (1 - min_identity) * n_exact
    # Without a shared word in the lookahead, every wavefront would be pruned.
    lookahead = slice(n_exact, n_exact + int(MAX_END_EDITS / min_identity) + 2)
    if set(words[lookahead]).isdisjoint(source[lookahead]):
        return best
    for edits, front in enumerate(fronts, 1):
        for diagonal, length in list(front.items()):
            score = (1 - min_identity) * (length + min(diagonal, 0)) - edits
            if score >= best_score - _ROUNDING:
                best = (length, length + diagonal, edits)
                best_score = score
            elif score < best_score - MAX_END_EDITS:
                del front[diagonal]
    return best


def _skip_matching_strides(
    words: Sequence, source: Sequence, length: int, diagonal: int, limit: int
) -> int:
    """Advance `length` past consecutive full strides of matching words."""
    while (end := length + _STRIDE) <= limit:
        if words[length:end] != source[length + diagonal : end + diagonal]:
            break
        length = end
    return length


def _wavefronts(words: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the aligned length per diagonal (source offset) for 0, 1, 2... edits (Ukkonen, 1985).

    The caller can prune a diagonal by deleting it from the yielded wavefront.
    """
    starts = {0: 0}
    n_words = len(words)
    n_source = len(source)
    while starts:
        front = {}
        for diagonal, length in starts.items():
            limit = n_words if n_words + diagonal < n_source else n_source - diagonal
            while length < limit and words[length] == source[length + diagonal]:
                length += 1
                if not length % _STRIDE:
                    length = _skip_matching_strides(
                        words, source, length, diagonal, limit
                    )
            front[diagonal] = length
        yield front
        starts = {}
        for diagonal, length in front.items():
            has_word = length < n_words
            has_source = length + diagonal < n_source
            if has_word and has_source and starts.get(diagonal, -1) <= length:
                starts[diagonal] = length + 1
            if has_word and starts.get(diagonal - 1, -1) <= length:
                starts[diagonal - 1] = length + 1
            if has_source and starts.get(diagonal + 1, -1) < length:
                starts[diagonal + 1] = length
