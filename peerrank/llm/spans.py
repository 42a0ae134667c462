"""Candidate passage spans of shared seeds, with blocking keys so only likely matches are compared.

A span's key holds the ids of the documents where its first and last seeds first occur. Two texts
that share both ends of a passage get the same key, regardless of edits in between. Texts that share
only one short line do not.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

# A span covers `n_windows` passage-length windows; the first starts `lead` words before `position`.
SPAN_SCHEMA = "doc_id bigint, key array<bigint>, position int, lead int, n_windows int, seeds binary"

_SEED_DTYPE = np.dtype([("offset", "<i4"), ("seed", "<i8")])


def generate_keyed_spans(
    doc_id: int,
    positions: list[int],
    seeds: list[int],
    source_doc_ids: list[int],
    seed_words: int,
    min_words: int,
    identity: float,
) -> Iterator[tuple]:
    """Yield a span from each run of seeds to each run one to two passage lengths later.

    A run is a sequence of consecutive seeds that first occur in the same document. Either side of
    a passage may be the shorter one, by as much as the `identity` threshold allows.
    """
    seed_positions = np.array(positions)
    starts = np.flatnonzero(np.append(True, np.diff(source_doc_ids) != 0))
    ends = np.append(starts[1:], len(seed_positions))
    first_positions = seed_positions[starts]
    last_positions = seed_positions[ends - 1]
    lower_bounds = np.searchsorted(
        last_positions, first_positions + int(identity * min_words) - seed_words
    )
    upper_bounds = np.searchsorted(
        first_positions, last_positions + 2 * min_words / identity, "right"
    )
    packed = np.empty(len(seed_positions), _SEED_DTYPE)
    packed["offset"], packed["seed"] = seed_positions, seeds
    for run, start in enumerate(starts.tolist()):
        if not (
            span_ends := ends[max(run, lower_bounds[run]) : upper_bounds[run]].tolist()
        ):
            continue
        longest_span = packed[start : span_ends[-1]]
        longest_span["offset"] = (
            seed_positions[start : span_ends[-1]] - positions[start]
        )
        for end in span_ends:
            n_windows = (
                positions[end - 1] + seed_words - positions[start] - min_words + 1
            )
            key = [source_doc_ids[start], source_doc_ids[end - 1]]
            yield doc_id, key, positions[start], 0, n_windows, longest_span[
                : end - start
            ].tobytes()


def common_seeds(
    doc_id: int,
    positions: list[int],
    seeds: bytes,
    source: dict,
    reach: int,
    source_reach: int,
) -> Iterator[tuple]:
    """Yield a span's seed matches at each of its `positions`, if `_has_distant_seed_pair` holds.

    A seed repeated in the source is matched to the occurrence that best continues the previous
    match. For a run of matches at consecutive words, alignment needs only the first and last.
    """
    span_seeds = np.frombuffer(seeds, _SEED_DTYPE)
    source_seeds = np.frombuffer(source["seeds"], _SEED_DTYPE)
    order = source_seeds["seed"].argsort(kind="stable")
    source_keys = source_seeds["seed"][order]
    source_offsets = source_seeds["offset"][order]
    first_idx = source_keys.searchsorted(span_seeds["seed"])
    end_idx = source_keys.searchsorted(span_seeds["seed"], "right")
    is_shared = first_idx < end_idx
    offsets = span_seeds["offset"][is_shared]
    first_idx = first_idx[is_shared]
    last_idx = end_idx[is_shared] - 1
    if not _has_distant_seed_pair(
        offsets,
        source_offsets[first_idx],
        source_offsets[last_idx],
        reach,
        source_reach,
    ):
        return
    matched = _chain_seed_positions(offsets, source_offsets, first_idx, last_idx)
    is_adjacent = (offsets[1:] - offsets[:-1] == 1) & (matched[1:] - matched[:-1] == 1)
    is_endpoint = np.ones(len(offsets), bool)
    last_emitted = {}
    is_endpoint[1:-1] = ~(is_adjacent[1:] & is_adjacent[:-1])
    for offset, source_offset in zip(
        offsets[is_endpoint].tolist(), matched[is_endpoint].tolist()
    ):
        # A text with more repetitions than its source matches the same source offset many times.
        if offset - last_emitted.get(source_offset, -reach) >= reach:
            last_emitted[source_offset] = offset
            for position in positions:
                yield doc_id, position + offset, source["doc_id"], source[
                    "position"
                ] + source_offset


def _chain_seed_positions(
    offsets: np.ndarray,
    source_offsets: np.ndarray,
    first_idx: np.ndarray,
    last_idx: np.ndarray,
) -> np.ndarray:
    """For each seed, choose the source offset that best continues the previous match.

    A seed's candidates are the `source_offsets` from its `first_idx` to its `last_idx`, inclusive.
    """
    (repeated,) = (first_idx < last_idx).nonzero()
    if not len(repeated):
        return source_offsets[first_idx]
    matched = source_offsets[first_idx].tolist()
    span_offsets = offsets.tolist()
    candidates = source_offsets.tolist()
    candidate_ranges = zip(
        repeated.tolist(), first_idx[repeated].tolist(), last_idx[repeated].tolist()
    )
    for i, first, last in candidate_ranges:
        expected = span_offsets[i] + (matched[i - 1] - span_offsets[i - 1] if i else 0)
        nearest = bisect_left(candidates, expected, first, last)
        if (
            nearest > first
            and expected - candidates[nearest - 1] <= candidates[nearest] - expected
        ):
            nearest -= 1
        matched[i] = candidates[nearest]
    return np.array(matched)


def _has_distant_seed_pair(
    offsets: np.ndarray,
    source_min: np.ndarray,
    source_max: np.ndarray,
    reach: int,
    source_reach: int,
) -> bool:
    """Check for two seeds `reach` words apart in the span and `source_reach` apart in the source.

    They must appear in the same order in both. `source_min` and `source_max` hold each seed's
    lowest and highest source offset. A text that repeats a line also has that line's seeds far
    apart, but the source offset then advances at less than half the rate of the span offset.
    """
    if not len(offsets) or source_max.max() - source_min.min() < source_reach:
        return False
    min_advance = min(0.5, source_reach / max(reach, 1)) * offsets
    running_min = np.minimum.accumulate(
        np.concatenate(([math.inf], source_min - min_advance))
    )
    return (
        source_max - min_advance
        >= running_min[offsets.searchsorted(offsets - reach, "right")]
    ).any()
