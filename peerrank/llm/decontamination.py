"""Detect benchmark items in documents using size-partitioned MinHash containment search.

Jaccard similarity misses a short item in a long document, so items are sketched and documents
are probed. An item's sketch is its `k` smallest shingle hashes. A document that lacks at most `m`
of the item's shingles shares at least `k - m` of those, so no match is missed if `k` exceeds `m`.
Since `m` grows with item size, items are partitioned by size. Each partition has its own `k`, and
a document's sketch for a partition is every hash up to the partition's largest hash.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank.functions.sql import aggregate, with_columns
from peerrank.llm.batches import SAFE_TEXT, concat_ranges, text_column
from peerrank.llm.words import TokenizedTexts
from peerrank.operators.running import running_totals
from peerrank.runtime import materialize

# Maximum benchmark characters per index, excluding its last item. The index is sent to every task.
MAX_INDEX_CHARS = 1 << 24
# Minimum shared min-hashes for a candidate. A single coincidental phrase rarely reaches this.
SURE_MIN_HASHES = 2

_MATCHES = "array<struct<item_id: bigint, shared_shingles: int, item_shingles: int>>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Match each document to the benchmark items (`item_id`, `text`) that it contains.

    Returns `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and `containment`: the fraction
    of the item's distinct shingles found anywhere in the document, which is at least `threshold`.
    Case and punctuation are ignored. Documents are scanned once per `index_chars` of benchmark
    text, in full regardless of length, and are never shuffled.

    An item shorter than a shingle must occur in full. Null texts, texts without words and empty
    tables produce no matches, on either side. Ids are passed through and may be null. Items are
    deduplicated, while each duplicate document produces its own rows.
    """
    results = [
        docs.select("doc_id", F.inline(matches))
        for matches in _matches_by_index(items, shingle_words, threshold, index_chars)
    ]
    return with_columns(
        reduce(DataFrame.union, results), containment="shared_shingles / item_shingles"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Return the documents for which `find_contamination` finds no match."""
    match_columns = _matches_by_index(items, shingle_words, threshold, index_chars)
    for shard_id, matches in enumerate(match_columns):
        # Materialize the remaining rows so a task never holds several indexes at once.
        docs = (materialize(docs, "clean") if shard_id else docs).filter(
            F.size(matches) == 0
        )
    return docs


@dataclass(frozen=True)
class SizePartition:
    """Sketches of similarly sized items, as sorted `min_hashes` and their corresponding `items`."""

    width: int
    min_hashes: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, width: int, sketches: dict[int, np.ndarray]) -> SizePartition:
        """Build a partition from sketches keyed by item index."""
        min_hashes = np.concatenate(list(sketches.values()))
        items = np.repeat(list(sketches), list(map(len, sketches.values())))
        order = np.argsort(min_hashes)
        return cls(width, min_hashes[order], items[order])

    def probe(
        self, hashes: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each matching text, with one item index per shared min-hash."""
        sketch = np.flatnonzero(hashes <= self.min_hashes[-1])
        nearest = self.min_hashes[np.searchsorted(self.min_hashes, hashes[sketch])]
        hits = sketch[nearest == hashes[sketch]]
        for text_id, shared in _distinct_by_text(hashes[hits], text_ids[hits]):
            starts, ends = (
                np.searchsorted(self.min_hashes, shared, s) for s in ("left", "right")
            )
            yield text_id, self.items[concat_ranges(starts, ends)]


class ContainmentIndex:
    """Sketches of a bounded set of items, with their words for exact verification."""

    def __init__(self, items: pa.Table, shingle_words: int, threshold: float) -> None:
        words = TokenizedTexts.normalized(items["text"].combine_chunks())
        self.threshold = threshold
        self.item_ids = items["item_id"].to_pylist()
        self.item_words = [" ".join(words.of_text(item)) for item in range(len(items))]
        self.needed_min_hashes = np.zeros(len(items), np.int64)

        widths = np.minimum(np.diff(words.bounds), shingle_words)
        sketches = defaultdict(dict)
        for width in np.unique(widths[widths > 0]).tolist():
            hashes, text_ids = words.shingles(width)
            width_mask = widths[text_ids] == width
            for item, distinct in _distinct_by_text(
                hashes[width_mask], text_ids[width_mask]
            ):
                size_bound = 1 << (len(distinct) - 1).bit_length()
                sketch = distinct[: self._may_lack(size_bound) + SURE_MIN_HASHES]
                sketches[width, size_bound][item] = sketch
                self.needed_min_hashes[item] = len(sketch) - self._may_lack(
                    len(distinct)
                )
        self.partitions = [
            SizePartition.of(width, group) for (width, _), group in sketches.items()
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of items contained in each text."""
        words = TokenizedTexts.normalized(texts)
        results = [[] for _ in range(len(texts))]
        for (text_id, width), items in self._candidates(words).items():
            text_shingles = _shingle_set(words.of_text(text_id), width)
            for item in items:
                item_shingles = _shingle_set(self.item_words[item].split(" "), width)
                n_shared = len(item_shingles & text_shingles)
                if len(item_shingles) - n_shared <= self._may_lack(len(item_shingles)):
                    results[text_id].append(
                        (self.item_ids[item], n_shared, len(item_shingles))
                    )
        fields = {
            "item_id": pa.int64(),
            "shared_shingles": pa.int32(),
            "item_shingles": pa.int32(),
        }
        return pa.array(results, pa.list_(pa.struct(fields)))

    def _candidates(self, words: TokenizedTexts) -> dict[tuple[int, int], list[int]]:
        shingles = {
            width: words.shingles(width) for width in {p.width for p in self.partitions}
        }
        candidates = defaultdict(list)
        for partition in self.partitions:
            for text_id, hit_items in partition.probe(*shingles[partition.width]):
                items, hit_counts = np.unique(hit_items, return_counts=True)
                if candidate_items := items[
                    hit_counts >= self.needed_min_hashes[items]
                ].tolist():
                    candidates[text_id, partition.width] += candidate_items
        return candidates

    def _may_lack(self, n_shingles: int) -> int:
        """Return how many shingles may be missing. Rounding ensures 0.8 of 15 is exactly 12."""
        return n_shingles - math.ceil(round(self.threshold * n_shingles, 9))


def _matches_by_index(
    items: DataFrame, shingle_words: int, threshold: float, index_chars: int
) -> Iterator[Column]:
    """Shard the benchmark into size-bounded indexes and yield each one's matches for `text`."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold lies above 0 and up to 1"
        )
    distinct = items.selectExpr("item_id", f"{SAFE_TEXT} AS text").distinct()
    with_totals = running_totals(
        with_columns(distinct, chars="length(text) + 1"), ["chars"], distinct.columns
    )
    sharded = materialize(
        with_columns(with_totals, index=f"(chars_so_far - chars) div {index_chars}")
    )
    for shard_id in range(
        aggregate(sharded, n="coalesce(max(index), 0) + 1").first().n
    ):
        shard = (
            sharded.filter(f"index = {shard_id}").select("item_id", "text").toArrow()
        )
        index = ContainmentIndex(shard, shingle_words, threshold)
        yield text_column(lambda index=index: index.matches, _MATCHES)


def _distinct_by_text(
    hashes: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text index with its sorted distinct hashes. `text_ids` must be ascending."""
    unique_ids, starts = np.unique(text_ids, return_index=True)
    return zip(unique_ids.tolist(), map(np.unique, np.split(hashes, starts[1:])))


def _shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))
