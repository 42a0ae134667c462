"""Approximate nearest neighbour search by cosine similarity with LSH Forest (Bawa et al., 2005).

Each tree hashes a vector to 64 bits, one per random hyperplane. Similar vectors share long hash
prefixes, and sorting a tree's hashes makes every prefix a contiguous range. The index is
hash-partitioned by id into shards of bounded size, each with its own forest, so that large numbers
of identical vectors do not cause task skew.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.functions.sql import aggregate, with_columns, literal, over
from peerrank.llm.batches import concat_ranges
from peerrank.runtime import materialize

log = logging.getLogger(__name__)

HASH_BITS = 64
MIN_SHARDS = 8
# A candidate count larger than any forest, which forces a brute-force search.
EXHAUSTIVE = 2**62

_HASH_BATCH_SIZE = 1024
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class ForestIndex:
    """A materialized table of vectors and their LSH hashes.

    Vectors are rows of `vec_id` and `embedding`. Rows are ignored, both as candidates and as
    queries, if the id is null or the embedding is null, all zero, or contains null or non-finite
    values. Only vectors of the same dimension are compared. Duplicate ids keep the vector that
    sorts last.
    """

    entries: DataFrame
    n_rows: int
    n_shards: int
    trees: int
    seed: int
    task_values: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        trees: int = 48,
        seed: int = 42,
        task_values: int = 1 << 22,
    ) -> ForestIndex:
        """Index all valid rows, targeting `task_values` values per shard and per query block."""
        entries = _hash_vectors(vectors, trees, seed)
        n_shards = max(MIN_SHARDS, _num_partitions(entries, task_values))
        return cls(entries, entries.count(), n_shards, trees, seed, task_values)

    def search(self, queries: DataFrame, k: int, candidates: int) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, `rank`, `vec_id` and exact `score`.

        In each shard, a query descends every tree to its longest matching prefix. The prefix is
        then shortened across all trees until their ranges contain `candidates` entries. Results
        exclude the query's own id, and ties go to the smaller id. If there are fewer than `k`
        other vectors, all are returned.
        """
        hashed_queries = with_columns(
            _hash_vectors(queries, self.trees, self.seed), effort=f"{candidates}L"
        )
        return self._nearest(hashed_queries, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def measure_recall(
        self, queries: DataFrame, k: int, sample_size: int
    ) -> dict[int, float]:
        """Measure recall against brute force for each candidate count, on `sample_size` queries."""
        max_candidates = 4 * self.n_rows / self.n_shards
        candidate_counts = [
            n for step in range(64) if (n := int(16 * 1.5**step)) <= max_candidates
        ]
        sample = (
            queries.filter(_IS_VALID_VECTOR)
            .orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
        )
        counts_expr = f"explode({literal([*candidate_counts, EXHAUSTIVE])})"
        neighbours = self._nearest(
            with_columns(
                _hash_vectors(sample, self.trees, self.seed), effort=counts_expr
            ),
            k,
        )
        min_exact_score = (
            f"min(IF(effort = {EXHAUSTIVE}, score, NULL)) {over(['query_id'])}"
        )
        labelled = with_columns(neighbours, is_right=f"score >= {min_exact_score}")
        hits = dict(aggregate(labelled, ["effort"], n="count_if(is_right)").collect())
        return {n: hits[n] / hits[EXHAUSTIVE] for n in sorted(hits)}

    def _nearest(self, hashed_queries: DataFrame, k: int) -> DataFrame:
        """Cogroup every query block with every shard, then merge the per-shard top `k`."""
        n_blocks = _num_partitions(hashed_queries, self.task_values)
        entries = self.entries.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {self.n_shards})) AS shard",
            f"explode(sequence(0, {n_blocks - 1})) AS block",
        )
        blocks = hashed_queries.selectExpr(
            "*",
            f"explode(sequence(0, {self.n_shards - 1})) AS shard",
            f"int(pmod(xxhash64(vec_id), {n_blocks})) AS block",
        )
        keys = ("shard", "block", "dimensions")
        cogrouped = entries.groupBy(*keys).cogroup(blocks.groupBy(*keys))
        neighbours = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            "query_id bigint, effort bigint, vec_id bigint, score double",
        )
        rank = f"row_number() {over(['query_id', 'effort'], 'score DESC, vec_id')}"
        return with_columns(neighbours, rank=rank).filter(f"rank <= {k}")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    sample_size: int = 200,
) -> DataFrame:
    """Index `vectors` and search them with the smallest candidate count that achieves `recall`.

    Recall is measured against brute force on `sample_size` queries, so clustered data uses few
    candidates and unstructured data uses more. See `ForestIndex` for how invalid and duplicate
    rows are handled. The result is empty if `vectors` or `queries` is empty.
    """
    index = ForestIndex.build(vectors)
    recalls = index.measure_recall(queries, k, sample_size)
    candidates = min(
        (n for n, measured in recalls.items() if measured >= recall), default=EXHAUSTIVE
    )
    log.info(
        "%d candidates a shard give a recall of %.3f",
        candidates,
        recalls.get(candidates, 1),
    )
    return index.search(queries, k, candidates)


def prefix_ranges(
    forest: np.ndarray, probes: np.ndarray, candidate_counts: np.ndarray, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each query's candidate range in each tree.

    `forest` has one sorted row of hashes per tree, and `probes` has one column per query. The
    prefix is shortened until the ranges together reach the query's candidate count and one of them
    contains `at_least` entries.
    """
    # In a sorted array, the longest prefix match is adjacent to the probe's insertion point.
    min_xor = np.full(probes.shape[1], ~np.uint64(0))
    for tree, probe in zip(forest, probes):
        adjacent = np.clip(np.searchsorted(tree, probe) + [[-1], [0]], 0, len(tree) - 1)
        min_xor = np.minimum(min_xor, (tree[adjacent] ^ probe).min(axis=0))

    starts, ends = np.zeros((2, *probes.shape), np.int64)
    needs_candidates = np.ones(probes.shape[1], bool)
    for depth in range(HASH_BITS, -1, -1):
        suffix_mask = np.uint64((1 << HASH_BITS - depth) - 1)
        active = np.flatnonzero(needs_candidates & (min_xor <= suffix_mask))
        if not len(active):
            continue
        for tree_idx, (tree, probe) in enumerate(zip(forest, probes[:, active])):
            starts[tree_idx, active] = np.searchsorted(
                tree, probe & ~suffix_mask, "left"
            )
            ends[tree_idx, active] = np.searchsorted(tree, probe | suffix_mask, "right")
        sizes = ends[:, active] - starts[:, active]
        needs_candidates[active] = (sizes.sum(axis=0) < candidate_counts[active]) | (
            sizes.max(axis=0) < at_least
        )
    return starts, ends


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    neighbours = (
        list(_iter_neighbours(shard, block, k)) if len(shard) and len(block) else []
    )
    fields = [("query_id", "i8"), ("effort", "i8"), ("vec_id", "i8"), ("score", "f8")]
    rows = np.array(neighbours, fields)
    return pa.table({name: np.ascontiguousarray(rows[name]) for name, _ in fields})


def _iter_neighbours(shard: pa.Table, block: pa.Table, k: int) -> Iterator[tuple]:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = _rescale_vectors(_to_matrix(shard["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    hashes = np.ascontiguousarray(_to_matrix(shard["hashes"]).view(np.uint64).T)
    order = np.argsort(hashes, axis=1)
    tree_starts = np.arange(len(order)) * len(ids)

    candidate_counts = block["effort"].to_numpy()
    probes = _to_matrix(block["hashes"]).view(np.uint64).T
    starts, ends = prefix_ranges(
        np.take_along_axis(hashes, order, 1), probes, candidate_counts, k + 1
    )
    queries = zip(
        block["vec_id"].to_numpy(), _rescale_vectors(_to_matrix(block["embedding"]))
    )
    for i, (query_id, query) in enumerate(queries):
        indices = concat_ranges(tree_starts + starts[:, i], tree_starts + ends[:, i])
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[order.take(indices)] = True
        rows = np.flatnonzero(is_candidate)
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, einsum scores identical vectors equally regardless of position.
        scores = np.einsum("ij,j->i", vectors[rows], query) / (
            norms[rows] * np.linalg.norm(query)
        )
        for top_idx in _top_k_indices(scores, k):
            yield query_id, candidate_counts[i], ids[rows[top_idx]], scores[top_idx]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _hash_vectors(vectors: DataFrame, trees: int, seed: int) -> DataFrame:
    def compute_hashes(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        hashes = np.zeros((len(lengths), trees), np.int64)
        for length in np.unique(lengths):
            planes = np.random.default_rng(seed).standard_normal(
                (length, trees * HASH_BITS)
            )
            indices = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                indices, math.ceil(len(indices) / _HASH_BATCH_SIZE)
            ):
                sign_bits = (
                    _rescale_vectors(_to_matrix(embeddings.take(rows))) @ planes > 0
                )
                hashes[rows] = np.packbits(sign_bits, axis=1).view("<i8")
        offsets = np.arange(0, hashes.size + 1, trees, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, hashes.ravel())

    valid = vectors.filter(_IS_VALID_VECTOR).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )
    hashed = aggregate(valid, ["vec_id"], embedding="max(embedding)").select(
        "*",
        F.size("embedding").alias("dimensions"),
        F.arrow_udf(compute_hashes, "array<bigint>")("embedding").alias("hashes"),
    )
    return materialize(hashed, "vectors")


def _num_partitions(hashed: DataFrame, task_values: int) -> int:
    n_values = aggregate(hashed, n="sum(dimensions + size(hashes))").first().n
    return math.ceil((n_values or 1) / task_values)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, keeping cosines exact and squares finite."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
