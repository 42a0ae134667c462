"""Test the LSH forest index against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from peerrank.llm.neighbours import (
    EXHAUSTIVE,
    ForestIndex,
    nearest_neighbours,
    prefix_ranges,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, vectors, query_ids, k=5):
    """Validate the ranks and cosine scores in `results`, then return recall@k."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -np.inf
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-cosines)[:k]))
    return hits / (k * len(query_ids))


def test_clustered_vectors_need_few_candidates_and_results_are_independent_of_block_size(
    table,
):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(300, 24)), 10, axis=0) + 0.2 * rng.normal(
        size=(3000, 24)
    )
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    index = ForestIndex.build(vectors_df)
    results = collect_sorted_rows(index.search(queries_df, 5, candidates=36))
    assert compute_recall(results, vectors, range(0, 3000, 5)) >= 0.95

    recall_by_candidates = index.measure_recall(queries_df, 5, sample_size=50)
    assert recall_by_candidates[36] >= 0.95 and recall_by_candidates[EXHAUSTIVE] == 1
    multi_block_index = ForestIndex.build(vectors_df, task_values=28_000)
    assert (
        collect_sorted_rows(multi_block_index.search(queries_df, 5, candidates=36))
        == results
    )


def test_prefix_ranges_widen_synchronously_across_trees_from_longest_match():
    forest = np.uint64(
        [[0b0001, 0b0100, 0b0110, 0b1100], [0b0000, 0b1000, 0b1001, 0b1111]]
    )
    probes = np.array([[0b0111] * 3, [0b1011] * 3], np.uint64)
    starts, ends = prefix_ranges(
        forest << 60, probes << 60, np.array([1, 2, 99]), at_least=1
    )
    assert starts.T.tolist() == [[2, 3], [1, 1], [0, 0]]
    assert ends.T.tolist() == [[3, 3], [3, 3], [4, 4]]


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(table):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, -np.inf]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [3.0, 4.0]),
        *((n, [3.0, 4.0]) for n in range(10, 200)),
    ]
    rows += [
        (10, [3.0, 4.0]),
        (300, [1e200, 0.0, 0.0]),
        (301, [-1e-200, 0.0, 0.0]),
        (400, [1.0]),
    ]
    vectors_df = with_conflicting_columns(table(rows, VECTORS_SCHEMA))
    queries_df = vectors_df.filter("vec_id < 10 OR vec_id IN (11, 300, 400)")
    assert collect_sorted_rows(nearest_neighbours(vectors_df, queries_df, k=3)) == [
        (11, 1, 10, 1.0),
        (11, 2, 12, 1.0),
        (11, 3, 13, 1.0),
        (300, 1, 301, -1.0),
    ]


def test_empty_input_returns_no_neighbours(table):
    assert nearest_neighbours(
        table([], VECTORS_SCHEMA), table([], VECTORS_SCHEMA)
    ).isEmpty()
