"""Test the batched passage search steps against reference implementations, using synthetic text."""

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from peerrank.llm import batches, passages, repeats, spans
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import DOCS_SCHEMA, make_words


def test_seeds_are_traced_to_first_occurrence_within_bucket(table):
    doc_words = [
        make_words(10 + n, n) + make_words(1, 9) * 3 + make_words(99 + n // 2, 9)
        for n in range(30)
    ]
    docs = table(
        [(9 - n, " ".join(words)) for n, words in enumerate(doc_words)], DOCS_SCHEMA
    ).repartition(3)
    all_seeds = collect_sorted_rows(
        docs.select("doc_id", passages._explode_seeds(4, 4)),
        "doc_id",
        "position",
        "seed",
    )
    first_seen = {
        seed: (doc_id, pos) for doc_id, pos, seed in sorted(all_seeds, reverse=True)
    }
    expected = [
        (doc_id, pos, *first_seen[seed])
        for doc_id, pos, seed in all_seeds
        if first_seen[seed][0] < doc_id
    ]

    compute_minimizers = partial(passages._compute_minimizers, seed_words=4, window=4)
    traced_df = repeats.find_repeated_seeds(
        docs, compute_minimizers, passages._SEED_SCHEMA, traced=True
    )
    traced_df = table(traced_df.collect(), traced_df.schema)
    assert {row.source_doc_id is None for row in traced_df.collect()} == {True, False}
    actual = collect_sorted_rows(
        passages._match_traced_seeds(traced_df),
        "doc_id",
        "position",
        *passages._SOURCE_COLUMNS,
    )
    assert sorted(actual) == sorted(expected)


def test_groups_stay_complete_and_ordered_across_batches(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (size % 2, size, n, f"é{n}")
        for size in range(1, 12)
        for n in reversed(range(size))
    ]

    def concat_group(_, size, numbers, words):
        yield size, len(numbers), "".join(words)

    df = table(rows, "odd int, size bigint, n int, word string")
    result_df = batches.flat_map_groups(
        df, ["odd", "size"], "n", concat_group, "a int, b int, c string"
    )
    expected = [
        (size, size, "".join(f"é{n}" for n in range(size))) for size in range(1, 12)
    ]
    assert sorted(collect_sorted_rows(result_df)) == expected


def test_hash_collisions_do_not_merge_groups():
    columns = {
        "key": [1, 2, 1],
        "x": [7, 8, 9],
        "_order": [2, 1, 0],
        "_hash": [5, 5, 5],
    }
    batch = pa.record_batch(columns)
    (merged_batch,) = batches._rebatch_by_hash([batch[:1], batch[:0], batch[1:]])
    assert batches._group_rows(merged_batch, ["key"]).to_pydict() == {
        "key": [1, 2],
        "x": [[9, 7], [8]],
    }


@pytest.mark.parametrize(
    "values",
    [
        [1, 2**62 + 1, None],
        [[1], [], [2**62 + 1, 3]],
        [[{"a": b"", "b": "x"}], [{"a": b"\0", "b": "😀"}, {"a": None, "b": ""}]],
    ],
)
def test_python_values_round_trip_through_arrow(values):
    assert batches._python_values(pa.array(values)[1:]) == values[1:]


def test_single_chain_pairs_use_vectorized_chaining():
    single_chain = [[(1, 5), (9, 6), (10, 40)], [(0, 0), (128, 127)], [(3, 2)]]
    multi_chain = [[(1, 5), (2, 5)], [(0, 0), (128, 128)]]
    rows = [
        (9, n, [(a << 32) + b for a, b in matches])
        for n, matches in enumerate(multi_chain + single_chain)
    ]
    pairs = pa.record_batch(list(zip(*rows)), ["doc_id", "source_doc_id", "matches"])
    for size in (0, 2, 5):
        columns, remaining = passages._single_chain_sides(pairs[:size])
        actual = zip(*(pa.array(column).to_pylist() for column in columns))
        expected = [
            side for row in rows[2:size] for side in passages._chain_sides(*row)
        ]
        assert sorted(actual) == sorted(expected)
        assert remaining == pairs[: min(size, 2)]


def test_longest_passage_filter_drops_same_matches_as_sweep(table):
    schema = "doc_id bigint, first_word int, n_words int"
    grid = product((1, 2), range(4, 200), range(4), range(1, 5))
    rows = [(doc_id, 0, *fields) for doc_id, *fields in grid]
    matches_df = table(rows, passages._SEED_SCHEMA)
    longest = [(1, 30, 70)]
    uncovered_df = passages._drop_covered_by_longest(
        matches_df, table([*longest, (1, 120, 50)], schema), 7
    )
    assert collect_sorted_rows(uncovered_df) == collect_sorted_rows(
        passages._drop_covered_matches(matches_df, table(longest, schema), 7)
    )


def test_extending_few_chains_skips_unrelated_documents(table, monkeypatch):
    input_counts = []
    original_excerpts = passages._excerpts

    def spy_excerpts(sides, texts, *args):
        input_counts.append(texts.count())
        return original_excerpts(sides, texts, *args)

    monkeypatch.setattr(passages, "_excerpts", spy_excerpts)
    docs = table(
        [(n, " ".join(make_words(n // 2, 300))) for n in range(20)], DOCS_SCHEMA
    )
    result_df = passages._passages_along(
        table([(1, 9, 0, 9)], passages._MATCH_SCHEMA), 4, docs, 50, 0.8
    )
    assert collect_sorted_rows(
        passages._drop_nested_passages(result_df), "doc_id", "n_words"
    ) == [(1, 300)]
    assert input_counts == [2, 2]


@pytest.mark.parametrize("limit", [0, 100])
def test_texts_and_seeds_are_shuffled_only_above_broadcast_limit(
    table, monkeypatch, limit
):
    monkeypatch.setattr(passages, "FEW_STRETCHES", limit)
    monkeypatch.setattr(passages, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(passages, "max_group_rows", lambda spark: 1)
    docs = table([(1, "a b c d e"), (2, "x y b c d e")], DOCS_SCHEMA)
    bounds_df = table([(1, 0, 2), (2, 1, 3)], "doc_id bigint, first int, last int")
    seeds_df = passages._dense_seeds(bounds_df, docs, 3, 3)
    assert (
        "SortMergeJoin" in seeds_df._jdf.queryExecution().executedPlan().toString()
    ) == (not limit)
    actual = collect_sorted_rows(
        passages._shared_seeds(seeds_df), "doc_id", "position", "source_doc_id"
    )
    assert actual == [(1, 1, 1), (1, 2, 1), (2, 2, 1), (2, 3, 1)]


def test_seed_repeated_in_source_extends_previous_match():
    def pack_seeds(*seeds):
        return np.array(list(seeds), spans._SEED_DTYPE).tobytes()

    doc_seeds = pack_seeds((0, 1), (1, 2), (2, 3), (20, 7), (50, 4))
    source_seeds = pack_seeds(
        (0, 7), (5, 1), (6, 2), (7, 3), (19, 7), (26, 7), (40, 7), (56, 4)
    )
    matches = spans.common_seeds(
        9, [100], doc_seeds, {"doc_id": 3, "position": 0, "seeds": source_seeds}, 46, 36
    )
    assert list(matches) == [
        (9, 100, 3, 5),
        (9, 102, 3, 7),
        (9, 120, 3, 26),
        (9, 150, 3, 56),
    ]
