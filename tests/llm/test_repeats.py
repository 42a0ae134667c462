"""Test the passage search prefilters, using synthetic text."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa

from peerrank.llm import passages, repeats
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import DOCS_SCHEMA, make_words, make_text


def get_word_marks(words):
    return repeats._hash_words(pa.array([" ".join(words)]))[0].as_py()


def test_keeps_exactly_the_seeds_occurring_at_least_twice(table):
    doc_words = [
        [*make_words(1, 9), *make_words(10 + n, 40), *make_words(99 + n // 2, 9)]
        for n in range(30)
    ]
    rows = list(enumerate(map(" ".join, doc_words)))
    docs = table([*rows, (30, None), (31, "")], DOCS_SCHEMA).repartition(3)
    all_seeds = collect_sorted_rows(
        docs.select("doc_id", passages._explode_seeds(4, 4))
    )
    counts = Counter(row[1] for row in all_seeds)
    compute_minimizers = partial(passages._compute_minimizers, seed_words=4, window=4)
    repeated_seeds = collect_sorted_rows(
        repeats.find_repeated_seeds(docs, compute_minimizers, passages._SEED_SCHEMA)
    )
    assert repeated_seeds == [row for row in all_seeds if counts[row[1]] > 1]
    assert 30 < len(repeated_seeds) < len(all_seeds) / 2


def test_hot_seed_is_distributed_across_all_buckets():
    buckets = repeats._bucket_seeds(pa.table({"seed": np.full(802, -5)}), n_buckets=8)
    assert sorted(map(len, buckets["seed"].to_pylist())) == [100] * 7 + [102]


def test_word_hashes_are_correct_across_block_boundaries(table):
    words = make_words(1, 2 * repeats.BLOCK_WORDS)
    docs = table([(0, "ends"), (1, "\n  ".join(words)), (2, None)], DOCS_SCHEMA)
    starts = [0, repeats.BLOCK_WORDS - 1, repeats.BLOCK_WORDS, len(words) - 3]
    size = repeats.MAX_MARKED_WORDS
    spans = [(1, start, size) for start in starts] + [(1, 1, size + 1)]
    hashed_df = repeats.with_word_hashes(
        table(spans, "owner bigint, start int, n_words int"), docs
    )
    expected = {start: get_word_marks(words[start : start + size]) for start in starts}
    assert dict(hashed_df.select("start", "marks").collect()) == expected | {1: None}


def test_alignment_prefilter_has_no_false_negatives():
    rng, outcomes = random.Random(0), Counter()
    for trial in range(600):
        source, edit_rate, min_identity = (
            make_words(trial, 104),
            rng.random(),
            rng.choice([0.7, 0.8, 0.9]),
        )
        edited = [
            rng.choice([["x"], [], ["x", w]]) if rng.random() < edit_rate else [w]
            for w in source
        ]
        prefix, suffix = sum(edited[:50], [])[-50:], sum(
            edited[54 : rng.randint(70, 104)], []
        )
        prefix = prefix if trial % 2 else []
        copy = [*prefix, *source[50:54], *suffix[:50]]
        sides = [
            {
                "owner": n,
                "seeds": np.int32(pos).tobytes(),
                "offset": 0,
                "excerpt": " ".join(words),
            }
            for n, (words, pos) in enumerate([(source, 50), (copy, len(prefix))])
        ]
        has_row = any(
            passages._align_passages(len(prefix), sides, 4, 50, min_identity, margin=50)
        )
        outcomes[
            has_row,
            repeats.may_align(
                get_word_marks(source), get_word_marks(copy), 30, min_identity
            ),
        ] += 1
    assert outcomes[True, False] == 0
    assert min(outcomes[True, True], outcomes[False, False]) > 50


def test_text_is_not_fetched_for_spurious_match(table, monkeypatch):
    fetched_ids = set()
    original_excerpts = passages._excerpts

    def spy_excerpts(sides, *args, **kwargs):
        assert all(
            sides.sparkSession.conf.get(key) == "true"
            for key in passages._SHUFFLE_CLEANUP_CONF
        )
        fetched_ids.update(row.owner for row in sides.select("owner").collect())
        return original_excerpts(sides, *args, **kwargs)

    monkeypatch.setattr(passages, "_excerpts", spy_excerpts)
    shared_parts = [make_text(1, 8)] * 2 + [make_text(2, 60)] * 2
    rows = [
        (n, f"{make_text(10 + n, 70)} {part}") for n, part in enumerate(shared_parts)
    ]
    result_df = passages.find_repeated_passages(table(rows, DOCS_SCHEMA))
    assert collect_sorted_rows(result_df, "doc_id", "source_doc_id") == [(3, 2)]
    assert fetched_ids == {2, 3}


def test_batch_prefilter_matches_scalar_prefilter():
    rng = random.Random(1)
    samples = [
        bytes(rng.choices([0, 1, 7, 128, 255], k=rng.randrange(30))) for _ in range(200)
    ]
    hashes = [None, b"a", *samples[:100]]
    source_hashes = [b"", None, *samples[100:]]
    expected = [
        repeats.may_align(*pair, 12, 0.8) for pair in zip(hashes, source_hashes)
    ]
    assert (
        repeats.may_align_batch(
            pa.array(hashes), pa.array(source_hashes), 12, 0.8
        ).tolist()
        == expected
    )
    assert 20 < sum(expected) < 80


def test_single_match_pairs_use_vectorized_chaining():
    single_match = [(5, 1, [(7 << 32) + 300]), (6, 2, [0])]
    multi_match = [(5, 2, [(1 << 32) + 1, (9 << 32) + 9])]
    for fast_path_pairs in (single_match, []):
        pairs = pa.record_batch(
            list(zip(*multi_match, *fast_path_pairs)),
            ["doc_id", "source_doc_id", "matches"],
        )
        columns, remaining = passages._single_match_sides(pairs)
        actual = zip(*(pa.array(column).to_pylist() for column in columns))
        assert sorted(actual) == sorted(
            row for pair in fast_path_pairs for row in passages._chain_sides(*pair)
        )
        assert [tuple(row.values()) for row in remaining.to_pylist()] == multi_match


def test_seeding_processes_text_in_bounded_batches(table):
    def compute_seeds(texts):
        if texts.nbytes > 300_000:
            raise MemoryError(f"{texts.nbytes} bytes at once")
        return passages._compute_minimizers(texts, seed_words=4, window=4)

    docs = table(
        [(n, f"{'x' * 10_000} {make_text(1, 9)}") for n in range(100)], DOCS_SCHEMA
    ).coalesce(1)
    seeds_df = repeats.find_repeated_seeds(docs, compute_seeds, passages._SEED_SCHEMA)
    assert seeds_df.select("doc_id").distinct().count() == 100
