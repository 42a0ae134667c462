"""Test chaining, alignment and repeated passage detection."""

import random
from itertools import pairwise

import pytest

from peerrank.llm.chaining import GAP_COST, Alignment, align_chain, collinear_chains
from peerrank.llm.passages import (
    _drop_nested_passages,
    _passages_along,
    remove_passages,
    find_repeated_passages,
)
from peerrank.runtime import MAX_GROUP_ROWS_SETTING, materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_words,
    make_text,
    with_conflicting_columns,
)


def edit_distance(words, source_words):
    row = list(range(len(source_words) + 1))
    for word in words:
        prev_row, row = row, [row[0] + 1]
        for i, source_word in enumerate(source_words):
            row.append(
                min(
                    prev_row[i] + (word != source_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def wrap_in_filler_text(word_lists):
    """Return one text per word list, padded on both sides with unique filler."""
    return [
        " ".join([*make_words(10_000 + n, 70), *words, *make_words(20_000 + n, 70)])
        for n, words in enumerate(word_lists)
    ]


def with_typos(words, positions):
    return [f"typo{n}" if n in positions else word for n, word in enumerate(words)]


@pytest.mark.parametrize("seed", range(5))
def test_best_chain_score_matches_quadratic_dynamic_programming(seed):
    rng = random.Random(seed)
    matches = [(x, rng.randrange(2000)) for x in sorted(rng.sample(range(2000), 200))]
    best_scores = {}
    for x, y in matches:
        predecessor_scores = [
            s - GAP_COST * (x - a + y - b) for (a, b), s in best_scores.items() if b < y
        ]
        best_scores[x, y] = 1 + max([0, *predecessor_scores])

    chains = list(collinear_chains(matches))
    score = len(chains[0]) - GAP_COST * (sum(chains[0][-1]) - sum(chains[0][0]))
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(match for chain in chains for match in chain) == matches
    assert all(
        a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
    )


def test_alignment_counts_edits_in_gaps_and_beyond_outer_seeds():
    source = make_words(1, 120)
    words = [
        *source[:10],
        "new",
        *source[11:50],
        *source[52:100],
        "two",
        "more",
        *source[100:],
    ]
    alignments = align_chain(
        words, source, [(20, 20), (25, 25), (40, 3), (70, 72)], 8, 0.8
    )
    assert alignments == [Alignment(0, 120, 0, 120, edit_distance(words, source))]


def test_exact_and_edited_passages_are_traced_to_earliest_source(table, configure):
    configure(MAX_GROUP_ROWS_SETTING, "10")
    common, second, short, long = (make_text(-n, n) for n in (50, 60, 49, 200))
    edited = " ".join(
        "typo" if n % 40 == 20 else word for n, word in enumerate(long.split())
    )
    passages_by_doc = {
        0: [common, second, short, long],
        1: [edited],
        2: [short],
        3: [common, second],
        4: [],
        **{doc_id: [common] for doc_id in range(5, 45)},
    }
    texts = {}
    for doc_id, passages in passages_by_doc.items():
        size = 40_000 if doc_id == 44 else 100
        fillers = [
            make_text(1000 + 10 * doc_id + n, size) for n in range(len(passages) + 1)
        ]
        texts[doc_id] = "\n".join(
            part for pair in zip(fillers, [*passages, ""]) for part in pair
        )

    results = (
        find_repeated_passages(table(list(texts.items()), DOCS_SCHEMA))
        .sort("doc_id", "start")
        .collect()
    )
    assert {row.source_doc_id for row in results} == {0}
    assert [
        (
            r.doc_id,
            texts[r.doc_id][r.start : r.end],
            texts[0][r.source_start : r.source_end],
        )
        for r in results
    ] == [
        (1, edited, long),
        (3, common, common),
        (3, second, second),
        *((doc_id, common, common) for doc_id in range(5, 45)),
    ]
    assert [row.identity for row in results] == [1 - 5 / 200] + [1] * 42


def test_finds_exact_passage_despite_earlier_fragments(table):
    words = make_words(1, 50)
    passage = " ".join(words)
    parts = [" ".join(words[:49]), " ".join(words[1:]), passage, passage]
    texts = [
        f"{make_text(10 + n, 70)} {part} {make_text(20 + n, 70)}"
        for n, part in enumerate(parts)
    ]
    (result,) = find_repeated_passages(
        table(list(enumerate(texts)), DOCS_SCHEMA)
    ).collect()
    assert (result.doc_id, result.source_doc_id) == (3, 2)
    assert texts[3][result.start : result.end] == passage
    assert texts[2][result.source_start : result.source_end] == passage


@pytest.mark.parametrize(("size", "fragment"), [(60, 45), (50, 49)])
def test_finds_edited_passage_despite_earlier_fragments(table, size, fragment):
    words = make_words(1, size)
    copies = [with_typos(words, [position]) for position in range(20, 31)]
    texts = wrap_in_filler_text(
        [words[:fragment], words[-fragment:]] * 2 + [words, *copies]
    )
    results = (
        find_repeated_passages(table(list(enumerate(texts)), DOCS_SCHEMA))
        .sort("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.source_doc_id) for row in results] == [
        (n, 4) for n in range(5, 16)
    ]
    assert [texts[row.doc_id][row.start : row.end].split() for row in results] == copies
    assert {row.identity for row in results} == {1 - 1 / size}


def test_every_brute_force_repeat_overlaps_a_detected_passage(table):
    rng = random.Random(0)
    word_pool = [*make_words(1, 400), *["la", "di"] * 40, *make_words(2, 400)]
    texts = []
    for doc_id in range(150):
        texts.append([])
        for part in range(3):
            start, size = rng.randrange(len(word_pool)), rng.randrange(
                30, 50 if doc_id < 60 else 62
            )
            texts[-1] += [
                *make_words(100 + 3 * doc_id + part, 20 * part),
                *word_pool[start : start + size],
            ]
    first_doc_by_ngram, repeats = {}, []
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                char_offsets = (
                    len(" ".join(words[:end])) for end in (start, start + 50)
                )
                repeats.append((doc_id, *char_offsets))

    docs = table(
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)], DOCS_SCHEMA
    )
    results = find_repeated_passages(docs).collect()
    assert len(repeats) > 100
    for doc_id, start, end in repeats:
        assert any(
            row.doc_id == doc_id and row.start < end and start < row.end
            for row in results
        )
    for row in results:
        passage_words = " ".join(texts[row.doc_id])[row.start : row.end].split()
        source_words = " ".join(texts[row.source_doc_id])[
            row.source_start : row.source_end
        ].split()
        assert len(passage_words) == row.n_words >= 50
        assert edit_distance(passage_words, source_words) <= 0.2 * max(
            len(passage_words), len(source_words)
        )


def test_short_heavily_edited_passages_match_brute_force(table):
    rng, parts = random.Random(0), []
    for trial in range(200):
        source = make_words(trial, rng.randint(50, 100))
        interior = range(2, len(source) - 2)
        step = rng.choice([5, 6, 7, 10, 20])
        edit_positions = (
            rng.sample(interior, len(source) // step)
            if trial % 2
            else interior[2::step]
        )
        copy = list(source)
        for position in sorted(edit_positions, reverse=True):
            copy[position : position + 1] = rng.choice(
                [["typo"], [], ["typo", copy[position]]]
            )
        identity = 1 - edit_distance(copy, source) / max(len(copy), len(source))
        if len(copy) >= 50 and identity >= 0.8:
            parts += [source, copy]

    texts = wrap_in_filler_text(parts)
    results = find_repeated_passages(
        table(list(enumerate(texts)), DOCS_SCHEMA)
    ).collect()
    assert len(parts) > 350
    pairs = {(row.doc_id, row.source_doc_id) for row in results}
    assert pairs == {(n + 1, n) for n in range(0, len(parts), 2)}
    for row in results:
        words = texts[row.doc_id][row.start : row.end].split()
        source_words = texts[row.source_doc_id][
            row.source_start : row.source_end
        ].split()
        assert len(words) == row.n_words >= 50
        assert (
            0.8
            <= row.identity
            <= 1
            - edit_distance(words, source_words) / max(len(words), len(source_words))
        )


def test_duplicate_starting_and_ending_in_common_lines_is_reported_in_full(table):
    flanks = [make_words(n, size) for n, size in enumerate([70, 80, 1000, 60])]
    lines = [
        flank[max(n, 0) : n + 30]
        for flank in flanks
        for n in range(-15, len(flank), 15)
    ]
    passages = [[*flanks[n], *make_words(50 + n, 60), *flanks[n + 1]] for n in (0, 2)]
    texts = wrap_in_filler_text([*lines, *passages, *passages])
    results = (
        find_repeated_passages(table(list(enumerate(texts)), DOCS_SCHEMA))
        .sort("doc_id")
        .collect()
    )
    assert [
        texts[row.doc_id][row.start : row.end].split() for row in results
    ] == passages
    assert [row.n_words for row in results] == [210, 1120]


def test_alignment_extends_single_seed_to_full_passage(table):
    words = make_words(1, 2000)
    docs = table(
        list(enumerate(wrap_in_filler_text([words, with_typos(words, [951, 1052])]))),
        DOCS_SCHEMA,
    )
    schema = "doc_id bigint, position int, source_doc_id bigint, source_position int"
    match_df = table([(1, 1070, 0, 1070)], schema)
    result_df = _drop_nested_passages(
        _passages_along(match_df, 4, docs, min_words=50, min_identity=0.8)
    )
    assert collect_sorted_rows(result_df, "n_words", "identity") == [(2000, 0.999)]


def test_remove_passages_preserves_first_occurrences_and_edge_case_rows(table):
    passage = make_text(1, 80)
    repetitive = " ".join(["la"] * 500)
    long = make_text(3, 40_000)
    doubled = f"{make_text(2, 60)} {make_text(2, 60)}"
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, passage),
        (4, doubled),
        (5, repetitive),
        (6, long),
    ]
    duplicate_rows = [(7, f"😀 before {passage} after")] * 2 + [
        (8, repetitive),
        (9, long),
    ]
    docs = with_conflicting_columns(table(rows + duplicate_rows, DOCS_SCHEMA))
    deduped_df = remove_passages(docs, materialize(find_repeated_passages(docs)))
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        *rows,
        (7, "😀 before  after"),
        (8, ""),
        (9, ""),
    ]


def test_empty_input_returns_no_passages(table):
    assert find_repeated_passages(table([], DOCS_SCHEMA)).isEmpty()
