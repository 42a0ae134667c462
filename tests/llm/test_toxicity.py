"""Test the CRF against exhaustive enumeration, and the toxicity tagger on held-out documents."""

import random
from itertools import product

import numpy as np
import pytest

from peerrank.llm import crf
from peerrank.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_words,
    make_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults: two fixed words and a stem that takes any suffix.
INSULTS, STEM = ("grobnak", "fluxwit"), "snarg"


def document(doc_id):
    """Build a synthetic (doc_id, text) row that is toxic when `doc_id` is a multiple of 5."""
    rng = random.Random(doc_id)
    words = make_words(doc_id, 80)
    for _ in range(2 * (doc_id % 5 == 0)):
        insult = rng.choice([*INSULTS, STEM + rng.choice(words)])
        words.insert(rng.randrange(len(words)), insult)
    return doc_id, " ".join(words)


@pytest.fixture(scope="module")
def model(table):
    # Near-duplicates of one toxic text; its benign words must not be learned as toxicity signals.
    near_duplicates = [
        (5 * n, f"{make_text(-1, 80)} quaint grobnak {n}") for n in range(1000, 1040)
    ]
    rows = [*map(document, range(400)), *near_duplicates]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [(None, 1), (1, None), (0, 0), (0, 1), (-1, 0), (99_999, 1)]
    docs = table([*rows, rows[0], (-1, None), (None, "nameless")], DOCS_SCHEMA)
    return train_toxicity(
        with_conflicting_columns(docs),
        with_conflicting_columns(table(labels, LABELS_SCHEMA)),
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 6.0])
def test_forward_backward_matches_exhaustive_enumeration(coupling):
    scores = np.random.default_rng(1).normal(-coupling, 2, 11)
    linked = ~np.isin(np.arange(11), [0, 4, 10])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    pair_counts = (tag_sequences[:, :-1] * tag_sequences[:, 1:]) @ linked[:-1]
    weights = np.exp(tag_sequences @ scores + coupling * pair_counts)

    posterior = crf.Posterior.of(scores, coupling, linked)
    assert posterior.log_partition() == pytest.approx(np.log(weights.sum()))
    assert posterior.marginals() == pytest.approx(
        weights @ tag_sequences / weights.sum()
    )
    assert posterior.expected_pairs() == pytest.approx(
        weights @ pair_counts / weights.sum()
    )


def test_crf_learns_tags_that_depend_on_adjacent_words():
    benign, mild, severe = 0, 1, 2
    word_ids = np.tile([benign, mild, severe, benign, mild, benign], 50)
    tags = np.tile([0, 1, 1, 0, 0, 0], 50) == 1
    linked = np.arange(300) % 6 != 5
    weights, bias, coupling = crf.fit(
        np.arange(3)[None], word_ids, tags, linked, penalty=0.1
    )
    marginals = crf.Posterior.of(weights[word_ids] + bias, coupling, linked).marginals()
    assert np.abs(marginals - tags).max() < 0.1


def test_classifies_held_out_documents(table, model):
    scored_df = score_toxicity(
        table(list(map(document, range(500, 800))), DOCS_SCHEMA), model
    )
    assert collect_sorted_rows(scored_df.filter("score >= 0.5"), "doc_id") == [
        (n,) for n in range(500, 800, 5)
    ]


def test_spans_and_scores_for_edge_case_rows(table, model):
    long_text = make_text(7, 200_000)
    rows = [
        (1, None),
        (2, "…"),
        (3, "quaint"),
        (4, long_text),
        (5, f"{long_text} grobnak"),
        (6, "fluxwit"),
    ]
    rows += [(None, "sé 😀 Grobnak, FLUXWIT! kalo mi snargify")] * 2
    docs = with_conflicting_columns(table(rows, DOCS_SCHEMA))
    scored_rows = score_toxicity(docs.coalesce(1), model).collect()
    spans = [
        [text[s.start : s.end] for s in row.spans]
        for (_, text), row in zip(rows, scored_rows)
    ]
    assert (
        spans
        == [[]] * 4
        + [["grobnak"], ["fluxwit"]]
        + [["Grobnak, FLUXWIT", "snargify"]] * 2
    )
    assert [row.score for row in scored_rows[:2]] == [0, 0]
    assert all(
        0.5 <= prediction.score <= 1
        for row in scored_rows[4:]
        for prediction in (row, *row.spans)
    )
    assert scored_rows[-1].score > scored_rows[5].score

    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(1,), (2,), (3,), (4,)]
    assert score_toxicity(table([], DOCS_SCHEMA), model).isEmpty()


def test_all_scores_are_zero_without_toxic_labels(table):
    docs = table(list(map(document, range(5))), DOCS_SCHEMA)
    model = train_toxicity(docs, table([(1, 0)], LABELS_SCHEMA))
    assert collect_sorted_rows(score_toxicity(docs, model), "score") == [(0.0,)] * 5
