"""Test which later source documents the passage search aligns against, using synthetic text."""

import pytest

from peerrank.llm import passages
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import DOCS_SCHEMA, make_words
from tests.llm.test_passages import wrap_in_filler_text, with_typos

MATCHES_SCHEMA = "doc_id bigint, first_word int, n_words int"


@pytest.fixture
def met(monkeypatch):
    """Record the document pairs chained on short seeds after the first search pass."""
    pairs = set()
    original_passages_along = passages._passages_along

    def spy_passages_along(matches, seed_words, *args, **kwargs):
        if seed_words == 4 and not kwargs.get("screened"):
            pairs.update(collect_sorted_rows(matches, "doc_id", "source_doc_id"))
        return original_passages_along(matches, seed_words, *args, **kwargs)

    monkeypatch.setattr(passages, "_passages_along", spy_passages_along)
    return pairs


def test_repeated_line_is_not_aligned_with_every_document_containing_it_once(
    table, met
):
    words = make_words(1, 120)
    variants = [with_typos(words, [position]) for position in range(60, 80)]
    texts = wrap_in_filler_text([words, *variants, words[20:62] * 6])
    result_df = passages.find_repeated_passages(
        table(list(enumerate(texts)), DOCS_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "doc_id", "source_doc_id") == [
        (n, 0) for n in range(1, 21)
    ]
    assert not met


def test_source_is_dropped_only_if_it_covers_no_new_words(table):
    passages_df = table(
        [(9, 0, 60), (9, 0, 60), (9, 5, 50), (9, 60, 50), (9, 111, 50)], MATCHES_SCHEMA
    )
    bounds_by_pair = {
        (9, 1): (0, 106),
        (9, 2): (60, 107),
        (9, 3): (80, 130),
        (8, 1): (0, 50),
    }
    rows = [
        (doc, pos, source, pos)
        for (doc, source), bounds in bounds_by_pair.items()
        for pos in bounds
    ]
    uncovered_df = passages._filter_uncovered_pairs(
        table(rows, passages._MATCH_SCHEMA), passages_df, seed_words=4
    )
    columns = "doc_id", "position", "source_doc_id", "source_position"
    assert collect_sorted_rows(uncovered_df, *columns) == sorted(rows[2:])
