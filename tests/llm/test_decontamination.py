"""Test containment search against a brute-force comparison of all document-item pairs."""

import random
import re

import pytest

from peerrank.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    get_physical_plan,
    make_words,
    make_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def expected_containment_pairs(docs, items):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}

    shingled_items = [(item_id, get_shingles(text)) for item_id, text in items]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]


@pytest.mark.parametrize("index_chars", [1 << 20, 9000])
def test_finds_exactly_the_pairs_at_or_above_threshold(table, index_chars):
    rng = random.Random(1)
    items = [
        (n, make_text(n, rng.choice([5, 9, 14, 19, 37, 60, 300]))) for n in range(40)
    ]
    docs = []
    for doc_id in range(400):
        leaked_words = rng.choice(items)[1].split()
        leaked_words = leaked_words[
            : len(leaked_words) - rng.randint(0, len(leaked_words) // 4)
        ]
        if doc_id % 3 == 0:
            leaked_words.insert(len(leaked_words) // 2, make_text(-doc_id - 2000, 400))
        filler = make_words(1000 + doc_id, 30_000 if doc_id == 1 else 40)
        docs.append((doc_id, " ".join([*filler[:-9], *leaked_words, *filler[-9:]])))
    expected = expected_containment_pairs(docs, items)
    assert (
        any(5 * shared == 4 * size for *_, shared, size in expected)
        and len(expected) < 350
    )

    result_df = find_contamination(
        table(docs, DOCS_SCHEMA), table(items, ITEMS_SCHEMA), index_chars=index_chars
    )
    assert collect_sorted_rows(result_df.drop("containment")) == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_documents_and_items(table):
    question = "What is the capital of Zébra Land?"
    items = [(1, question), (1, question), (None, "two words"), (3, None), (4, "?!")]
    items = with_conflicting_columns(table(items, ITEMS_SCHEMA))
    reformatted = "Q: “WHAT is the capital—of ZÉBRA\nland”"
    rows = [
        (1, reformatted),
        (1, reformatted),
        (None, "just Two words"),
        (2, "words two"),
        (3, None),
        (4, "?!"),
    ]
    docs = with_conflicting_columns(table(rows, DOCS_SCHEMA))
    actual = collect_sorted_rows(find_contamination(docs, items))
    assert actual == [(None, None, 1, 1, 1.0), (1, 1, 3, 3, 1.0), (1, 1, 3, 3, 1.0)]

    clean_df = drop_contaminated(docs, items, index_chars=10)
    assert (
        clean_df.columns == docs.columns
        and collect_sorted_rows(clean_df, "doc_id", "text") == rows[3:]
    )
    assert drop_contaminated(docs, table([], ITEMS_SCHEMA)).count() == len(rows)
    assert find_contamination(table([], DOCS_SCHEMA), items).isEmpty()
