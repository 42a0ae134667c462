"""Tests for text processing, using synthetic filings, documents and lexicons."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pytest import approx

from peerrank.sources.landed import SCHEMAS
from peerrank.text import documents, lexicon, terms
from peerrank.text.cleaning import clean_documents
from peerrank.text.full_rules import score_with_full_rules
from peerrank.text.sentiment import sentiment_label_expr, score_sentiment
from tests.helpers import collect_sorted_rows

VALENCES = {
    "good": 1.9,
    "bad": -2.5,
    "meh": 0.1,
    "kind": 2.4,
    "bomb": -2.2,
    ":)": 2.0,
    "no": -1.2,
}
BOOSTS = {"very": 0.293, "barely": -0.293, "quite": None, "hardly": -0.293}
NEGATORS = ("not", "never", "no", "hardly")
LISTINGS_SCHEMA = "ticker string, pos int, cik string, items string, accession string, primary_document string"


@pytest.fixture(scope="module")
def lexicon_terms(table):
    rows = [(term, "valence", weight) for term, weight in VALENCES.items()]
    rows += [(term, "booster", weight) for term, weight in BOOSTS.items()]
    rows += [(term, "negator", None) for term in NEGATORS]
    rows += [
        ("beat", "valence", -1.0),
        ("void", "valence", None),
        ("vast", "valence", math.inf),
    ]
    return table([*rows, ("the", "stop", None)], SCHEMAS["lexicon_terms"])


@pytest.fixture(scope="module")
def traits(lexicon_terms):
    return lexicon.word_traits(lexicon_terms)


@pytest.fixture
def texts(table):
    return lambda items: table(list(enumerate(items)), "id int, text string")


def approx_normalized_score(valence_sum):
    return approx(valence_sum / math.sqrt(valence_sum**2 + 15), abs=5.001e-5)


def clean_bodies(table, bodies, **options):
    rows = [("a", pos, "name", None, None, body) for pos, body in enumerate(bodies)]
    cleaned_df = clean_documents(
        table(rows * 2, SCHEMAS["filing_documents"]), **options
    )
    return [text for _, text in collect_sorted_rows(cleaned_df, "pos", "clean_text")]


def test_cleaning_strips_markup_and_boilerplate(table):
    cases = {
        "<p>Pursuant to Section 13, R&amp;D beat!</p>": "r d beat",
        "SIGNATURES": "es",
        "a&lt;b&gt;c &amp;lt;d&amp;gt;": "a c lt d gt",
        "<script>var x</script><br\n/>y <> z < w": "var x y z w",
        "a <b <c> d": "a d",
        "Form 8-K_x/A and platform 10é ends": "a and plat ends",
        "Officer&apos;s Certificate, officer’s certificate": "officer s certificate",
        "forward<looking statements forward\nlooking statement": "s forward looking statement",
        "safe  harbor safe&nbsp;harbor safe<i>harbor": "safe harbor safe harbor",
        "section ٣ caf&eacute; İ K": "caf k",
        "123 <hr>": "",
        "": "",
    }
    assert clean_bodies(table, [*cases, None]) == list(cases.values())


def test_body_is_cleaned_before_truncation(table):
    body = "<i>1</i>" * 5000 + "late words follow"
    assert clean_bodies(table, [body], max_chars=5) == ["late "]
    assert clean_bodies(table, ["word " * 5000], max_chars=None) == [
        " ".join(["word"] * 5000)
    ]


def test_cleaning_handles_long_run_of_unclosed_tags(table):
    assert clean_bodies(table, ["<b>start" + "<" * 1_000_000 + "end"]) == ["start end"]


def test_latest_cache_entry_is_used_even_if_null_or_empty(table):
    cache_rows = [
        (2, " a\t", None),
        (1, "a", "old"),
        (3, "A", ""),
        (4, "\n ", "nameless"),
    ]
    latest_df = documents.get_latest_texts(
        table(cache_rows, SCHEMAS["filing_text_cache"]), n="count(*)"
    )
    assert collect_sorted_rows(latest_df) == [("A", "", 1), ("a", None, 2)]


def test_joint_filing_uses_path_from_smallest_ticker(table):
    listings = [
        ("b", 0, "02", "", "1-1", "b.htm"),
        ("Z", 7, "01", "", "1-1", "z.htm"),
        ("A", 0, "03", "", "1-1", ""),
        ("A", 1, "03", "", "", "x.htm"),
        ("A", 2, "03", "", "cached", "x.htm"),
    ]
    cache_df = table([(1, " cached", None)], SCHEMAS["filing_text_cache"])
    assert collect_sorted_rows(
        documents.uncached_filings(table(listings, LISTINGS_SCHEMA), cache_df)
    ) == [("1-1", "01", "z.htm", "1/11/z.htm", "1/11/11-index.json")]


def test_resolve_documents_falls_back_to_first_main_index_entry_only(table):
    document_rows = [
        ("primary", 0, "other", "8-K", "1", "entry"),
        ("primary", 2, "main", None, None, "later"),
        ("primary", 1, "main", None, None, ""),
        ("index", 0, "main", None, None, None),
        ("index", 1, "annex", "EX-99.1", "2", "annex"),
        ("index", 2, "renamed", "8-K/A", None, "entry"),
        ("blocked", 0, "renamed", None, "1", None),
        ("blocked", 1, "second", "8-K", None, "never tried"),
    ]
    requested_filings = [
        (accession, "main") for accession in ("primary", "index", "blocked", "absent")
    ]
    resolved_df = documents.resolve_documents(
        table(requested_filings, "accession string, primary_document string"),
        table(document_rows * 2, SCHEMAS["filing_documents"]),
    )
    assert collect_sorted_rows(resolved_df) == [
        ("absent", "none", None, None),
        ("blocked", "none", None, None),
        ("index", "index", "renamed", "entry"),
        ("primary", "primary", "main", ""),
    ]


def test_filings_without_text_fall_back_to_item_descriptions(table):
    listings = [
        ("2.02", "full"),
        (" 5.02,9.01,\t2.02,5.02", "empty"),
        ("2.020,7.01", ""),
        ("", "x"),
    ]
    filings_df = table(
        [("A", i, "1", *filing, "") for i, filing in enumerate(listings)],
        LISTINGS_SCHEMA,
    )
    cache_df = table(
        [("full", "own words"), ("empty", "")], "accession string, cached_text string"
    )
    phrases = documents.item_phrases(
        table(
            [("2.02", "results"), ("5.02", "board"), ("7.01", "")],
            SCHEMAS["item_descriptions"],
        )
    )
    score_text_df = documents.with_score_text(filings_df, cache_df, phrases)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            score_text_df, "pos", "score_source", "score_text"
        )
    ] == [
        ("text", "own words"),
        ("items", "board results board"),
        ("items", "company filing announcement"),
        ("items", "company filing announcement"),
    ]
    assert collect_sorted_rows(documents.text_coverage(score_text_df)) == [
        (4, 1, 3, 0.25, False)
    ]
    assert collect_sorted_rows(documents.text_coverage(score_text_df.limit(0))) == [
        (0, 0, 0, None, False)
    ]


def test_finance_terms_override_base_lexicon(lexicon_terms):
    merged = {
        row.term: row[1:] for row in lexicon.merge_lexicon(lexicon_terms).collect()
    }
    assert merged.keys() == VALENCES.keys() | lexicon.FINANCE_VALENCES.keys()
    assert (merged["beat"], merged["good"]) == ((3, "finance"), (1.9, "base"))
    assert len(lexicon.FINANCE_VALENCES) == 40


def test_sentiment_matches_known_scores(texts, traits):
    cases = {
        " beat ": 0,
        "sales beat": 0.6124,
        "did NOT beat": -0.4973,
        "not a b c d beat": -0.4973,
        "nothing rated here": 0,
        "": 0,
        None: 0,
    }
    scores = collect_sorted_rows(
        score_sentiment(texts(cases), traits, "text"), "id", "sentiment_score"
    )
    assert [score for _, score in scores] == list(cases.values())


def reference_valence_sum(text):
    words = [word for word in text.split() if len(word) > 1]
    total = 0.0
    for pos, word in enumerate(words):
        if word not in VALENCES:
            continue
        valence = VALENCES[word]
        for prev_word, damping in zip(reversed(words[:pos]), (1, 0.95, 0.9)):
            if prev_word not in VALENCES:
                valence += (
                    (-1 if valence < 0 else 1) * (BOOSTS.get(prev_word) or 0) * damping
                )
                valence *= -0.74 if prev_word in NEGATORS else 1
        total += valence * (
            1 if "but" not in words else 0.5 if pos < words.index("but") else 1.5
        )
    return total


@pytest.mark.parametrize("limit", [lexicon.MAX_BROADCAST_WORDS, 0])
def test_sentiment_matches_reference_implementation(
    texts, lexicon_terms, monkeypatch, limit
):
    monkeypatch.setattr(lexicon, "MAX_BROADCAST_WORDS", limit)
    rng = random.Random(2)
    vocabulary = [*VALENCES, *BOOSTS, *NEGATORS, "but", "x", "plain", "void"]
    samples = [
        " ".join(rng.choices(vocabulary, k=rng.randint(3, 25))) for _ in range(500)
    ]
    scored_df = score_sentiment(
        texts(samples), lexicon.word_traits(lexicon_terms), "text"
    )
    assert [
        score for _, score in collect_sorted_rows(scored_df, "id", "sentiment_score")
    ] == [approx_normalized_score(reference_valence_sum(sample)) for sample in samples]


def test_neutral_label_bounds_are_inclusive(table):
    scores_df = table([(-0.0501,), (-0.05,), (0.05,), (0.0501,)], "s double")
    labels = [
        row[1]
        for row in collect_sorted_rows(
            scores_df.selectExpr("s", sentiment_label_expr("s"))
        )
    ]
    assert labels == ["negative", "neutral", "neutral", "positive"]


def test_full_rules_match_basic_rules_on_plain_text(texts, traits):
    rng = random.Random(4)
    vocabulary = [*VALENCES, *BOOSTS, *NEGATORS, "but", "x", "plain"]
    samples = [
        " ".join(rng.choices(vocabulary, k=rng.randint(3, 25))) for _ in range(300)
    ]
    scored_df = score_with_full_rules(texts(samples), traits, "text")
    assert [
        score for _, score in collect_sorted_rows(scored_df, "id", "sentiment_score")
    ] == [approx_normalized_score(reference_valence_sum(sample)) for sample in samples]


def test_full_rules_match_known_scores(texts, traits):
    expected_sums = {
        "sales were (good).": 1.9,
        "sales were GOOD": 1.9 + 0.733,
        "SALES WERE GOOD": 1.9,
        "sales were VERY BAD": -2.5 - 0.733 - 0.293 - 0.733,
        "sales were good!!": 1.9 + 2 * 0.292,
        "sales were bad!!!!!!": -2.5 - 4 * 0.292,
        "were sales good?": 1.9,
        "were sales good???": 1.9 + 3 * 0.18,
        "were sales good????": 1.9 + 0.96,
        "what a quarter!!!": 0,
        "sales rose :)": 2.0,
        "sales weren't good": 1.9 * -0.74,
        "never so good": 1.9 * 1.5,
        "never this very good": (1.9 + 0.293) * 1.25,
        "the least good": 1.9 * -0.74,
        "at least good": 1.9,
        "it was kind of good": 1.9 - 0.293,
        "staff were kind": 2.4,
        "our product is the bomb": 3.0,
        "sales look good, yeah right": 1.9,
        "oh well, yeah right, good": -2.0,
        "good sales, BUT bad costs": 1.9 * 0.5 - 2.5 * 1.5,
        "good": 0,
        None: 0,
    }
    scored_df = score_with_full_rules(texts(expected_sums), traits, "text")
    rows_by_text = dict(zip(expected_sums, collect_sorted_rows(scored_df)))
    assert {text: row[1] for text, row in rows_by_text.items()} == {
        text: approx_normalized_score(total) for text, total in expected_sums.items()
    }
    assert rows_by_text["sales were (good)."][2:] == ("positive", 0.592, 0.408, 0)
    assert rows_by_text["what a quarter!!!"][2:] == ("neutral", 0, 1, 0)
    assert rows_by_text[None][2:] == ("neutral", 0, 0, 0)


def test_term_counts_match_python_counter(texts):
    rng = random.Random(6)
    vocabulary = ["aa", "bb", "cc", "the", "x", ""]
    samples = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 12))) for _ in range(200)
    ]
    expected = []
    for doc_id, sample in enumerate(samples):
        words = [word for word in sample.split() if len(word) > 1 and word != "the"]
        counts = Counter([*words, *map(" ".join, pairwise(words))])
        expected += [(doc_id, term, tf) for term, tf in counts.items()]
    term_counts_df = terms.count_terms(texts([*samples, None]), "text", ["the"])
    assert collect_sorted_rows(terms.explode_terms(term_counts_df)) == sorted(expected)


def test_vocabulary_bounds_are_inclusive_and_ties_break_alphabetically(table):
    doc_freqs = {"rare": 2, "bb": 3, "aa": 3, "edge": 17, "everywhere": 18}
    rows = [
        (i, [(term, 1) for term, n in doc_freqs.items() if i < n]) for i in range(20)
    ]
    term_counts_df = table(
        rows, "id int, terms array<struct<term: string, tf: bigint>>"
    )
    assert collect_sorted_rows(terms.build_vocabulary(term_counts_df, 20, size=2)) == [
        ("aa", 3, 3, approx(math.log(21 / 4) + 1)),
        ("edge", 17, 17, approx(math.log(21 / 18) + 1)),
    ]
