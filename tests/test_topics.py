import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerrank.columns import N_TOPICS, TOPICS
from peerrank.text.svd import leading_eigenpairs
from peerrank.text.topics import TopicModel, fit_topics
from tests.helpers import assert_same_rows, collect_sorted_rows


def make_topic_texts(count):
    """Generate synthetic documents, each drawing most of its words from one of 20 topics."""
    rng = random.Random(9)
    topic_ids = rng.choices(range(20), weights=range(30, 10, -1), k=count)
    return [
        " ".join(
            f"w{topic_id if rng.random() < 0.8 else rng.randrange(20)}x{rng.randrange(6)}"
            for _ in range(rng.randint(10, 40))
        )
        for topic_id in topic_ids
    ]


def dense_tfidf(texts):
    term_counts = [
        Counter([*text.split(), *map(" ".join, pairwise(text.split()))])
        for text in texts
    ]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    vocabulary = sorted(
        term for term, n in doc_freqs.items() if 3 <= n <= 0.85 * len(texts)
    )
    tf = np.array([[counts[term] for term in vocabulary] for counts in term_counts])
    idf = np.log((1 + len(texts)) / (1 + np.count_nonzero(tf, axis=0))) + 1
    return vocabulary, normalize_rows((tf > 0) * (1 + np.log(np.maximum(tf, 1))) * idf)


def normalize_rows(matrix):
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def collect_topic_weights(topics_df):
    return np.array([row[1:] for row in collect_sorted_rows(topics_df, "id", *TOPICS)])


@pytest.fixture(scope="module")
def fit_on(table):
    def fit_texts(texts, **options):
        documents_df = table(list(enumerate(texts)), "id int, text string")
        return fit_topics(documents_df, "text", [], **options)

    return fit_texts


@pytest.fixture(scope="module")
def corpus():
    texts = make_topic_texts(400)
    return [*texts, texts[0], "unheard of"]


@pytest.fixture(scope="module")
def fit(fit_on, corpus):
    return fit_on(corpus)


def test_topics_match_dense_svd(fit, corpus):
    vocabulary, matrix = dense_tfidf(corpus)
    _, expected_values, expected_vectors = np.linalg.svd(matrix, full_matrices=False)
    actual_terms, loadings = zip(
        *collect_sorted_rows(fit.model.terms, "term", "loadings")
    )
    loadings = np.array(loadings)
    assert list(actual_terms) == vocabulary
    np.testing.assert_allclose(
        fit.singular_values, expected_values[:N_TOPICS], rtol=1e-4
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(N_TOPICS), atol=1e-9)
    np.testing.assert_allclose(loadings[:, 0], np.abs(expected_vectors[0]), atol=1e-3)
    assert (loadings.max(axis=0) >= -loadings.min(axis=0)).all()

    weights = collect_topic_weights(fit.document_topics())
    np.testing.assert_allclose(weights, normalize_rows(matrix @ loadings), atol=1e-9)
    assert weights[-2].tolist() == weights[0].tolist() and not weights[-1].any()

    explained_ratios = (
        np.cumsum((matrix @ loadings).var(axis=0)) / matrix.var(axis=0).sum()
    )
    np.testing.assert_allclose(
        [row[2] for row in collect_sorted_rows(fit.explained_variance())],
        explained_ratios,
    )
    top_terms = [
        term
        for topic, _, term, _ in collect_sorted_rows(fit.model.leading_terms())
        if topic == 1
    ]
    assert top_terms == [vocabulary[i] for i in np.argsort(-loadings[:, 1])[:8]]


def test_refit_with_shuffle_aggregation_gives_same_topics(
    fit, fit_on, corpus, monkeypatch
):
    monkeypatch.setattr("peerrank.text.svd.MAX_FETCHED_SHARES", 0)
    assert_same_rows(fit_on(corpus).document_topics(), fit.document_topics())


def test_reloaded_model_scores_new_documents_consistently(
    spark, table, fit, corpus, tmp_path
):
    fit.model.save(str(tmp_path / "model"))
    new_documents_df = table(
        [(0, corpus[0]), (1, "unknown words"), (2, "")], "id int, text string"
    )
    topics_df = TopicModel.load(spark, str(tmp_path / "model")).transform(
        new_documents_df, "text"
    )
    weights = collect_topic_weights(topics_df)
    np.testing.assert_allclose(
        weights[0], collect_topic_weights(fit.document_topics())[0], atol=1e-12
    )
    assert not weights[1:].any()
    assert collect_sorted_rows(topics_df, "id", "known_terms")[1:] == [(1, 0), (2, 0)]


def test_transform_scores_each_document_independently(table, fit, corpus):
    rows = [(0, corpus[3]), (1, corpus[4]), *((n, corpus[5]) for n in range(2, 60))]
    subset_df, full_df = (
        table(batch, "id int, text string") for batch in (rows[:2], rows)
    )
    expected_df = fit.model.transform(full_df, "text").filter("id < 2")
    assert_same_rows(fit.model.transform(subset_df, "text"), expected_df)


def test_leading_eigenpairs_raises_if_not_converged(monkeypatch):
    monkeypatch.setattr("peerrank.text.svd.MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        leading_eigenpairs(np.diag(np.arange(200.0)).__matmul__, 200, 3, seed=1)


@pytest.mark.parametrize("count", [0, 49])
def test_too_few_documents_give_zero_topic_weights(fit_on, count):
    small_fit = fit_on(make_topic_texts(count))
    weights = collect_topic_weights(small_fit.document_topics())
    assert len(weights) == count and not weights.any()
    assert (
        small_fit.explained_variance().count()
        == small_fit.model.leading_terms().count()
        == 0
    )


def test_topics_beyond_matrix_rank_are_zero(fit_on):
    low_rank_fit = fit_on(make_topic_texts(4) * 15)
    assert np.count_nonzero(low_rank_fit.singular_values) == 4
    weights = collect_topic_weights(low_rank_fit.document_topics())
    assert not weights[:, 4:].any()
    np.testing.assert_allclose(np.linalg.norm(weights, axis=1), 1)


def test_topic_count_and_vocabulary_size_are_configurable(fit_on, corpus):
    small_fit = fit_on(corpus, n_topics=2, size=5)
    assert small_fit.document_topics().columns == [
        "id",
        "known_terms",
        "topic_0",
        "topic_1",
    ]
    assert small_fit.model.terms.count() == 5


def test_empty_vocabulary_explains_no_variance(fit_on):
    empty_vocab_fit = fit_on(["always the same"] * 60)
    assert not collect_topic_weights(empty_vocab_fit.document_topics()).any()
    assert collect_sorted_rows(empty_vocab_fit.explained_variance()) == [
        (k, 0, None) for k in range(N_TOPICS)
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(rows=st.integers(1, 120), size=st.integers(1, 160), copies=st.integers(1, 4))
def test_leading_eigenpairs_handles_any_shape_and_repeated_eigenvalues(
    rows, size, copies
):
    matrix = np.kron(
        np.eye(copies), np.random.default_rng(size).random((rows, size)) ** 8
    )
    gram = matrix.T @ matrix
    values, vectors = leading_eigenpairs(gram.__matmul__, len(gram), N_TOPICS, seed=1)
    expected = np.linalg.eigvalsh(gram)[::-1][:N_TOPICS]
    np.testing.assert_allclose(values, expected, rtol=2e-3, atol=1e-9 * expected[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-8)
