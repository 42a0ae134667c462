"""Tests for catalog queries on the sample tables, against reference SQL or expected properties."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from peerrank.columns import FEATURES, PANEL_KEY
from peerrank.queries.catalog import all_queries
from peerrank.queries.statements import render_statement, statement_names
from tests.helpers import data_dir, run_sql

SCALE = "sf0.01"
QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(QUERIES.keys() & statement_names())
QUERIES_WITH_PARTIAL_REFERENCE_SQL = [
    name for name in QUERIES if f"{name}_without_topics" in statement_names()
]
KEY = list(PANEL_KEY)


def requires_queries(*names):
    """Mark a test with the queries whose results it needs."""
    return pytest.mark.queries(*names)


def parametrize_queries(names):
    cases = [pytest.param(name, marks=requires_queries(name)) for name in names]
    return pytest.mark.parametrize("name", cases)


@pytest.fixture(scope="module")
def result(spark, request):
    """Look up query results as Arrow tables. A thread pool prefetches those the selected tests need."""
    marks = [
        mark for item in request.session.items for mark in item.iter_markers("queries")
    ]
    required_queries = {name for mark in marks for name in mark.args}

    def run_query(query):
        return query(spark, data_dir(SCALE)).toArrow()

    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(run_query, query)
        for name, query in QUERIES.items()
        if name in required_queries
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def frame(result):
    return lambda name: result(name).to_pandas()


@cache
def stated(name):
    return run_sql(render_statement(name), data_dir(SCALE))


def load_reference_panel():
    return stated("training_panel_without_topics").to_pandas()


def auc(scores, labels):
    is_positive = labels == 1
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_same_keys(actual, expected, keys):
    assert sorted(map(tuple, actual[keys].values)) == sorted(
        map(tuple, expected[keys].values)
    )


@requires_queries("approx_quote_summary")
def test_approx_quote_summary_is_close_to_exact_counts(frame):
    expected = stated("exact_quote_summary").to_pandas()
    actual = frame("approx_quote_summary").sort_values("trade_year")
    assert actual.values[:, :4].tolist() == expected.values[:, :4].tolist()
    np.testing.assert_allclose(actual.iloc[:, 4:], expected.iloc[:, 4:], rtol=0.03)


@requires_queries("approx_clip_bounds")
def test_approx_clip_bounds_are_within_rank_tolerance(frame):
    momentum = stated("price_momentum").to_pandas()
    assert len(frame("approx_clip_bounds")) == 4
    for factor, n_values, lower, median, upper, n_clipped in frame(
        "approx_clip_bounds"
    ).values:
        values = momentum[factor].dropna()
        assert (n_values, n_clipped) == (
            len(values),
            (~values.between(lower, upper)).sum(),
        )
        for quantile, estimate in ((0.01, lower), (0.5, median), (0.99, upper)):
            assert (
                (values < estimate).mean() - 0.001
                <= quantile
                <= (values <= estimate).mean() + 0.001
            )


@requires_queries("approx_call_metrics")
def test_approx_call_metrics_are_close_to_exact_metrics(frame):
    actual = frame("approx_call_metrics").iloc[0]
    expected = stated("call_metrics").to_pandas().iloc[0]
    assert (actual.n_calls, actual.market_return) == (
        expected.n_calls,
        approx(expected.market_return),
    )
    assert (actual.auc, actual.spread) == approx(
        (expected.auc, expected.spread), abs=0.0012
    )


@requires_queries("filing_topics", "topic_variance", "top_topic_terms")
def test_topics_are_close_to_exact_svd(frame):
    topic_weights = frame("filing_topics").set_index(["accession", "pos"])
    corpus = stated("clean_documents").to_pandas().query("clean_text != ''")
    assert_same_keys(topic_weights.reset_index(), corpus, ["accession", "pos"])
    tfidf_weights = (
        stated("filing_tfidf")
        .to_pandas()
        .set_index(["accession", "pos", "term"])
        .weight
    )
    tfidf_matrix = tfidf_weights.unstack().reindex(topic_weights.index).fillna(0)
    eigenvalues, left_vectors = np.linalg.eigh(
        tfidf_matrix.values @ tfidf_matrix.values.T
    )
    singular_values = np.sqrt(eigenvalues[::-1][:16])
    components = (
        tfidf_matrix.values.T @ left_vectors[:, ::-1][:, :15] / singular_values[:15]
    )
    components *= np.sign(components.max(axis=0) + components.min(axis=0))
    projected = tfidf_matrix.values @ components

    variance = frame("topic_variance").sort_values("topic")
    np.testing.assert_allclose(variance.singular_value, singular_values[:15], rtol=1e-3)
    cumulative_variance_ratio = (
        projected.var(axis=0).cumsum() / tfidf_matrix.values.var(axis=0).sum()
    )
    np.testing.assert_allclose(
        variance.explained_so_far, cumulative_variance_ratio, rtol=1e-3
    )

    norms = np.linalg.norm(projected, axis=1)
    np.testing.assert_allclose(np.linalg.norm(topic_weights, axis=1), norms > 0)
    np.testing.assert_allclose(
        topic_weights.topic_0 * norms, projected[:, 0], atol=0.01
    )

    top_terms = frame("top_topic_terms")
    assert len(top_terms) == 40
    for topic, _, term, loading in top_terms.values:
        if np.sort(np.abs(singular_values / singular_values[topic] - 1))[1] >= 0.05:
            assert loading == approx(
                components[tfidf_matrix.columns.get_loc(term), topic], abs=0.01
            )


def test_features_match_documented_order():
    financial_ratios = (
        "roa roe operating_margin debt_to_equity debt_to_assets current_ratio"
    )
    assert list(FEATURES) == [
        *f"mom_3m mom_6m mom_12m vol_6m return {financial_ratios}".split(),
        *"revenue_yoy income_yoy asset_growth accrual_ratio log_market_cap".split(),
        *(
            f"sentiment_{name}"
            for name in ("avg", "bullish", "bearish", "vol", "count")
        ),
        *(f"topic_{number}" for number in range(15)),
        *"mom_reversal quality_spread earnings_quality leverage_growth mom_composite".split(),
        *"roic_proxy mom_3m_rel mom_6m_rel mom_12m_rel vol_6m_rel log_market_cap_rel".split(),
        *"roa_rel roe_rel mom_composite_rel earnings_quality_rel roic_proxy_rel".split(),
    ]


@requires_queries("tune_classifier")
def test_hyperparameter_search_reports_each_trial(frame):
    trials = frame("tune_classifier").sort_values("trial")
    assert trials.trial.tolist() == [1, 2] and trials.fold_aucs.map(len).eq(3).all()
    assert trials.mean_auc.tolist() == approx(trials.fold_aucs.map(np.mean).tolist())
    assert trials.best_so_far.tolist() == trials.mean_auc.cummax().tolist()
    assert trials.index[trials.is_best].tolist() == [trials.mean_auc.idxmax()]
