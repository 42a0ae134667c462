import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from peerrank.evaluation import calls, distribution, metrics
from peerrank.evaluation.report import backtest_summary, render_report
from peerrank.sources.landed import SCHEMAS
from tests.helpers import collect_sorted_rows

DAY = date(2023, 1, 31)


@pytest.fixture
def calls_of(table):
    """Return a factory that builds predictions from probabilities, labels and optional returns."""

    def build(probabilities, labels, returns=None, day=DAY, sector="x"):
        returns = np.zeros(len(labels)) if returns is None else returns
        rows = [
            (f"T{i:05}", day, sector, float(p), float(r), int(label))
            for i, (p, r, label) in enumerate(
                zip(probabilities, returns, labels, strict=True)
            )
        ]
        return table(rows, SCHEMAS["scored_calls"])

    return build


def make_random_predictions(n, tied_share):
    rng = np.random.default_rng(n)
    probabilities = np.where(rng.random(n) < tied_share, 0.5, rng.random(n).round(3))
    labels = rng.random(n) < probabilities
    return probabilities, labels, rng.normal(probabilities, 1)


def pairwise_auc(probabilities, labels):
    positives = probabilities[labels]
    negatives = np.sort(probabilities[~labels])
    rank_sums = sum(
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(negatives)


def test_ranking_metrics_match_numpy_reference(calls_of, either_plan):
    p, labels, returns = make_random_predictions(3000, tied_share=1 / 3)
    result = metrics.ranking_metrics(calls_of(p, labels, returns)).first()
    top = returns[p >= np.quantile(p, 0.8)].mean()
    bottom = returns[p <= np.quantile(p, 0.2)].mean()
    hit_rate = ((p >= 0.5) == labels).mean()
    assert result[:-1] == approx(
        (
            3000,
            pairwise_auc(p, labels),
            hit_rate,
            top,
            bottom,
            returns.mean(),
            top - bottom,
        )
    )


def test_auc_gives_half_credit_for_ties(calls_of):
    result = metrics.ranking_metrics(
        calls_of([0.1, 0.4, 0.4, 0.8], [0, 0, 1, 1])
    ).first()
    assert (result.auc, result.grade) == (0.875, "strong")


def test_top_and_bottom_quintile_cutoffs_are_inclusive(calls_of):
    ranks = np.arange(16)
    result = metrics.ranking_metrics(calls_of(ranks / 16, ranks % 2, ranks)).first()
    assert (result.bottom_return, result.top_return) == (
        ranks[:4].mean(),
        ranks[12:].mean(),
    )


def test_ranking_metrics_handle_empty_or_single_class_input(calls_of, either_plan):
    assert collect_sorted_rows(metrics.ranking_metrics(calls_of([], []))) == [
        (0, *[None] * 7)
    ]
    assert collect_sorted_rows(
        metrics.ranking_metrics(calls_of([0.7], [1])), "auc", "grade"
    ) == [(None, None)]


def test_grade_lower_bounds_are_inclusive(table):
    auc_df = table([(0.519,), (0.52,), (0.55,), (0.6,)], "auc double")
    grades = [
        row[1]
        for row in collect_sorted_rows(auc_df.selectExpr("auc", metrics.grade("auc")))
    ]
    assert grades == ["near-random", "weak", "decent", "strong"]


def test_sector_metrics_exclude_small_single_class_and_null_sectors(calls_of):
    p = np.linspace(0, 1, 30)
    labels = np.arange(30) % 2
    predictions_df = calls_of(p, labels, sector="b").union(
        calls_of(p, labels, sector="B")
    )
    for excluded_df in (
        calls_of(p[1:], labels[1:], sector="small"),
        calls_of(p, np.ones(30), sector="one class"),
        calls_of(p, labels, sector=None),
    ):
        predictions_df = predictions_df.union(excluded_df)
    assert collect_sorted_rows(
        metrics.metrics_by_sector(predictions_df), "auc_rank", "sector"
    ) == [(1, "B"), (2, "b")]


def test_quintile_returns_match_pandas(calls_of, either_plan):
    p, labels, returns = make_random_predictions(2002, tied_share=0.1)
    by_quintile = pd.Series(returns).groupby(pd.qcut(p, 5, labels=False) + 1)
    expected = [
        (quintile, len(group), approx(100 * group.mean()))
        for quintile, group in by_quintile
    ]
    assert (
        collect_sorted_rows(metrics.quintile_returns(calls_of(p, labels, returns)))
        == expected
    )


def test_duplicate_quintile_edges_fail_quality_check(calls_of, caplog):
    assert (
        metrics.quintile_returns(calls_of([0.1, *[0.5] * 8, 0.9], [0, 1] * 5)).count()
        == 0
    )
    assert "quintile_edges_distinct failed" in caplog.text


def test_histogram_counts_match_bin_edges(calls_of):
    negatives = [
        *(0.1 + j * (0.7 - 0.1) / 30 for j in range(30)),
        *np.arange(10, 71) / 100,
    ]
    histogram_df = distribution.score_histogram(
        calls_of([*negatives, 0.25], [0] * len(negatives) + [1])
    )
    bins = collect_sorted_rows(histogram_df)
    assert [row[:2] for row in bins] == [
        (label, n) for label in (0, 1) for n in range(1, 31)
    ]
    for _, bin_number, start, end, n_predictions in bins[:30]:
        assert n_predictions == sum(
            start <= p and (p < end or bin_number == 30) for p in negatives
        )
    assert (bins[30][2], bins[59][3], bins[45][4]) == (-0.25, 0.75, 1)


@pytest.mark.parametrize(("n", "tied_share"), [(7, 0), (40_000, 0), (40_001, 0.6)])
def test_estimated_metrics_are_within_error_bounds(calls_of, n, tied_share):
    p, labels, returns = make_random_predictions(n, tied_share)
    result = distribution.estimate_metrics(calls_of(p, labels, returns)).first()
    assert (result.n_calls, result.market_return) == (n, approx(returns.mean()))
    assert result.auc == approx(pairwise_auc(p, labels), abs=0.0012)
    for quantile, cutoff in ((0.2, result.low_cut), (0.8, result.high_cut)):
        assert (p < cutoff).sum() <= (quantile + 0.001) * n + 1
        assert (p <= cutoff).sum() >= (quantile - 0.001) * n - 1
    assert result.top_return == approx(returns[p >= result.high_cut].mean())
    assert result.bottom_return == approx(returns[p <= result.low_cut].mean())


def test_estimated_metrics_handle_empty_or_single_class_input(calls_of):
    assert collect_sorted_rows(distribution.estimate_metrics(calls_of([], []))) == [
        (0, *[None] * 7)
    ]
    assert (
        distribution.estimate_metrics(calls_of([0.2, 0.4], [1, 1])).first().auc is None
    )


def test_resolved_predictions_exclude_invalid_and_duplicate_rows(table):
    rows = [(math.nan, 0.1, 1), (0.5, math.inf, 1), (0.5, 0.1, 2), (None, 0.1, 0)]
    rows += [(0.5, 0.1, 1)] * 2
    predictions_df = table(
        [("A", DAY, None, *row) for row in rows], SCHEMAS["scored_calls"]
    )
    assert collect_sorted_rows(calls.get_resolved_predictions(predictions_df)) == [
        ("A", DAY, None, 0.5, 0.1, 1)
    ]


def test_tiers_are_assigned_before_rounding(calls_of):
    classified_df = calls.classify(
        calls_of([0.125, 0.449, 0.45, 0.5, 0.599, 0.6], [1] * 6)
    )
    rows = collect_sorted_rows(
        classified_df, "ticker", "correct", "tier", "whole_percent"
    )
    assert [row[1:] for row in rows] == [
        (False, "LOW", 12),
        (False, "LOW", 45),
        (False, "MED", 45),
        (True, "MED", 50),
        (True, "MED", 60),
        (True, "HIGH", 60),
    ]


def test_snapshot_uses_latest_date_with_enough_predictions(calls_of):
    with_sector_df = calls_of([0.9, 0.6, 0.55, 0.4, 0.4, 0.4], [1, 0, 1, 1, 0, 0])
    null_sector_df = calls_of([1.0] * 14, [1] * 14, sector=None)
    sparse_date_df = calls_of([0.9] * 19, [1] * 19, day=date(2023, 2, 28))
    snapshot_df = calls.get_latest_snapshot(
        with_sector_df.union(null_sector_df).union(sparse_date_df)
    )
    assert collect_sorted_rows(calls.snapshot_accuracy(snapshot_df)) == [
        (DAY, 5, 3, 0.6, 2, 1, 0.5)
    ]
    empty_snapshot_df = calls.get_latest_snapshot(sparse_date_df)
    assert collect_sorted_rows(calls.snapshot_accuracy(empty_snapshot_df)) == [
        (None, 0, 0, None, 0, 0, None)
    ]


def test_text_report_includes_backtest_summary(calls_of):
    split_dates = date(2022, 12, 31), date(2023, 1, 1)
    predictions_df = calls_of(
        [0.1, 0.4, 0.4, 0.8], [0, 0, 1, 1], [-0.02, 0, 0, 0.12345]
    )
    text = render_report(
        backtest_summary(predictions_df, *split_dates, '{"a": 1}').first(),
        date(2010, 1, 1),
    )
    assert "2010-01-01 to 2022-12-31" in text and "2023-01-01 to 2023-01-31" in text
    for expected in ("0.8750", "75.0%", "+12.35%", '{"a": 1}'):
        assert expected in text
    assert "n/a" in render_report(
        backtest_summary(calls_of([], []), *split_dates, "{}").first(), DAY
    )
