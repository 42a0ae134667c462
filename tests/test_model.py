import json
from collections import Counter
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from peerrank.evaluation.metrics import roc_auc
from peerrank.functions.sql import with_columns
from peerrank.model import folds, importance, validation
from peerrank.model.classifier import RankingModel, TreeParams, tune_tree_count
from peerrank.model.training import (
    TrainingSet,
    feature_matrix,
    with_recency_weights,
    with_vectors,
)
from peerrank.settings import Settings
from tests.helpers import assert_same_rows, collect_sorted_rows

FEATURES = ("noise", "signal", "constant", "absent", "telling_gap")
PARAMS = TreeParams(n_trees=3, max_depth=3, learning_rate=0.1, min_leaf_rows=10)
EARLY_DATE_FILTER = "date < DATE '2021-01-01'"


@pytest.fixture(scope="module")
def panel(spark):
    """Return a synthetic panel whose label depends on `signal` and on whether `telling_gap` is null."""
    rng = np.random.default_rng(11)
    month_ends = pd.date_range("2020-01-31", periods=18, freq="ME").date
    pdf = pd.DataFrame([(f"T{i:03}", end) for i in range(150) for end in month_ends])
    pdf = pdf.set_axis(["ticker", "date"], axis=1).assign(
        sector="x", constant=1.0, absent=np.nan
    )
    pdf["noise"], pdf["signal"], label_noise = rng.normal(size=(3, len(pdf)))
    pdf["telling_gap"] = np.where(rng.random(len(pdf)) < 0.3, np.nan, pdf.noise[::-1])
    latent_score = 2 * pdf.signal + 2 * pdf.telling_gap.isna()
    pdf["outperforms"] = (latent_score + label_noise > 0.6).astype("int32")
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


@pytest.fixture(scope="module")
def training(panel):
    return TrainingSet.prepare(panel.where(EARLY_DATE_FILTER), features=FEATURES)


@pytest.fixture(scope="module")
def model(training):
    return RankingModel.fit(training, PARAMS)


def score_rows(model, df):
    return model.score(df).select("ticker", "date", "probability")


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 9), max_size=14), st.integers(1, 8), st.integers(0, 6))
def test_plan_folds_matches_row_level_reference(counts, k, gap):
    counts_by_date = {
        date(2020 + month // 12, month % 12 + 1, 28): n
        for month, n in enumerate(counts)
    }
    months = [month for month, n in enumerate(counts) for _ in range(n)]
    test_size = len(months) // (k + 1)
    planned_folds = folds.plan_folds(counts_by_date, k, gap)
    assert len(planned_folds) == (k if test_size else 0)
    for fold in planned_folds:
        test_start = len(months) - (k + 1 - fold.number) * test_size
        train = [
            month for month in months[:test_start] if months[test_start] - month >= gap
        ]
        assert (fold.n_train, fold.n_purged, fold.n_test) == (
            len(train),
            test_start - len(train),
            test_size,
        )
        assert fold.train_end == (list(counts_by_date)[train[-1]] if train else None)
        assert fold.test_end == list(counts_by_date)[months[test_start + test_size - 1]]


def test_rows_are_numbered_by_date_ticker_and_sector(table, either_plan):
    keys = [
        (date(2020, m, 28), t, s)
        for m in (1, 2)
        for t in ("B", "a", "é")
        for s in ("X", "x")
    ]
    df = table(keys[:1:-1], "date date, ticker string, sector string")
    expected_folds = [None] * 4 + [1, 1, 2, 2, 3, 3]
    assert collect_sorted_rows(folds.assign_folds(df, k=3)) == [
        (*key, index, fold)
        for index, (key, fold) in enumerate(zip(keys[2:], expected_folds))
    ]


def test_too_few_rows_produce_no_folds(table):
    df = table(
        [(date(2020, 1, 31), "A", "x")], "date date, ticker string, sector string"
    )
    assert collect_sorted_rows(folds.assign_folds(df), "row_index", "test_fold") == [
        (0, None)
    ]
    assert (
        folds.describe_folds(df).count() == folds.assign_folds(df.limit(0)).count() == 0
    )


def test_recency_weights_double_every_half_life(table):
    days = [date(2019, 1, 1), date(2020, 1, 1), date(2023, 1, 1)]
    df = table([(day,) for day in days], "date date")
    weighted_df = with_recency_weights(df, dict.fromkeys(days[1:], 1))
    assert collect_sorted_rows(weighted_df) == [
        (days[1], 0.1),
        (days[2], approx(0.200020, abs=1e-6)),
    ]


def test_feature_matrix_preserves_missing_values(panel):
    row = feature_matrix(panel.where("telling_gap IS NULL"), FEATURES).first()
    assert (row.features[2:], row.n_missing) == ([1, None, None], 2)


def test_model_generalizes_to_out_of_time_holdout(panel, model):
    scored_df = model.score(panel.where(f"NOT {EARLY_DATE_FILTER}"), "pred_prob")
    assert roc_auc(scored_df, "pred_prob", "outperforms").first().auc > 0.9
    assert scored_df.where("pred_prob BETWEEN 0 AND 1").count() == 900


def test_model_is_independent_of_input_partitioning(panel, model):
    repartitioned_df = panel.where(EARLY_DATE_FILTER).repartition(5, "noise")
    refitted_model = RankingModel.fit(
        TrainingSet.prepare(repartitioned_df, features=FEATURES), PARAMS
    )
    assert_same_rows(score_rows(refitted_model, panel), score_rows(model, panel))


def test_model_is_independent_of_default_parallelism(spark, monkeypatch):
    df = spark.range(48_000).selectExpr(
        "string(id) AS ticker",
        "DATE '2020-01-31' AS date",
        "'x' AS sector",
        "double(hash(id)) AS signal",
        "int(hash(id) > hash(id, 1)) AS outperforms",
    )
    models = []
    for parallelism in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        models.append(
            RankingModel.fit(TrainingSet.prepare(df, features=["signal"]), PARAMS)
        )
    assert_same_rows(*(score_rows(fitted_model, df) for fitted_model in models))


def test_trees_can_split_on_rare_missing_values(panel):
    rare_nulls_df = with_columns(
        panel, noise="IF(signal > 2.6, NULL, noise)", outperforms="int(signal > 2.6)"
    )
    params = replace(PARAMS, min_leaf_rows=1, split_bins=16)
    fitted_model = RankingModel.fit(
        TrainingSet.prepare(rare_nulls_df, features=["noise"]), params
    )
    assert (
        fitted_model.score(rare_nulls_df)
        .where("int(probability >= 0.5) != outperforms")
        .isEmpty()
    )


def test_recent_rows_outweigh_older_majority_with_short_half_life(panel):
    drifted_df = with_columns(
        panel, outperforms=f"int((signal > 0) != ({EARLY_DATE_FILTER}))"
    )
    for half_life, favours_high_signal in ((1000, False), (1, True)):
        fitted_model = RankingModel.fit(
            TrainingSet.prepare(drifted_df, 1, half_life, ["signal"]), PARAMS
        )
        mean_probability = (
            fitted_model.score(panel.where("signal > 0.5"))
            .selectExpr("avg(probability)")
            .first()[0]
        )
        assert (mean_probability > 0.5) == favours_high_signal


def test_held_out_labels_do_not_leak_into_predictions(panel, training):
    fold = folds.plan_folds(training.dates, 2)[-1]
    flipped_df = with_columns(
        training.rows, outperforms=f"int((outperforms = 1) = ({fold.trains_on}))"
    )
    datasets = training, replace(training, rows=flipped_df)
    assert_same_rows(
        *(
            score_rows(RankingModel.fit(dataset, PARAMS, fold=fold), panel)
            for dataset in datasets
        )
    )


def test_early_stopping_reduces_tree_count_only_without_improvement(panel, training):
    params = replace(PARAMS, n_trees=8)
    assert tune_tree_count(training, params, seed=1) == params
    assert (
        tune_tree_count(
            TrainingSet.prepare(panel, features=["noise"]), params, 1
        ).n_trees
        < 8
    )


def test_early_stopping_enforces_minimum_tree_count(panel):
    noise_dataset = TrainingSet.prepare(panel, features=["noise"])
    assert (
        tune_tree_count(
            noise_dataset, replace(PARAMS, n_trees=200, learning_rate=0.02), 1
        ).n_trees
        == 50
    )


def test_reloaded_model_scores_match_regardless_of_column_order(
    spark, panel, model, tmp_path
):
    model.save(spark, str(tmp_path / "model"))
    reloaded = RankingModel.load(spark, str(tmp_path / "model"))
    assert (reloaded.features, reloaded.params) == (FEATURES, PARAMS)
    assert_same_rows(
        score_rows(reloaded, panel.select(panel.columns[::-1])),
        score_rows(model, panel),
    )


def test_permutation_importance_matches_in_memory_reference(spark, panel, model):
    holdout_df = panel.where(f"NOT {EARLY_DATE_FILTER}")
    importance_df = importance.permutation_importance(
        model, model.vectorize(holdout_df)
    )
    by_feature = {row.feature: row for row in importance_df.collect()}
    assert [by_feature[name].importance_rank for name in ("signal", "telling_gap")] == [
        1,
        2,
    ]
    assert by_feature["constant"].importance == by_feature["absent"].importance == 0

    def compute_accuracy(pdf):
        df = spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
        return model.score(df).where(
            "int(probability >= 0.5) = outperforms"
        ).count() / len(pdf)

    pdf = holdout_df.toPandas()
    rng = np.random.default_rng(0)
    permuted_pdf = pd.concat(
        pdf.assign(signal=rng.permutation(pdf.signal)) for _ in range(10)
    )
    assert by_feature["signal"].baseline_accuracy == approx(compute_accuracy(pdf))
    assert by_feature["signal"].importance == approx(
        compute_accuracy(pdf) - compute_accuracy(permuted_pdf), abs=0.02
    )
    recomputed_df = importance.permutation_importance(
        model, model.vectorize(holdout_df.repartition(3))
    )
    assert collect_sorted_rows(recomputed_df) == collect_sorted_rows(importance_df)


def test_rank_based_rescoring_matches_full_model_accuracy_loss(spark, panel, model):
    holdout_df = model.vectorize(panel.where(f"NOT {EARLY_DATE_FILTER}"))
    baseline_df = with_columns(
        model.score_vectors(holdout_df), was_right=importance._IS_CORRECT_EXPR
    )
    lost_counts = dict(
        importance._count_lost_correct_predictions(
            model, baseline_df, 900, repeats=2, seed=1
        ).collect()
    )
    permuted_df = importance.with_permuted_values(
        baseline_df.drop("probability"), 900, repeats=2, seed=1
    )
    assert lost_counts.keys() == model.split_points().keys()
    for feature_index in lost_counts:
        feature_exprs = {
            name: f"nullif({'drawn' if i == feature_index else 'own'}[{i}], -1e30D)"
            for i, name in enumerate(FEATURES)
        }
        scored_df = model.score(with_columns(permuted_df, **feature_exprs))
        (expected,) = scored_df.selectExpr(
            f"sum(was_right - {importance._IS_CORRECT_EXPR})"
        ).first()
        assert lost_counts[feature_index] == expected


def test_split_points_cover_features_used_by_trees(model):
    used_slots = model.trees.featureImportances.toArray().nonzero()[0]
    slot_to_feature = [*range(len(FEATURES)), *model.flagged]
    assert model.split_points().keys() == {slot_to_feature[slot] for slot in used_slots}


def test_each_permutation_uses_every_value_once(panel, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK_ROWS", 100)
    permuted_df = importance.with_permuted_values(
        with_vectors(panel, FEATURES), 2700, repeats=2, seed=1
    )
    rows = permuted_df.select("repeat", "own", "drawn").collect()
    assert len(rows) == 5400 and all(row.own != row.drawn for row in rows)
    assert Counter((r.repeat, *r.own) for r in rows) == Counter(
        (r.repeat, *r.drawn) for r in rows
    )
    assert len({(*row.own, *row.drawn) for row in rows}) > 5300


def test_cross_validation_scores_each_fold_with_its_own_model(spark, training):
    result = validation.cross_validate(training, PARAMS, k=3, gap_months=4)
    assert [fold.n_train for fold in result.folds] == [0, 450, 900]
    last_fold = result.folds[-1]
    scored_df = RankingModel.fit(training, PARAMS, fold=last_fold).score_vectors(
        training.rows
    )
    pdf = (
        scored_df.where(last_fold.tests_on)
        .select("probability", "outperforms")
        .toPandas()
    )
    negatives, positives = (
        group.to_numpy() for _, group in pdf.groupby("outperforms").probability
    )
    assert result.aucs[0] is None
    assert result.aucs[2] == approx(
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    )
    assert result.mean_auc == approx(np.mean(result.aucs[1:]))
    assert result.std_auc == approx(np.std(result.aucs[1:]))
    record = json.loads(result.record(training))
    assert (record["n_rows"], record["latest_date"]) == (1800, "2020-12-31")
    assert [row.auc for row in result.table(spark).collect()] == record["fold_aucs"]


def test_sampled_params_are_reproducible_and_in_range():
    samples = list(validation.sample_params(200, seed=42))
    assert (
        samples == list(validation.sample_params(200, seed=42))
        and len(set(samples)) == 200
    )
    assert {params.max_depth for params in samples} == {3, 4, 5, 6}
    for params in samples:
        assert 200 <= params.n_trees <= 600 and 10 <= params.min_leaf_rows <= 60
        assert 0.02 <= params.learning_rate <= 0.12


def test_only_earliest_best_trial_is_flagged(spark):
    aucs = [[None], [0.5], [0.7, None], [0.6], [0.7]]
    search = validation.SearchResult(
        [validation.ValidationResult(PARAMS, [], fold_aucs) for fold_aucs in aucs]
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            search.table(spark), "trial", "best_so_far", "is_best"
        )
    ] == [
        (None, False),
        (0.5, False),
        (0.7, True),
        (0.7, False),
        (0.7, False),
    ]


def test_reduced_search_budget_is_logged(training, caplog):
    search = validation.search_params(
        training, Settings(trials=2, max_trees=1, search_folds=2)
    )
    assert [trial.params.n_trees for trial in search.trials] == [1, 1]
    assert search.best.mean_auc > 0.8
    assert "2 trials (full: 50), at most 1 trees" in caplog.text
