"""Backtesting: train a separate model on early months and evaluate it on all later ones."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from peerrank.columns import FORWARD_RETURN, LABEL, feature_names
from peerrank.evaluation.calls import (
    backtest_to_predictions,
    classify,
    get_latest_snapshot,
    snapshot_accuracy,
)
from peerrank.evaluation.metrics import metrics_by_sector, metrics_by_year
from peerrank.evaluation.report import backtest_summary, render_report
from peerrank.functions.sql import with_columns
from peerrank.model.classifier import RankingModel
from peerrank.model.importance import permutation_importance, placeholder_importance
from peerrank.model.training import TrainingSet
from peerrank.model.validation import SearchResult, search_params
from peerrank.operators.selection import split_by_date
from peerrank.plans import tables
from peerrank.plans.reports import Report, summarize_table, collect_summary
from peerrank.runtime import run_concurrently, small_table
from peerrank.settings import Settings
from peerrank.sources.store import TableStore

log = logging.getLogger(__name__)

RESULT_COLUMNS = (
    "ticker",
    "sector",
    "date",
    "pred_prob",
    "pred_class",
    "actual_class",
    FORWARD_RETURN,
    "correct",
)


def backtest(panel: DataFrame, store: TableStore, settings: Settings) -> Report:
    """Tune and fit on the training window only, then persist and evaluate the test predictions."""
    spark = store.spark
    features = feature_names(settings.n_topics)
    train, test = split_by_date(panel, settings.train_end, settings.test_start)
    training_set = TrainingSet.prepare(train, 1, settings.half_life_months, features)
    if not training_set.n_rows or test.isEmpty():
        log.warning("the training or the test window is empty: nothing is backtested")
        empty_results = _store_results(
            store, with_columns(test.limit(0), pred_prob="double(NULL)"), "{}"
        )
        store.replace(
            tables.BACKTEST_IMPORTANCE, placeholder_importance(spark, features)
        )
        store.replace(tables.BACKTEST_TRIALS, SearchResult([]).table(spark))
        store.replace(
            tables.BACKTEST_SECTORS,
            metrics_by_sector(backtest_to_predictions(empty_results)),
        )
        overall = collect_summary(write_backtest_report(store, settings))
        return {
            "overall": overall,
            "train": summarize_table(train),
            "test": summarize_table(test),
        }

    search = search_params(training_set, settings)
    store.replace(tables.BACKTEST_TRIALS, search.table(spark).coalesce(1))
    params = search.best.params
    model = RankingModel.fit(training_set, params, settings.seed)
    predictions = backtest_to_predictions(
        _store_results(store, model.score(test, "pred_prob"), params.to_json())
    )

    def compute_top_features() -> DataFrame:
        importance = permutation_importance(
            model, model.vectorize(test), settings.importance_repeats, settings.seed
        )
        store.replace(tables.BACKTEST_IMPORTANCE, importance.coalesce(1))
        return importance.filter("in_top").select("feature", "importance")

    def compute_sector_metrics() -> DataFrame:
        return store.replace(
            tables.BACKTEST_SECTORS, metrics_by_sector(predictions)
        ).sort("auc_rank")

    sections = {
        "overall": lambda: collect_summary(write_backtest_report(store, settings)),
        "by_year": lambda: collect_summary(metrics_by_year(predictions)),
        "by_sector": lambda: collect_summary(compute_sector_metrics()),
        "train": lambda: summarize_table(train),
        "test": lambda: summarize_table(test),
        "snapshot": lambda: collect_summary(
            snapshot_accuracy(get_latest_snapshot(predictions))
        ),
        "top_features": lambda: collect_summary(compute_top_features()),
    }
    evaluation = dict(zip(sections, run_concurrently(spark, *sections.values())))
    search_summary = {"best_params": asdict(params), "search_auc": search.best.mean_auc}
    return {"trials": settings.trials, **search_summary, **evaluation}


def write_backtest_report(store: TableStore, settings: Settings) -> DataFrame:
    """Write a text report for the stored backtest and return its single-row summary."""
    summary = backtest_summary(
        backtest_to_predictions(store.read(tables.BACKTEST_RESULTS)),
        settings.train_end,
        settings.test_start,
        store.read_text(tables.BACKTEST_PARAMS),
    )
    row = summary.first()
    store.write_text(tables.BACKTEST_REPORT, render_report(row, settings.price_start))
    return small_table(store.spark, [row], summary.schema)


def _store_results(store: TableStore, scored: DataFrame, params_json: str) -> DataFrame:
    results = classify(scored.withColumnRenamed(LABEL, "actual_class")).select(
        *RESULT_COLUMNS
    )
    stored_df = store.replace(tables.BACKTEST_RESULTS, results)
    store.write_text(tables.BACKTEST_PARAMS, params_json)
    return stored_df
