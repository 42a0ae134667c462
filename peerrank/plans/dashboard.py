"""Tables for the results dashboard, built from the outputs of stages 7 and 8."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from peerrank.evaluation import metrics
from peerrank.evaluation.calls import (
    backtest_to_predictions,
    classify,
    calibration_by_tier,
    confidence_tier,
    get_latest_snapshot,
)
from peerrank.evaluation.distribution import score_histogram
from peerrank.functions.sql import aggregate, with_columns
from peerrank.operators.running import running_totals
from peerrank.operators.selection import union_all
from peerrank.plans import tables
from peerrank.plans.ranking import top_picks
from peerrank.runtime import run_concurrently, small_table
from peerrank.sources.store import TableStore

_CATALOG_SCHEMA = (
    "extract string, table_name string, n_rows bigint, column_names string"
)


def publish_dashboard(store: TableStore) -> DataFrame:
    """Overwrite every `dashboard_<extract>` table and return a catalog with one row per table."""
    predictions = store.read(tables.PREDICTIONS)
    backtest_predictions = backtest_to_predictions(store.read(tables.BACKTEST_RESULTS))
    extracts = {
        "rankings": lambda: rankings(predictions),
        "top_picks": lambda: top_picks(predictions),
        "confidence": lambda: calibration_by_tier(backtest_predictions),
        "model_metrics": lambda: metrics.ranking_metrics(backtest_predictions),
        "validation_folds": lambda: _read_validation_folds(store),
        "importances": lambda: _read_importances(store),
        "sector_comparison": lambda: sector_comparison(
            predictions, backtest_predictions
        ),
        "yearly_metrics": lambda: metrics.metrics_by_year(backtest_predictions),
        "quintile_returns": lambda: metrics.quintile_returns(backtest_predictions),
        "score_histogram": lambda: score_histogram(backtest_predictions),
        "cumulative_curves": lambda: metrics.cumulative_curves(backtest_predictions),
        "snapshot": lambda: get_latest_snapshot(backtest_predictions),
        "prediction_history": lambda: classify(backtest_predictions),
    }

    def publish_extract(
        extract: str, build: Callable[[], DataFrame]
    ) -> tuple[str, str, int, str]:
        table_name = f"dashboard_{extract}"
        stored_df = store.replace(table_name, build())
        return extract, table_name, stored_df.count(), ", ".join(stored_df.columns)

    catalog_rows = run_concurrently(
        store.spark, *(partial(publish_extract, *entry) for entry in extracts.items())
    )
    return small_table(store.spark, catalog_rows, _CATALOG_SCHEMA)


def rankings(predictions: DataFrame) -> DataFrame:
    """Add the confidence tier, sector rank and sector size to each prediction."""
    with_sort_key = with_columns(predictions, _stock="1", _doubt="-outperform_prob")
    ranked = running_totals(with_sort_key, ["_stock"], ["_doubt", "ticker"], ["sector"])
    return ranked.selectExpr(
        *predictions.columns,
        f"{confidence_tier('outperform_prob')} AS tier",
        "_stock_so_far AS sector_rank",
        "_stock_total AS sector_size",
    )


def sector_comparison(
    predictions: DataFrame, backtest_predictions: DataFrame
) -> DataFrame:
    """Aggregate current predictions by sector and join them with the sector's backtest metrics."""
    sector_summary = aggregate(
        predictions,
        ["sector"],
        n_stocks="count(*)",
        mean_prob="avg(outperform_prob)",
        n_high=f"count_if({confidence_tier('outperform_prob')} = 'HIGH')",
    )
    return sector_summary.join(
        metrics.metrics_by_sector(backtest_predictions), "sector", "full"
    )


def _read_importances(store: TableStore) -> DataFrame:
    tables_by_model = {
        "ranking": tables.RANKING_IMPORTANCE,
        "backtest": tables.BACKTEST_IMPORTANCE,
    }
    return union_all(
        store.read(table).selectExpr(f"'{model}' AS model", "*")
        for model, table in tables_by_model.items()
    )


def _read_validation_folds(store: TableStore) -> DataFrame:
    has_record = store.has(tables.VALIDATION_RECORD)
    aucs = (
        json.loads(store.read_text(tables.VALIDATION_RECORD))["fold_aucs"]
        if has_record
        else []
    )
    return small_table(
        store.spark, list(enumerate(aucs, start=1)), "fold int, auc double"
    )
