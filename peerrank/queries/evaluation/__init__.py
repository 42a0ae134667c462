"""Queries that evaluate landed model predictions, with single factors as a baseline.

Group sizes are computed from the raw landed rows. They are an upper bound on the group sizes of
the resolved predictions, and counting them reads one column and avoids a second deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerrank.columns import COMPOSITES
from peerrank.evaluation import calls, distribution, metrics
from peerrank.factors.panel import feature_panel, filter_labelled
from peerrank.functions.sql import literal
from peerrank.operators.groups import Grouping
from peerrank.queries.context import QUERY_SETTINGS, create_research
from peerrank.runtime import materialize
from peerrank.settings import Settings
from peerrank.sources.landed import LandedTables


def classify_calls(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return each prediction with its predicted class, confidence tier and correctness flag."""
    classified = calls.classify(_load_settled_calls(spark, data_dir))
    return classified.drop("pred_prob", "realized_return", "actual_class")


def call_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the overall AUC, hit rate and long-short spread as a single row."""
    return metrics.ranking_metrics(
        _load_settled_calls(spark, data_dir), _measure_call_groups(spark, data_dir)
    )


def metrics_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute evaluation metrics per prediction year."""
    year_grouping = _measure_call_groups(spark, data_dir, "call_year")
    return metrics.metrics_by_year(
        _load_settled_calls(spark, data_dir), by=year_grouping
    )


def metrics_by_sector(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Rank sectors by how well the predictions separate outperformers from underperformers."""
    sector_grouping = _measure_call_groups(spark, data_dir, "sector")
    return metrics.metrics_by_sector(
        _load_settled_calls(spark, data_dir), by=sector_grouping
    )


def confidence_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Report calibration per confidence tier: predicted probability versus observed outcome."""
    return calls.calibration_by_tier(_load_settled_calls(spark, data_dir))


def snapshot_report(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return each sector's top five predictions and outcomes on the latest well-covered date."""
    return calls.get_latest_snapshot(_load_settled_calls(spark, data_dir))


def snapshot_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute the accuracy of the predictions in `snapshot_report`."""
    return calls.snapshot_accuracy(snapshot_report(spark, data_dir, settings))


def score_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Build a 30-bin histogram of predicted probabilities for each actual class."""
    return distribution.score_histogram(_load_settled_calls(spark, data_dir))


def quintile_returns(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute the mean realised return per quintile of predicted probability."""
    return metrics.quintile_returns(
        _load_settled_calls(spark, data_dir), _measure_call_groups(spark, data_dir)
    )


def cumulative_curves(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compound the returns of each date's top quintile, bottom quintile and all predictions."""
    date_grouping = _measure_call_groups(spark, data_dir, "call_date")
    return metrics.cumulative_curves(
        _load_settled_calls(spark, data_dir), date_grouping
    )


def approx_call_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Estimate AUC and the long-short spread from sketches, for datasets too large to sort."""
    return distribution.estimate_metrics(_load_settled_calls(spark, data_dir))


def single_factor_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Evaluate each composite factor as a standalone ranking signal on the test window."""
    research = create_research(spark, data_dir, settings)
    test_df = research.numeric_panel.filter(f"date >= {literal(settings.test_start)}")
    labelled_df = filter_labelled(
        feature_panel(test_df, research.landed["ticker_sectors"])
    )
    return metrics.factor_metrics(materialize(labelled_df, "test-panel"), COMPOSITES)


def _load_settled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.get_resolved_predictions(LandedTables(spark, data_dir)["scored_calls"])


def _measure_call_groups(spark: SparkSession, data_dir: str, *keys: str) -> Grouping:
    return Grouping.of(
        metrics.with_prediction_year(LandedTables(spark, data_dir)["scored_calls"]),
        keys,
    )
