"""Queries for the classifier: labels, folds, features, training and feature importance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peerrank.columns import (
    COMPOSITES,
    FORWARD_RETURN,
    LABEL,
    PANEL_KEY,
    SECTOR_SCORES,
    dataset_columns,
    feature_names,
)
from peerrank.factors.panel import attach_sectors, label_outperformance, filter_labelled
from peerrank.functions.sql import with_columns, literal
from peerrank.model import folds, importance, training, validation
from peerrank.model.classifier import RankingModel
from peerrank.operators.groups import rows_per_date
from peerrank.operators.profile import panel_summary, value_shares
from peerrank.operators.selection import drop_sparse_dates, latest_snapshot, union_all
from peerrank.plans import tables
from peerrank.queries.context import (
    QUERY_SETTINGS,
    create_research,
    create_scratch_store,
)
from peerrank.runtime import run_concurrently
from peerrank.settings import Settings


def outperformance_labels(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Label each priced stock-month by whether its forward return beat the sector median."""
    labels = create_research(spark, data_dir, settings).sector_labels
    return labels.select(*PANEL_KEY, FORWARD_RETURN, "sector_median", LABEL)


def training_weights(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute the recency weight of each labelled row, excluding dates with too few rows."""
    labels = create_research(spark, data_dir, settings).sector_labels.select(*PANEL_KEY)
    filtered = drop_sparse_dates(labels, settings.min_rows_per_date)
    return training.with_recency_weights(
        filtered, rows_per_date(filtered), settings.half_life_months
    )


def time_series_folds(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Assign each labelled row its chronological position and test fold."""
    labels = create_research(spark, data_dir, settings).sector_labels.select(*PANEL_KEY)
    return folds.assign_folds(labels, settings.validation_folds)


def purged_folds(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUERY_SETTINGS,
    gap_months: int | None = None,
) -> DataFrame:
    """Describe validation folds with a purge gap, so no training label overlaps a test period."""
    labels = create_research(spark, data_dir, settings).sector_labels
    gap = settings.horizon_months if gap_months is None else gap_months
    return folds.describe_folds(labels, settings.validation_folds, gap)


def training_panel(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the labelled stock-months with their sector and all features."""
    panel = create_research(spark, data_dir, settings).training_panel
    base_columns = dataset_columns(settings.n_topics)
    return panel.select(*base_columns, "sector", *COMPOSITES, *SECTOR_SCORES, LABEL)


def sector_class_balance(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute the sector and class distributions of the training panel."""
    research = create_research(spark, data_dir, settings)
    returns = filter_labelled(
        research.numeric_panel.select("ticker", "date", FORWARD_RETURN)
    )
    labels = label_outperformance(
        attach_sectors(returns, research.landed["ticker_sectors"])
    )
    return value_shares(labels, ["sector", LABEL])


def train_test_summary(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Write the train and test splits to separate tables and summarise each split."""
    store = create_scratch_store(spark)
    train_df, test_df = create_research(spark, data_dir, settings).train_and_test

    def write_and_summarize(split_name: str, table: str, rows: DataFrame) -> DataFrame:
        summary = panel_summary(
            store.replace(table, rows), outperform_rate=f"avg({LABEL})"
        )
        return summary.selectExpr(f"{literal(split_name)} AS side", "*")

    splits = ("train", tables.TRAINING_ROWS, train_df), (
        "test",
        tables.TEST_ROWS,
        test_df,
    )
    return union_all(
        run_concurrently(
            spark, *(partial(write_and_summarize, *split) for split in splits)
        )
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the label and ordered feature values of every training row."""
    panel = create_research(spark, data_dir, settings).training_panel
    return training.feature_matrix(panel, feature_names(settings.n_topics))


def fit_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Fit the classifier on the training window and score every labelled row."""
    research = create_research(spark, data_dir, settings)
    split_expr = f"IF(date <= {literal(research.settings.train_end)}, 'train', 'test')"
    scored = _score(
        research.model,
        with_columns(research.training_panel, side=split_expr),
        "probability",
    )
    return scored.select(*PANEL_KEY, "side", LABEL, "probability")


def tune_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Run a hyperparameter search on the training window and return its trials."""
    search = validation.search_params(
        create_research(spark, data_dir, settings).training_set, settings
    )
    return search.table(spark)


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUERY_SETTINGS,
    gap_months: int = 0,
) -> DataFrame:
    """Return the classifier's AUC on eight expanding-window folds and save it as a JSON record."""
    research = create_research(spark, data_dir, settings)
    features = feature_names(settings.n_topics)
    training_set = training.TrainingSet.prepare(
        research.training_panel,
        settings.min_rows_per_date,
        settings.half_life_months,
        features,
    )
    result = validation.cross_validate(
        training_set,
        research.params,
        settings.validation_folds,
        settings.seed,
        gap_months,
    )
    create_scratch_store(spark).write_text(
        tables.VALIDATION_RECORD, result.record(training_set)
    )
    return result.table(spark)


def purged_cross_validate(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Run `cross_validate`, purging training rows whose labels overlap the test period."""
    return cross_validate(spark, data_dir, settings, gap_months=settings.horizon_months)


def permutation_importance(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Rank features by the drop in test accuracy when each is permuted."""
    research = create_research(spark, data_dir, settings)
    if research.model is None:
        return importance.placeholder_importance(
            spark, feature_names(settings.n_topics)
        )
    _, test_df = research.train_and_test
    return importance.permutation_importance(
        research.model,
        research.model.vectorize(test_df),
        settings.importance_repeats,
        settings.seed,
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Score the latest month with both the fitted model and a saved and reloaded copy."""
    research = create_research(spark, data_dir, settings)
    fitted_model = reloaded_model = research.model
    if fitted_model is not None:
        model_path = create_scratch_store(spark).publish(
            tables.RANKING_MODEL, partial(fitted_model.save, spark)
        )
        reloaded_model = RankingModel.load(spark, model_path)
    latest_scores = _score(
        reloaded_model, latest_snapshot(research.feature_panel), "outperform_prob"
    )
    comparison = _score(fitted_model, latest_scores, "fitted_prob")
    return comparison.select(
        "ticker", "sector", "date", "outperform_prob", "fitted_prob"
    )


def _score(model: RankingModel | None, rows: DataFrame, name: str) -> DataFrame:
    """Add scores as column `name`, or return an empty DataFrame if no model could be fitted."""
    if model is None:
        return with_columns(rows.limit(0), **{name: "double(NULL)"})
    return model.score(rows, name)
