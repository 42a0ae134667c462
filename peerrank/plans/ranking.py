"""Train the ranking model on all labelled history and select its top picks."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from peerrank.columns import LABEL, feature_names
from peerrank.factors.panel import top_k_by_sector
from peerrank.files import HadoopPath
from peerrank.functions.sql import with_columns, literal
from peerrank.model.classifier import RankingModel, TreeParams
from peerrank.model.folds import plan_folds
from peerrank.model.importance import permutation_importance, placeholder_importance
from peerrank.model.training import TrainingSet
from peerrank.model.validation import (
    SearchResult,
    ValidationResult,
    cross_validate,
    search_params,
)
from peerrank.operators.cross_section import zscores
from peerrank.operators.profile import value_shares
from peerrank.plans import tables
from peerrank.plans.reports import Report, collect_summary
from peerrank.runtime import run_concurrently
from peerrank.settings import Settings
from peerrank.sources.store import MissingTableError, TableStore

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = (
    "ticker",
    "sector",
    "date",
    "outperform_prob",
    "mom_3m",
    "mom_6m",
    "roa",
    "roe",
    "revenue_yoy",
    "market_cap",
    "earnings_quality",
    "mom_composite",
    "roic_proxy",
)
# Factors displayed with each top pick, as z-scores within its sector.
DISPLAY_FACTORS = ("mom_6m", "roic_proxy", "earnings_quality")


def train_and_rank(panel: DataFrame, store: TableStore, settings: Settings) -> Report:
    """Tune, cross-validate and fit on dates with enough rows; persist the model and predictions.

    The predictions are for the latest labelled month, which is months old and part of the
    training set. `stages.forecast` scores the newest month with the stored model.
    """
    spark = store.spark
    features = feature_names(settings.n_topics)
    training_set = TrainingSet.prepare(
        panel, settings.min_rows_per_date, settings.half_life_months, features
    )
    class_balance = value_shares(panel, ["sector", LABEL])
    if not training_set.n_rows:
        log.warning(
            "no date has %d labelled rows: nothing is ranked",
            settings.min_rows_per_date,
        )
        empty_predictions = with_columns(panel.limit(0), outperform_prob="double(NULL)")
        publish_model(store, tables.RANKING_MODEL, None)
        empty_validation = ValidationResult(TreeParams(), folds=[], aucs=[])
        store.write_text(
            tables.VALIDATION_RECORD, empty_validation.record(training_set)
        )
        store.replace(tables.RANKING_TRIALS, SearchResult([]).table(spark))
        store.replace(tables.CLASS_BALANCE, class_balance)
        store.replace(
            tables.RANKING_IMPORTANCE, placeholder_importance(spark, features)
        )
        store.replace(tables.PREDICTIONS, empty_predictions.select(*PREDICTION_COLUMNS))
        return {"n_training_rows": 0}

    search = search_params(training_set, settings)
    best_trial = search.best

    def fit_with_importance() -> tuple[RankingModel, DataFrame]:
        model = RankingModel.fit(training_set, best_trial.params, settings.seed)
        folds = plan_folds(training_set.dates, settings.validation_folds)
        last_fold_df = training_set.rows.filter(
            folds[-1].tests_on if folds else "false"
        )
        return model, permutation_importance(
            model, last_fold_df, settings.importance_repeats, settings.seed
        )

    cv_args = settings.validation_folds, settings.seed, settings.fold_gap_months
    validation, (model, importance), balance_summary = run_concurrently(
        spark,
        lambda: cross_validate(training_set, best_trial.params, *cv_args),
        fit_with_importance,
        lambda: collect_summary(store.replace(tables.CLASS_BALANCE, class_balance)),
    )
    predictions = model.score(
        panel.filter(f"date = {literal(max(training_set.dates))}"), "outperform_prob"
    )
    validation_record = validation.record(training_set, best_trial.mean_auc)
    run_concurrently(
        spark,
        lambda: publish_model(store, tables.RANKING_MODEL, model),
        lambda: store.replace(tables.RANKING_TRIALS, search.table(spark).coalesce(1)),
        lambda: store.write_text(tables.VALIDATION_RECORD, validation_record),
        lambda: store.replace(tables.RANKING_IMPORTANCE, importance.coalesce(1)),
        lambda: store.replace(
            tables.PREDICTIONS, predictions.select(*PREDICTION_COLUMNS)
        ),
    )
    return {
        "n_training_rows": training_set.n_rows,
        "balance": balance_summary,
        "trials": settings.trials,
        "best_params": asdict(best_trial.params),
        "search_auc": best_trial.mean_auc,
        "fold_aucs": validation.aucs,
        "mean_auc": validation.mean_auc,
        "top_features": collect_summary(
            importance.filter("in_top").select("feature", "importance")
        ),
    }


def publish_model(store: TableStore, name: str, model: RankingModel | None) -> None:
    """Publish `model` as the current version. Passing None unpublishes the previous model."""
    store.publish(name, lambda path: model and model.save(store.spark, path))


def load_current_model(
    store: TableStore, name: str = tables.RANKING_MODEL
) -> RankingModel:
    """Load the current model, raising `MissingTableError` if there is none."""
    path = store.location(name)
    if not HadoopPath(store.spark, path).exists():
        raise MissingTableError(f"the latest run had no rows to fit '{name}' on")
    return RankingModel.load(store.spark, path)


def top_picks(predictions: DataFrame) -> DataFrame:
    """Return each sector's top-ranked stocks, with display factors z-scored over the whole sector."""
    with_zscores = zscores(predictions, DISPLAY_FACTORS, "_display", ["sector"])
    return top_k_by_sector(with_zscores, "outperform_prob").select(
        "sector",
        "sector_rank",
        "ticker",
        "date",
        "outperform_prob",
        "mom_6m",
        *(f"{factor}_display" for factor in DISPLAY_FACTORS),
    )
