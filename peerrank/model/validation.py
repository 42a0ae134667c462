"""Time series cross-validation and random hyperparameter search."""

from __future__ import annotations

import json
import logging
import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, SparkSession

from peerrank.columns import LABEL
from peerrank.evaluation.metrics import roc_auc
from peerrank.model.classifier import RankingModel, TreeParams, tune_tree_count
from peerrank.model.folds import Fold, plan_folds
from peerrank.model.training import TrainingSet
from peerrank.operators.groups import Grouping
from peerrank.operators.selection import union_all
from peerrank.runtime import run_concurrently, small_table
from peerrank.settings import Settings

log = logging.getLogger(__name__)

# Search space, with inclusive bounds. The learning rate is sampled on a log scale.
TREES_RANGE = (200, 600)
DEPTH_RANGE = (3, 6)
LEARNING_RATE_RANGE = (0.02, 0.12)
LEAF_ROWS_RANGE = (10, 60)

_MAX_CONCURRENT_TRIALS = 3
_FOLDS_SCHEMA = "fold int, n_train bigint, n_test bigint, auc double, mean_auc double, std_auc double"
_TRIALS_SCHEMA = (
    "trial int, n_trees int, max_depth int, learning_rate double, min_leaf_rows int, "
    "l2_penalty double, max_leaves int, fold_aucs array<double>, mean_auc double, "
    "best_so_far double, is_best boolean"
)


@dataclass(frozen=True)
class ValidationResult:
    """Per-fold AUCs for one parameter set. The AUC is None for a single-class fold."""

    params: TreeParams
    folds: Sequence[Fold]
    aucs: Sequence[float | None]

    @property
    def mean_auc(self) -> float | None:
        """The mean of the non-null AUCs."""
        return fmean(self._known) if self._known else None

    @property
    def std_auc(self) -> float | None:
        """The population standard deviation of the non-null AUCs."""
        return pstdev(self._known) if self._known else None

    @property
    def _known(self) -> list[float]:
        return [auc for auc in self.aucs if auc is not None]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per fold."""
        rows = [
            (fold.number, fold.n_train, fold.n_test, auc, self.mean_auc, self.std_auc)
            for fold, auc in zip(self.folds, self.aucs)
        ]
        return small_table(spark, rows, _FOLDS_SCHEMA)

    def record(self, training: TrainingSet, search_auc: float | None = None) -> str:
        """Serialise the result and the training set metadata to JSON."""
        record = {
            "fold_aucs": self.aucs,
            "mean_auc": self.mean_auc,
            "std_auc": self.std_auc,
            "folds": [asdict(fold) for fold in self.folds],
            "n_features": len(training.features),
            "n_rows": training.n_rows,
            "latest_date": max(training.dates, default=None),
            "best_params": asdict(self.params),
            "search_auc": search_auc,
        }
        return json.dumps(record, indent=2, default=str)


@dataclass(frozen=True)
class SearchResult:
    """The trials of a hyperparameter search, in sampling order."""

    trials: Sequence[ValidationResult]

    @property
    def best(self) -> ValidationResult:
        """The earliest trial with the highest mean AUC; the first one if none could be scored."""
        return max(
            self.trials,
            key=lambda trial: -1 if trial.mean_auc is None else trial.mean_auc,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial. The L2 penalty and leaf limit are null; MLlib lacks both."""
        rows = [
            (
                number,
                trial.params.n_trees,
                trial.params.max_depth,
                trial.params.learning_rate,
                trial.params.min_leaf_rows,
                None,
                None,
                trial.aucs,
                trial.mean_auc,
                SearchResult(self.trials[:number]).best.mean_auc,
                trial is self.best and trial.mean_auc is not None,
            )
            for number, trial in enumerate(self.trials, start=1)
        ]
        return small_table(spark, rows, _TRIALS_SCHEMA)


def cross_validate(
    training: TrainingSet,
    params: TreeParams,
    k: int = Settings.validation_folds,
    seed: int = Settings.seed,
    gap_months: int = 0,
) -> ValidationResult:
    """Fit the folds concurrently, then compute their exact, unweighted AUCs in one job."""
    folds = plan_folds(training.dates, k, gap_months)

    def fit_and_score(fold: Fold) -> DataFrame:
        model = RankingModel.fit(training, params, seed, fold)
        scored = model.score_vectors(training.rows.filter(fold.tests_on))
        return scored.selectExpr(f"{fold.number} AS fold", "probability", LABEL)

    aucs = {}
    if fit_jobs := [partial(fit_and_score, fold) for fold in folds if fold.n_train]:
        scores = union_all(run_concurrently(training.rows.sparkSession, *fit_jobs))
        by_fold = Grouping(("fold",), count=k, largest=folds[0].n_test)
        aucs = dict(roc_auc(scores, "probability", LABEL, by_fold).take(k))
    return ValidationResult(
        params, folds, [aucs.get(number) for number in range(1, k + 1)]
    )


def sample_params(n_trials: int, seed: int) -> Iterator[TreeParams]:
    """Yield independent random samples from the search space (Bergstra and Bengio, 2012)."""
    rng = random.Random(seed)
    for _ in range(n_trials):
        yield TreeParams(
            n_trees=rng.randint(*TREES_RANGE),
            max_depth=rng.randint(*DEPTH_RANGE),
            learning_rate=math.exp(rng.uniform(*map(math.log, LEARNING_RATE_RANGE))),
            min_leaf_rows=rng.randint(*LEAF_ROWS_RANGE),
        )


def search_params(training: TrainingSet, settings: Settings) -> SearchResult:
    """Run a random search on time-ordered folds. Trials are independent and run concurrently."""
    log_search_budget(settings)
    cv_args = settings.search_folds, settings.seed, settings.fold_gap_months

    def run_trial(candidate: TreeParams) -> ValidationResult:
        params = candidate.under(settings)
        if settings.early_stopping:
            params = tune_tree_count(training, params, settings.seed)
        return cross_validate(training, params, *cv_args)

    trials = [
        partial(run_trial, candidate)
        for candidate in sample_params(settings.trials, settings.seed)
    ]
    search = SearchResult(
        run_concurrently(
            training.rows.sparkSession, *trials, at_once=_MAX_CONCURRENT_TRIALS
        )
    )
    log.info(
        "best mean AUC %s with %s", search.best.mean_auc, search.best.params.to_json()
    )
    return search


def log_search_budget(settings: Settings) -> None:
    """Log the trial and tree budget, as a warning if trials are reduced or trees are capped."""
    is_reduced = settings.trials < Settings.trials or settings.max_trees is not None
    log.log(
        logging.WARNING if is_reduced else logging.INFO,
        "model budget: %d trials (full: %d), at most %d trees (full: %d), %d bins, all rows",
        settings.trials,
        Settings.trials,
        settings.max_trees or TREES_RANGE[1],
        TREES_RANGE[1],
        settings.split_bins,
    )
