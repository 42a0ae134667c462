"""Gradient-boosted trees (Friedman, 2001) estimating the probability of sector outperformance."""

from __future__ import annotations

import json
import math
import re
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from peerrank.columns import LABEL
from peerrank.files import HadoopPath
from peerrank.functions.sql import with_columns
from peerrank.model.folds import Fold
from peerrank.model.training import MISSING_SENTINEL, TrainingSet, with_vectors
from peerrank.settings import Settings

# Early stopping holds out this fraction of the latest rows for validation, and stops when a tree
# improves validation loss by less than the tolerance.
VALIDATION_FRACTION = 0.2
STOPPING_TOLERANCE = 1e-5

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for one fit. The defaults are in the middle of the search ranges."""

    n_trees: int = 400
    max_depth: int = 4
    learning_rate: float = 0.05
    min_leaf_rows: int = 35
    split_bins: int = Settings.split_bins

    def within(self, max_trees: int | None) -> TreeParams:
        """Return these hyperparameters with `n_trees` capped at `max_trees`."""
        return (
            self
            if max_trees is None
            else replace(self, n_trees=min(self.n_trees, max_trees))
        )

    def under(self, settings: Settings) -> TreeParams:
        """Return a copy with the tree limit and bin count from `settings` applied."""
        return replace(self.within(settings.max_trees), split_bins=settings.split_bins)

    def to_json(self) -> str:
        """Serialize the hyperparameters as a JSON object."""
        return json.dumps(asdict(self))


@dataclass(frozen=True)
class RankingModel:
    """A fitted GBT model with the metadata needed for scoring: feature order and hyperparameters."""

    trees: GBTClassificationModel
    features: tuple[str, ...]
    params: TreeParams
    flagged: tuple[int, ...] = ()

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        params: TreeParams,
        seed: int = Settings.seed,
        fold: Fold | None = None,
    ) -> RankingModel:
        """Fit on all weighted rows, or on the training rows of one fold."""
        train_df = (
            training_set.rows
            if fold is None
            else training_set.rows.filter(fold.trains_on)
        )
        return cls(
            _build_estimator(params, seed).fit(train_df),
            training_set.features,
            params,
            training_set.flagged,
        )

    def vectorize(self, panel: DataFrame) -> DataFrame:
        """Add the `features` vector column in this model's feature order."""
        return with_vectors(panel, self.features, self.flagged)

    def score(self, panel: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the outperformance probability. Features are resolved by name and may be null."""
        return self.score_vectors(self.vectorize(panel), output_col).drop("features")

    def score_vectors(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Like `score`, for rows that already have the `features` vector column."""
        scored_df = self.trees.transform(df).withColumnRenamed(
            "probability", "_chances"
        )
        scored_df = scored_df.withColumn(output_col, vector_to_array("_chances")[1])
        return scored_df.drop("rawPrediction", "_chances", "prediction")

    def split_points(self) -> dict[int, list[float]]:
        """Return the split thresholds of each feature the trees use, keyed by feature index."""
        thresholds: dict[int, list[float]] = {}
        for feature_index, threshold in sorted(
            set(_SPLIT_PATTERN.findall(self.trees.toDebugString))
        ):
            if (flag_index := int(feature_index) - len(self.features)) >= 0:
                feature_index = self.flagged[flag_index]
                threshold = MISSING_SENTINEL
            thresholds.setdefault(int(feature_index), []).append(float(threshold))
        return thresholds

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        self.trees.write().session(spark).save(f"{path}/trees")
        metadata = {
            "features": self.features,
            "flagged": self.flagged,
            "params": asdict(self.params),
        }
        HadoopPath(spark, f"{path}/about.json").create_text(
            json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RankingModel:
        """Read a model written by `save`."""
        metadata = json.loads(HadoopPath(spark, f"{path}/about.json").read_text())
        trees = GBTClassificationModel.read().session(spark).load(f"{path}/trees")
        features = tuple(metadata["features"])
        flagged = tuple(metadata.get("flagged", ()))
        return cls(trees, features, TreeParams(**metadata["params"]), flagged)


def tune_tree_count(
    training_set: TrainingSet, params: TreeParams, seed: int
) -> TreeParams:
    """Return `params` with the tree count chosen by early stopping, holding out the latest rows.

    MLlib stops at the first tree that does not improve validation loss, and gives the initial tree
    full weight. The count therefore has a lower bound, capped at half of `n_trees`, so that the
    later trees together carry about as much weight as the initial one.
    """
    validation_start = int((1 - VALIDATION_FRACTION) * training_set.n_rows)
    if not validation_start:
        return params
    df = with_columns(training_set.rows, watched=f"row_index >= {validation_start}")
    validation_params = {
        "validationIndicatorCol": "watched",
        "validationTol": STOPPING_TOLERANCE,
    }
    best_n_trees = (
        _build_estimator(params, seed, **validation_params).fit(df).getNumTrees
    )
    min_trees = min(math.ceil(1 / params.learning_rate), params.n_trees // 2)
    return params.within(max(best_n_trees, min_trees))


def _build_estimator(params: TreeParams, seed: int, **kwargs: object) -> GBTClassifier:
    return GBTClassifier(
        labelCol=LABEL,
        weightCol="weight",
        maxIter=params.n_trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        minInstancesPerNode=params.min_leaf_rows,
        maxBins=params.split_bins,
        seed=seed,
        **kwargs,
    )
