"""Permutation importance (Breiman, 2001): the drop in accuracy when one feature is permuted."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerrank.columns import LABEL, PANEL_KEY
from peerrank.evaluation.calls import CLASS_THRESHOLD, predicted_class
from peerrank.functions.sql import aggregate, with_columns, name_list, over
from peerrank.model import rescoring
from peerrank.model.classifier import RankingModel
from peerrank.runtime import register_pickle_by_value, small_table
from peerrank.settings import Settings

TOP_FEATURES = 20
# Values are permuted within random blocks of about this many rows.
BLOCK_ROWS = 5000

_BLOCKS_PER_TASK = 20
_IS_CORRECT_EXPR = f"int({predicted_class('probability')} = {LABEL})"
_SCHEMA = (
    "feature string, baseline_accuracy double, importance double, importance_rank int, "
    "in_top boolean"
)

register_pickle_by_value(rescoring)


def permutation_importance(
    model: RankingModel,
    rows: DataFrame,
    repeats: int = Settings.importance_repeats,
    seed: int = Settings.seed,
) -> DataFrame:
    """Rank features by importance, using labelled `rows` with the panel key and `features`.

    All features and repeats are scored in one job. A permuted value that falls in the same bin as
    the original cannot change the prediction, so those rows are not rescored.
    """
    scored = with_columns(model.score_vectors(rows), was_right=_IS_CORRECT_EXPR)
    n_rows, baseline = aggregate(
        scored, n_rows="count(*)", accuracy="avg(was_right)"
    ).first()
    accuracy_drops = {}
    if n_rows and model.split_points():
        lost_counts = _count_lost_correct_predictions(
            model, scored, n_rows, repeats, seed
        ).take(len(model.features))
        accuracy_drops = {
            position: n / (n_rows * repeats) for position, n in lost_counts
        }
    importances = {
        name: accuracy_drops.get(position, 0.0)
        for position, name in enumerate(model.features)
    }
    return _rank_importances(rows.sparkSession, importances, baseline)


def placeholder_importance(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Return zero importances with a null baseline, for use when no model could be fitted."""
    return _rank_importances(spark, dict.fromkeys(features, 0.0), None)


def with_permuted_values(
    rows: DataFrame, n_rows: int, repeats: int, seed: int, values: Column | None = None
) -> DataFrame:
    """Return each row once per repeat with its original (`own`) and permuted (`drawn`) values.

    A seeded hash of the key assigns rows to blocks and orders each block. Each row takes the next
    row's values, wrapping around at the end of the block. Every row's values are used exactly
    once, each task sorts only its own blocks, and task retries are deterministic. If given,
    `values` is used instead of the full feature vector.
    """
    n_blocks = math.ceil(n_rows / BLOCK_ROWS)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, n_blocks * repeats // _BLOCKS_PER_TASK)
    original_values = vector_to_array("features") if values is None else values
    replicated = rows.withColumn("own", original_values).selectExpr(
        "* EXCEPT (features)", f"explode(sequence(1, {repeats})) AS repeat"
    )
    hashed = with_columns(
        replicated, _lot=f"xxhash64({seed}, repeat, {name_list(PANEL_KEY)})"
    )
    hashed = with_columns(hashed, _block=f"pmod(_lot, {n_blocks})").repartition(
        n_partitions, "repeat", "_block"
    )
    window = over(["repeat", "_block"], "_lot")
    return with_columns(
        hashed, drawn=f"coalesce(lead(own) {window}, first(own) {window})"
    )


def _count_lost_correct_predictions(
    model: RankingModel, scored: DataFrame, n_rows: int, repeats: int, seed: int
) -> DataFrame:
    """Sum the net correct predictions `lost` over all repeats, per used feature `position`."""
    trees = rescoring.parse_binned_trees(
        model.trees.toDebugString, model.trees.treeWeights
    )
    slot_to_feature = [*range(len(model.features)), *model.flagged]
    positions = [slot_to_feature[slot] for slot in trees.points]
    bin_udf = F.arrow_udf(
        lambda vectors: rescoring.bin_features(vectors, trees), "array<int>"
    )
    permuted = with_permuted_values(
        scored, n_rows, repeats, seed, bin_udf(vector_to_array("features"))
    )
    labelled = permuted.select("own", "drawn", LABEL, "was_right").dropna(subset=LABEL)
    rescore = partial(
        rescoring.calls_lost,
        trees=trees,
        positions=positions,
        threshold=CLASS_THRESHOLD,
    )
    partial_counts = labelled.mapInArrow(rescore, "position bigint, lost bigint")
    return aggregate(partial_counts, ["position"], lost="sum(lost)")


def _rank_importances(
    spark: SparkSession, importances: dict[str, float], baseline: float | None
) -> DataFrame:
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, baseline, importances[name], rank, rank <= TOP_FEATURES)
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return small_table(spark, rows, _SCHEMA)
