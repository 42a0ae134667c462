"""Filter predictions, assign classes and confidence tiers, and measure their accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerrank.columns import FORWARD_RETURN
from peerrank.factors.panel import top_k_by_sector
from peerrank.functions.numeric import is_finite, fraction_where
from peerrank.functions.sql import aggregate, with_columns, literal
from peerrank.operators.selection import latest_snapshot

CLASS_THRESHOLD = 0.5
HIGH_CONFIDENCE = 0.60
MEDIUM_CONFIDENCE = 0.45
MIN_SNAPSHOT_PREDICTIONS = 20

IS_RESOLVED = f"{is_finite('pred_prob')} AND {is_finite('realized_return')} AND actual_class IN (0, 1)"


def get_resolved_predictions(predictions: DataFrame) -> DataFrame:
    """Return the distinct predictions that have both a valid probability and a known outcome."""
    return predictions.filter(IS_RESOLVED).distinct()


def backtest_to_predictions(results: DataFrame) -> DataFrame:
    """Rename the columns of stored backtest results to match the predictions schema."""
    return results.withColumnsRenamed(
        {"date": "call_date", FORWARD_RETURN: "realized_return"}
    )


def predicted_class(probability: str, threshold: float = CLASS_THRESHOLD) -> str:
    """Build a SQL expression that is 1 at or above the threshold and 0 below it."""
    return f"int({probability} >= {literal(threshold)})"


def confidence_tier(
    probability: str, high: float = HIGH_CONFIDENCE, medium: float = MEDIUM_CONFIDENCE
) -> str:
    """Build a SQL expression for the tier: 'HIGH', 'MED' or 'LOW'. Lower bounds are inclusive."""
    return f"""CASE WHEN {probability} >= {literal(high)} THEN 'HIGH'
                    WHEN {probability} >= {literal(medium)} THEN 'MED'
                    ELSE 'LOW' END"""


def classify(predictions: DataFrame) -> DataFrame:
    """Add the predicted class, a correctness flag and display columns."""
    return with_columns(
        predictions,
        pred_class=predicted_class("pred_prob"),
        correct=f"{predicted_class('pred_prob')} = actual_class",
        tier=confidence_tier("pred_prob"),
        whole_percent="try_cast(rint(100 * pred_prob) AS BIGINT)",
        outperformed="IF(actual_class = 1, 'YES', 'NO')",
    )


def compute_hit_rates(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute overall and high-confidence hit rates per group. Supports streaming DataFrames."""
    return aggregate(
        classify(predictions),
        by,
        n_calls="count(*)",
        hit_rate=fraction_where("correct"),
        n_high="count_if(tier = 'HIGH')",
        high_hit_rate=fraction_where("IF(tier = 'HIGH', correct, NULL)"),
    )


def calibration_by_tier(predictions: DataFrame) -> DataFrame:
    """Compare the mean predicted probability with realized outcomes per confidence tier."""
    return aggregate(
        classify(predictions),
        ["tier"],
        n_calls="count(*)",
        mean_prob="avg(pred_prob)",
        outperform_rate="avg(actual_class)",
        hit_rate=fraction_where("correct"),
        mean_return="avg(realized_return)",
    )


def get_latest_snapshot(
    predictions: DataFrame, min_count: int = MIN_SNAPSHOT_PREDICTIONS
) -> DataFrame:
    """Return each sector's top predictions on the latest date with at least `min_count` rows.

    The result is empty if no date qualifies.
    """
    latest = latest_snapshot(predictions, min_count, "call_date").filter(
        "sector IS NOT NULL"
    )
    return classify(top_k_by_sector(latest, "pred_prob")).select(
        "sector",
        "sector_rank",
        "ticker",
        "call_date",
        "pred_prob",
        "tier",
        "realized_return",
        "actual_class",
        "correct",
    )


def snapshot_accuracy(top_predictions: DataFrame) -> DataFrame:
    """Summarize a snapshot's overall and high-confidence accuracy in a single row."""
    return aggregate(
        top_predictions,
        call_date="max(call_date)",
        n_calls="count(*)",
        n_correct="count_if(correct)",
        accuracy=fraction_where("correct"),
        n_high="count_if(tier = 'HIGH')",
        n_high_correct="count_if(tier = 'HIGH' AND correct)",
        high_accuracy=fraction_where("IF(tier = 'HIGH', correct, NULL)"),
    )
