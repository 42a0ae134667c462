"""Histograms of predicted probabilities and approximate metrics from quantile sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.functions.sql import aggregate, with_columns, literal
from peerrank.operators.quantiles import SKETCH_ACCURACY

HISTOGRAM_BINS = 30
# Number of evenly spaced quantiles used to summarize each class's scores.
CLASS_QUANTILES = 1000


def score_histogram(predictions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count scores in equal-width bins over each class's own range.

    Empty bins are included, and the last bin includes its upper edge.
    """

    def edge(index: str) -> str:
        return f"IF({index} = {bins}, high, low + ({index}) * (high - low) / {bins})"

    padding = "IF(min(pred_prob) = max(pred_prob), 0.5D, 0D)"
    ranges = aggregate(
        predictions,
        ["actual_class"],
        low=f"min(pred_prob) - {padding}",
        high=f"max(pred_prob) + {padding}",
    )
    # Safe to broadcast: there are two classes, so `ranges` has two rows.
    approx_binned = with_columns(
        predictions.join(F.broadcast(ranges), "actual_class"),
        guess=f"int(floor((pred_prob - low) / (high - low) * {bins}))",
    )
    # Floating-point division can put a boundary value one bin off, so correct it against the edges.
    bin_expr = f"guess + int(pred_prob >= {edge('guess')}) + int(pred_prob >= {edge('guess + 1')})"
    binned = with_columns(approx_binned, bin=f"least({bin_expr}, {bins})")
    counts = aggregate(binned, [*ranges.columns, "bin"], n="count(*)")
    count_by_bin = "map_from_entries(collect_list(struct(bin, n)))"
    per_class = aggregate(counts, ranges.columns, n=count_by_bin)
    return per_class.selectExpr("*", f"explode(sequence(1, {bins})) AS bin").selectExpr(
        "actual_class",
        "bin",
        f"{edge('bin - 1')} AS bin_start",
        f"{edge('bin')} AS bin_end",
        "coalesce(try_element_at(n, bin), 0) AS n_calls",
    )


def estimate_metrics(predictions: DataFrame) -> DataFrame:
    """Estimate AUC and long-short spread in two aggregations, without sorting the predictions.

    The AUC compares the approximate quantiles of the two classes. Each class's distribution is
    accurate to 1 / (2 * CLASS_QUANTILES) + 1 / SKETCH_ACCURACY, so the AUC error is at most 0.0012.
    Returns are exact for the estimated cutoffs.
    """

    def approx_percentile(value: str, probabilities: str) -> str:
        return f"approx_percentile({value}, {probabilities}, {SKETCH_ACCURACY})"

    midpoints = ",".join(
        str((i + 0.5) / CLASS_QUANTILES) for i in range(CLASS_QUANTILES)
    )
    grid = f"CAST(split({literal(midpoints)}, ',') AS ARRAY<DOUBLE>)"
    sketches = aggregate(
        predictions,
        cuts=approx_percentile("pred_prob", "array(0.2D, 0.8D)"),
        winners=approx_percentile("IF(actual_class = 1, pred_prob, NULL)", grid),
        losers=approx_percentile("IF(actual_class = 0, pred_prob, NULL)", grid),
    )
    net_concordant_pairs = """aggregate(winners, 0D, (total, winner) ->
        aggregate(losers, total, (lead, loser) -> lead + sign(winner - loser)))"""
    auc = f"(1 + {net_concordant_pairs} / {CLASS_QUANTILES**2}) / 2"
    # A scalar subquery lets the first pass share its shuffles with the second.
    estimates = sketches.selectExpr(f"array({auc}, cuts[0], cuts[1])").scalar()
    metrics = aggregate(
        predictions.withColumn("estimates", estimates),
        n_calls="count(*)",
        market_return="avg(realized_return)",
        auc="max(estimates[0])",
        low_cut="max(estimates[1])",
        high_cut="max(estimates[2])",
        top_return="avg(IF(pred_prob >= estimates[2], realized_return, NULL))",
        bottom_return="avg(IF(pred_prob <= estimates[1], realized_return, NULL))",
    )
    return with_columns(metrics, spread="top_return - bottom_return")
