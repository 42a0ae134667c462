"""Exact ranking metrics computed from predictions aggregated by distinct score.

Predictions are first reduced to one row per group and score, which collapses ties. Running totals
then give each score its rank range. The area under the ROC curve is a sum over those ranks
(Hanley and McNeil, 1982). Conditions such as "at or above the 80% quantile" also use ranks, so the
cutoff value is never computed and floating-point error cannot affect the comparison.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerrank.columns import FORWARD_RETURN, LABEL
from peerrank.evaluation.calls import predicted_class
from peerrank.functions.sql import aggregate, with_columns, literal, over, quoted
from peerrank.operators.groups import Grouping
from peerrank.operators.running import running_totals
from peerrank.operators.timeseries import compound_returns
from peerrank.runtime import small_table

log = logging.getLogger(__name__)

QUINTILES = 5
MIN_PREDICTIONS_PER_YEAR = 50
MIN_PREDICTIONS_PER_SECTOR = 30
# Minimum AUC for each grade.
AUC_GRADE_THRESHOLDS = {
    "strong": 0.60,
    "decent": 0.55,
    "weak": 0.52,
    "near-random": 0.0,
}

# Each `aggregate_by_score` row covers the zero-based ranks from _FIRST_RANK through _LAST_RANK.
_FIRST_RANK = "(calls_so_far - calls)"
_LAST_RANK = "(calls_so_far - 1)"


def aggregate_by_score(predictions: DataFrame, grouping: Grouping) -> DataFrame:
    """Count predictions and positives and sum returns per group and score, with running counts."""
    score_totals = aggregate(
        predictions,
        [*grouping.keys, "pred_prob"],
        calls="count(*)",
        winners="sum(actual_class)",
        returns="sum(realized_return)",
    )
    return running_totals(score_totals, ["calls", "winners"], ["pred_prob"], grouping)


def ranking_metrics(
    predictions: DataFrame, by: Grouping | Sequence[str] = ()
) -> DataFrame:
    """Compute AUC, hit rate and top-quintile, bottom-quintile and overall mean returns per group.

    Ties count as 0.5 in the AUC, which is null unless both classes are present. Each quintile
    includes all predictions tied at its cutoff.
    """
    grouping = Grouping.of(predictions, by)
    negatives_below = f"({_FIRST_RANK} - (winners_so_far - winners))"
    u_statistic = f"sum(winners * ({negatives_below} + (calls - winners) / 2))"
    n_correct = f"IF({predicted_class('pred_prob')} = 1, winners, calls - winners)"
    metrics = aggregate(
        aggregate_by_score(predictions, grouping),
        grouping.keys,
        n_calls="coalesce(sum(calls), 0)",
        auc=f"try_divide({u_statistic}, double(sum(winners)) * sum(calls - winners))",
        hit_rate=f"sum({n_correct}) / sum(calls)",
        top_return=_mean_return(f"{_LAST_RANK} >= {_rank_at_or_above(QUINTILES - 1)}"),
        bottom_return=_mean_return(f"{_FIRST_RANK} <= {_rank_at_or_below(1)}"),
        market_return=_mean_return("true"),
    )
    return with_columns(
        metrics, spread="top_return - bottom_return", grade=grade("auc")
    )


def roc_auc(
    df: DataFrame, score: str, label: str, by: Grouping | Sequence[str] = ()
) -> DataFrame:
    """Compute the exact `auc` of any score column against a 0/1 label, per group."""
    grouping = Grouping.of(df, by)
    predictions = with_columns(
        df, pred_prob=quoted(score), actual_class=quoted(label), realized_return="0D"
    )
    return ranking_metrics(predictions, grouping).select(*grouping.keys, "auc")


def grade(auc: str) -> str:
    """Build a SQL expression that maps an AUC to a signal strength grade, preserving nulls."""
    cases = (
        f"WHEN {auc} >= {literal(min_auc)} THEN {literal(name)}"
        for name, min_auc in AUC_GRADE_THRESHOLDS.items()
    )
    return f"CASE {' '.join(cases)} END"


def with_prediction_year(predictions: DataFrame) -> DataFrame:
    """Add the calendar year of each prediction."""
    return with_columns(predictions, call_year="year(call_date)")


def metrics_by_year(
    predictions: DataFrame,
    min_count: int = MIN_PREDICTIONS_PER_YEAR,
    by: Grouping | Sequence[str] = ("call_year",),
) -> DataFrame:
    """Compute AUC and top-quintile return for years with enough predictions and both classes."""
    return _eligible_group_metrics(
        with_prediction_year(predictions), by, "call_year", min_count
    )


def metrics_by_sector(
    predictions: DataFrame,
    min_count: int = MIN_PREDICTIONS_PER_SECTOR,
    by: Grouping | Sequence[str] = ("sector",),
) -> DataFrame:
    """Compute AUC and top-quintile return for sectors with enough predictions and both classes.

    Sectors are ranked by AUC. The unpartitioned window sorts only one row per sector.
    """
    metrics = _eligible_group_metrics(
        predictions.filter("sector IS NOT NULL"), by, "sector", min_count
    )
    return with_columns(
        metrics, auc_rank=f"row_number() {over([], 'auc DESC, sector')}"
    )


def cumulative_curves(
    predictions: DataFrame, by: Grouping | Sequence[str] = ("call_date",)
) -> DataFrame:
    """Compute per-date and compounded returns for the top quintile, bottom quintile and market.

    Six-month returns are compounded every month although they overlap. The curves are for
    comparing the three groups and do not represent portfolio value.
    """
    curves = {
        f"{group}_curve": f"{group}_return" for group in ("top", "bottom", "market")
    }
    returns = ranking_metrics(predictions, by).select("call_date", *curves.values())
    return compound_returns(returns, curves, "call_date")


def quintile_returns(
    predictions: DataFrame, by: Grouping | Sequence[str] = ()
) -> DataFrame:
    """Compute the mean percentage return per quintile of the pooled scores. Ties share a quintile.

    If a single score spans a whole quintile, two edges coincide and the quintiles are undefined.
    In that case a failed check is logged and the result is empty.
    """
    edges_below = " + ".join(
        f"int({_FIRST_RANK} > {_rank_at_or_below(edge)})"
        for edge in range(1, QUINTILES)
    )
    spans_quintile = " OR ".join(
        f"{_FIRST_RANK} <= {_rank_at_or_below(edge)} "
        f"AND {_LAST_RANK} >= {_rank_at_or_above(edge + 1)}"
        for edge in range(QUINTILES)
    )
    quintile_stats = aggregate(
        with_columns(
            aggregate_by_score(predictions, Grouping.of(predictions, by)),
            quintile=f"1 + {edges_below}",
        ),
        ["quintile"],
        n_calls="sum(calls)",
        mean_return_pct="100 * sum(returns) / sum(calls)",
        repeated_edge=f"bool_or({spans_quintile})",
    )
    rows = sorted(quintile_stats.take(QUINTILES))
    if any(row.repeated_edge for row in rows):
        log.warning(
            "check quintile_edges_distinct failed: too many calls share one probability"
        )
        rows = []
    return small_table(predictions.sparkSession, rows, quintile_stats.schema).drop(
        "repeated_edge"
    )


def factor_metrics(panel: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute baseline metrics by using each factor of a labelled panel as the model score."""
    scores = ", ".join(f"{literal(factor)}, {quoted(factor)}" for factor in factors)
    predictions = panel.selectExpr(
        f"explode(map({scores})) AS (factor, pred_prob)",
        f"{LABEL} AS actual_class",
        f"{FORWARD_RETURN} AS realized_return",
    ).filter("pred_prob IS NOT NULL")
    metrics = ranking_metrics(
        predictions, Grouping(("factor",), len(factors), panel.count())
    )
    factors_df = small_table(
        panel.sparkSession, [(factor,) for factor in factors], "factor string"
    )
    return factors_df.join(metrics, "factor", "left").selectExpr(
        "factor",
        "coalesce(n_calls, 0) AS n_rows",
        "auc",
        "top_return",
        "bottom_return",
        "spread",
    )


def _eligible_group_metrics(
    predictions: DataFrame, by: Grouping | Sequence[str], key: str, min_count: int
) -> DataFrame:
    metrics = ranking_metrics(predictions, by).filter(
        f"n_calls >= {min_count} AND auc IS NOT NULL"
    )
    return metrics.select(key, "n_calls", "auc", "top_return")


def _mean_return(condition: str) -> str:
    return f"sum(IF({condition}, returns, NULL)) / sum(IF({condition}, calls, NULL))"


def _rank_at_or_below(edge: int) -> str:
    """Build SQL for the last rank at or below the `edge` / 5 quantile, using integer arithmetic."""
    return f"({edge} * (calls_total - 1) DIV {QUINTILES})"


def _rank_at_or_above(edge: int) -> str:
    return f"(({edge} * (calls_total - 1) + {QUINTILES - 1}) DIV {QUINTILES})"
