"""Build a single-row backtest summary and render it as a text report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row

from peerrank.evaluation.metrics import ranking_metrics
from peerrank.functions.sql import aggregate, literal
from peerrank.operators.groups import Grouping


def backtest_summary(
    predictions: DataFrame, train_end: date, test_start: date, best_params: str
) -> DataFrame:
    """Return one row with the backtest's windows, metrics, grade and JSON-encoded parameters."""
    n_rows, test_end = aggregate(
        predictions, n_calls="count(*)", test_end="max(call_date)"
    ).first()
    return ranking_metrics(
        predictions, Grouping((), count=1, largest=n_rows)
    ).selectExpr(
        f"{literal(train_end)} AS train_end",
        f"{literal(test_start)} AS test_start",
        f"date({literal(test_end)}) AS test_end",
        "*",
        f"{literal(best_params)} AS best_params",
    )


def render_report(summary: Row, train_start: date) -> str:
    """Render a `backtest_summary` row as text, showing null values as 'n/a'."""

    def format_value(value: object, format_spec: str = "") -> str:
        return "n/a" if value is None else format(value, format_spec)

    fields = {
        "Training window": f"{train_start} to {summary.train_end}",
        "Test window": f"{summary.test_start} to {format_value(summary.test_end)}",
        "Calls": format_value(summary.n_calls, ","),
        "AUC": f"{format_value(summary.auc, '.4f')} ({format_value(summary.grade)})",
        "Hit rate": format_value(summary.hit_rate, ".1%"),
        "Top fifth's return": format_value(summary.top_return, "+.2%"),
        "Bottom fifth's return": format_value(summary.bottom_return, "+.2%"),
        "Market return": format_value(summary.market_return, "+.2%"),
        "Long-short spread": format_value(summary.spread, "+.2%"),
        "Parameters": summary.best_params,
    }
    body = "".join(f"{title + ':':<23}{value}\n" for title, value in fields.items())
    return f"Backtest on unseen months\n\n{body}"
