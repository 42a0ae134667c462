"""Data profiling: row counts, date ranges, null rates and value distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerrank.functions.sql import aggregate, with_columns, literal, over, quoted
from peerrank.operators.cross_section import CLIP_QUANTILES
from peerrank.operators.groups import with_constants
from peerrank.operators.quantiles import SKETCH_ACCURACY


def panel_summary(
    df: DataFrame, entity: str = "ticker", time: str = "date", **extra_aggregates: str
) -> DataFrame:
    """Return one row with the row count, entity count, date range and any extra aggregates."""
    return aggregate(
        df,
        n_rows="count(*)",
        n_tickers=f"count(DISTINCT {quoted(entity)})",
        first_date=f"min({quoted(time)})",
        last_date=f"max({quoted(time)})",
        **extra_aggregates,
    )


def null_rates(
    df: DataFrame, columns: Sequence[str], max_null_rate: float = 0.0
) -> DataFrame:
    """Return the null count and null rate per column, flagging rates above `max_null_rate`."""
    null_counts = ", ".join(
        f"{literal(name)}, count_if({quoted(name)} IS NULL)" for name in columns
    )
    return (
        aggregate(df, n_rows="count(*)", nulls=f"map({null_counts})")
        .selectExpr("n_rows", "explode(nulls) AS (column_name, n_nulls)")
        .selectExpr(
            "column_name", "n_nulls", "try_divide(n_nulls, n_rows) AS null_rate"
        )
        .selectExpr(
            "*", f"coalesce(null_rate > {literal(max_null_rate)}, false) AS flagged"
        )
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and share per value of each categorical column in a single pass."""
    map_entries = ", ".join(
        f"{literal(column)}, string({quoted(column)})" for column in columns
    )
    unpivoted = df.selectExpr(f"explode(map({map_entries})) AS (dimension, category)")
    counts = aggregate(unpivoted, ["dimension", "category"], n_rows="count(*)")
    return with_columns(counts, share=f"n_rows / sum(n_rows) {over(['dimension'])}")


def estimate_clip_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's clip bounds and median, with an exact count of out-of-bounds values.

    The relative rank error of an estimate is at most 1 / `SKETCH_ACCURACY`. `df` is scanned twice.
    """
    low, high = CLIP_QUANTILES
    probabilities = literal([low, 0.5, high])
    quantile_exprs, summary_exprs = {}, []
    for i, column in enumerate(columns):
        value, quantiles = quoted(column), f"_cuts_{i}"
        quantile_exprs[quantiles] = (
            f"approx_percentile({value}, {probabilities}, {SKETCH_ACCURACY})"
        )
        summary_exprs.append(
            f"""struct(
                {literal(column)} AS factor,
                count({value}) AS n_values,
                max({quantiles}[0]) AS lower_bound,
                max({quantiles}[1]) AS median_value,
                max({quantiles}[2]) AS upper_bound,
                count_if({value} < {quantiles}[0] OR {value} > {quantiles}[2]) AS n_clipped)"""
        )
    with_bounds = with_constants(df, aggregate(df, **quantile_exprs))
    return aggregate(
        with_bounds, factors=f"array({', '.join(summary_exprs)})"
    ).selectExpr("inline(factors)")
