"""Winsorization, imputation and z-scores per group: a date, sector, stock or the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerrank.functions.numeric import clip, finite_or_null
from peerrank.functions.sql import aggregate, with_columns, literal, quoted
from peerrank.operators.groups import Grouping, with_aggregates
from peerrank.operators.quantiles import quantiles_of, with_quantiles

CLIP_QUANTILES = (0.01, 0.99)
ZSCORE_EPSILON = 1e-8


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    by: Grouping | Sequence[str] = (),
    bounds: tuple[float, float] = CLIP_QUANTILES,
) -> DataFrame:
    """Clip each column to the exact lower and upper quantiles of its group.

    Nulls stay null. Infinities count as values, but a non-finite quantile is ignored as a bound.
    """
    clip_exprs = {}
    for column in columns:
        low, high = (
            finite_or_null(f"{quoted(quantiles_of(column))}[{i}]") for i in (0, 1)
        )
        clip_exprs[column] = clip(quoted(column), low, high)
    with_bounds = with_quantiles(df, columns, bounds, by)
    return with_columns(with_bounds, **clip_exprs).drop(*map(quantiles_of, columns))


def impute_median(
    df: DataFrame, columns: Sequence[str], by: Grouping | Sequence[str] = ()
) -> DataFrame:
    """Fill each column's nulls with the exact group median. All-null groups stay null.

    A null check is far cheaper than a median, so columns without nulls are found and skipped.
    """
    has_nulls = aggregate(
        df, **{c: f"bool_or({quoted(c)} IS NULL)" for c in columns}
    ).first()
    to_impute = [column for column in columns if has_nulls[column]]
    if not to_impute:
        return df
    fill_exprs = {
        c: f"coalesce({quoted(c)}, {quoted(quantiles_of(c))}[0])" for c in to_impute
    }
    return with_columns(with_quantiles(df, to_impute, [0.5], by), **fill_exprs).drop(
        *map(quantiles_of, to_impute)
    )


def winsorize_and_impute(
    df: DataFrame, columns: Sequence[str], by: Grouping | Sequence[str] = ()
) -> DataFrame:
    """Winsorize and median-impute from one set of quantiles, as clipping preserves the median."""
    clean_exprs = {}
    for column in columns:
        low, high, median = (
            finite_or_null(f"{quoted(quantiles_of(column))}[{i}]") for i in range(3)
        )
        clean_exprs[column] = f"coalesce({clip(quoted(column), low, high)}, {median})"
    with_bounds = with_quantiles(df, columns, [*CLIP_QUANTILES, 0.5], by)
    return with_columns(with_bounds, **clean_exprs).drop(*map(quantiles_of, columns))


def null_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return with_columns(
        df, **{column: finite_or_null(quoted(column)) for column in columns}
    )


def zscores(
    df: DataFrame, columns: Sequence[str], suffix: str, by: Grouping | Sequence[str]
) -> DataFrame:
    """Add `<column><suffix>`: the z-score within the group, using the sample standard deviation.

    The score is null for groups with fewer than two values. Constant groups are special-cased to
    exactly 0, since the tiny divisor would otherwise amplify floating-point error in the mean.
    """
    stat_exprs, zscore_exprs = {}, {}
    for i, column in enumerate(columns):
        value = quoted(column)
        for statistic in ("avg", "stddev_samp", "min", "max"):
            stat_exprs[f"_{statistic}_{i}"] = f"{statistic}({value})"
        mean = f"IF(_min_{i} = _max_{i}, _min_{i}, _avg_{i})"
        denominator = f"_stddev_samp_{i} + {literal(ZSCORE_EPSILON)}"
        zscore_exprs[column + suffix] = f"({value} - {mean}) / ({denominator})"
    with_stats = with_aggregates(df, Grouping.of(df, by), **stat_exprs)
    return with_columns(with_stats, **zscore_exprs).drop(*stat_exprs)
