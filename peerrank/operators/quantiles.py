"""Exact, linearly interpolated quantiles within groups of any size.

Spark's `percentile` holds all values of a group in one task's memory, so it is only used for small
groups. Large groups use a two-pass algorithm with minimal shuffle:

1. A mergeable sketch computes a bracket (lower and upper bound) guaranteed to contain each quantile.
2. Values outside the bracket are reduced to counts, leaving about 0.1% of the values. Running
   totals over those locate the two values to interpolate between.

The sketch only affects performance; the result does not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerrank.functions.sql import aggregate, with_columns, literal, name_list, quoted
from peerrank.operators.groups import Grouping, with_aggregates
from peerrank.operators.running import running_totals
from peerrank.runtime import materialize

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Bracket half-width as a fraction of the rows: the sketch's error plus a few extra ranks.
_BRACKET_MARGIN = 5 / SKETCH_ACCURACY


def quantiles_of(column: str) -> str:
    """Return the name of the array column that `with_quantiles` adds for `column`."""
    return f"_{column}_quantiles"


def with_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Grouping | Sequence[str] = (),
) -> DataFrame:
    """Add an array of per-group quantiles for each column, ignoring nulls."""
    grouping = Grouping.of(df, by)
    if grouping.fits_one_task(df):
        return with_aggregates(
            df, grouping, **_percentile_exprs(columns, probabilities)
        )
    group_quantiles = _bracketed_quantiles(df, columns, probabilities, grouping)
    return grouping.attach(df, materialize(group_quantiles, "quantiles"))


def median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a column, or None if it has no non-null values."""
    grouping = Grouping.of(df)
    if grouping.fits_one_task(df):
        quantiles = aggregate(df, **_percentile_exprs([column], [0.5]))
    else:
        quantiles = _bracketed_quantiles(df, [column], [0.5], grouping)
    return quantiles.selectExpr(f"get({quoted(quantiles_of(column))}, 0)").first()[0]


def _percentile_exprs(
    columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, str]:
    probs_sql = literal([float(p) for p in probabilities])
    return {
        quantiles_of(column): f"percentile({quoted(column)}, {probs_sql})"
        for column in columns
    }


def _bracketed_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    grouping: Grouping,
) -> DataFrame:
    """Return one row per group with an array of quantiles for each column.

    A target is a (column, probability) pair. Targets are indexed from 0 in column-major order.
    """
    n_quantiles = len(probabilities)
    target_grouping = Grouping(
        (*grouping.keys, "_target"),
        count=grouping.count * len(columns) * n_quantiles,
        largest=min(grouping.largest, SKETCH_ACCURACY)
        + int(3 * _BRACKET_MARGIN * grouping.largest),
    )
    brackets = materialize(
        _estimate_brackets(df, columns, probabilities, grouping.keys), "brackets"
    )
    candidates = _candidates(
        grouping.attach(df, brackets), columns, n_quantiles, grouping.keys
    )
    value_counts = aggregate(
        candidates, [*target_grouping.keys, "_side", "_value"], _rows="count(*)"
    )
    ranked = with_columns(
        running_totals(value_counts, ["_rows"], ["_side", "_value"], target_grouping),
        _probability=f"{literal([float(p) for p in probabilities])}[_target % {n_quantiles}]",
    )

    def quantile_array_expr(first_target: int) -> str:
        elements = (
            f"max(IF(_target = {first_target + i}, _quantile, NULL))"
            for i in range(n_quantiles)
        )
        return f"array({', '.join(elements)})"

    array_exprs = {
        quantiles_of(column): quantile_array_expr(i * n_quantiles)
        for i, column in enumerate(columns)
    }
    return aggregate(
        _interpolate(ranked, target_grouping.keys), grouping.keys, **array_exprs
    )


def _estimate_brackets(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    keys: Sequence[str],
) -> DataFrame:
    """Compute `_ends` per group: each target's lower and upper bound, or nulls for small samples."""
    bound_probs = [
        min(1.0, max(0.0, p + offset))
        for p in probabilities
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    sketch_exprs = (
        f"""IF(count({value_col}) < {SKETCH_ACCURACY},
               array_repeat(double(NULL), {len(bound_probs)}),
               approx_percentile(double({value_col}), {literal(bound_probs)}, {SKETCH_ACCURACY}))"""
        for value_col in map(quoted, columns)
    )
    return aggregate(df, keys, _ends=f"concat({', '.join(sketch_exprs)})")


def _candidates(
    df: DataFrame, columns: Sequence[str], n_quantiles: int, keys: Sequence[str]
) -> DataFrame:
    """Explode to one row per non-null value and target, and compare each value to its bracket.

    `_side` is -1 below the bracket, 0 inside and 1 above. `_value` is null outside the bracket.
    """
    values_expr = f"CAST(array({name_list(columns)}) AS ARRAY<DOUBLE>)"
    exploded = (
        df.selectExpr(
            *map(quoted, keys),
            "_ends",
            f"posexplode({values_expr}) AS (_column, _value)",
        )
        .filter("_value IS NOT NULL")
        .selectExpr("*", f"explode({literal(list(range(n_quantiles)))}) AS _nth")
    )
    is_below = "_value < _ends[2 * _target]"
    is_above = "_value > _ends[2 * _target + 1]"
    return with_columns(
        with_columns(exploded, _target=f"_column * {n_quantiles} + _nth"),
        _side=f"CASE WHEN {is_below} THEN -1 WHEN {is_above} THEN 1 ELSE 0 END",
        _value=f"IF({is_below} OR {is_above}, NULL, _value)",
    )


def _interpolate(ranked: DataFrame, target_keys: Sequence[str]) -> DataFrame:
    """Linearly interpolate each target's quantile from the one or two values at adjacent ranks."""
    neighbours = with_columns(
        ranked, _position="(_rows_total - 1) * _probability"
    ).filter(
        "_rows_so_far > floor(_position) AND _rows_so_far - _rows <= ceil(_position)"
    )
    return aggregate(
        with_columns(neighbours, _fraction="_position - floor(_position)"),
        target_keys,
        _quantile="""CASE
            WHEN max(abs(_side)) > 0 THEN raise_error('a quantile lies outside its bracket')
            WHEN min(_value) = max(_value) THEN min(_value)
            ELSE (1 - max(_fraction)) * min(_value) + max(_fraction) * max(_value) END""",
    )
