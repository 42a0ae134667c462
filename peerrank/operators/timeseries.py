"""Per-entity time series operators. Offsets are in rows, not calendar time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerrank.functions.numeric import divide
from peerrank.functions.sql import aggregate, with_columns, over, quoted

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def forward_fill(
    df: DataFrame, columns: Sequence[str], entity: str = "ticker", time: str = "date"
) -> DataFrame:
    """Forward-fill nulls in each column with the entity's most recent non-null value."""
    window = over([entity], quoted(time), _CUMULATIVE_FRAME)
    return with_columns(
        df, **{column: f"last({quoted(column)}, true) {window}" for column in columns}
    )


def relative_changes(
    df: DataFrame,
    changes: Mapping[str, tuple[str, int]],
    entity: str = "ticker",
    time: str = "date",
    quotient: Callable[[str, str], str] = divide,
) -> DataFrame:
    """For each `name: (column, periods)`, add `column / lag(column, periods) - 1` as `name`."""
    window = over([entity], quoted(time))
    lag_exprs = {
        f"_base_{name}": f"lag({quoted(column)}, {periods}) {window}"
        for name, (column, periods) in changes.items()
    }
    change_exprs = {
        name: f"{quotient(quoted(column), quoted(f'_base_{name}'))} - 1"
        for name, (column, _) in changes.items()
    }
    return with_columns(with_columns(df, **lag_exprs), **change_exprs).drop(*lag_exprs)


def forward_change(
    df: DataFrame,
    column: str,
    output_column: str,
    periods: int,
    entity: str = "ticker",
    time: str = "date",
) -> DataFrame:
    """Add `lead(column, periods) / column - 1`, or null if the current value is zero."""
    lead_expr = f"lead({quoted(column)}, {periods}) {over([entity], quoted(time))}"
    return with_columns(
        df, **{output_column: f"{divide(lead_expr, quoted(column))} - 1"}
    )


def rolling_std(
    df: DataFrame,
    column: str,
    output_column: str,
    count_column: str,
    window_size: int,
    min_values: int = 2,
    entity: str = "ticker",
    time: str = "date",
) -> DataFrame:
    """Add the non-null count and sample standard deviation over the trailing `window_size` rows.

    Spark recomputes a sliding frame for every row. To avoid that, the series is split into blocks
    of `window_size` rows, so each frame is the tail of one block plus the head of the next. Both
    are running aggregates, merged with the pairwise formula of Chan, Golub and LeVeque (1979).
    The cost per row is constant and values are never subtracted from an aggregate, so an outlier
    leaves no floating-point error after it exits the frame.
    """
    value_col, time_col = quoted(column), quoted(time)

    def moment_exprs(prefix: str, order: str) -> dict[str, str]:
        block_window = over([entity, "_block"], order, _CUMULATIVE_FRAME)
        return {
            f"_{prefix}_n": f"count({value_col}) {block_window}",
            f"_{prefix}_mean": f"coalesce(avg({value_col}) {block_window}, 0D)",
            f"_{prefix}_var": f"coalesce(var_pop({value_col}) {block_window}, 0D)",
        }

    head_exprs = moment_exprs("head", time_col)
    tail_exprs = moment_exprs("tail", f"{time_col} DESC")
    numbered = with_columns(df, _row=f"row_number() {over([entity], time_col)}")
    block_moments = with_columns(
        with_columns(
            with_columns(numbered, _block=f"(_row - 1) DIV {window_size}"), **tail_exprs
        ),
        **head_exprs,
    )
    entity_window = over([entity], f"_block, {time_col}")
    # On a block's last row, the head covers the whole frame.
    is_block_end = f"_row = (_block + 1) * {window_size}"
    frame_moments = with_columns(
        block_moments,
        **{
            moment: f"IF({is_block_end}, 0, lag({moment}, {window_size - 1}, 0) {entity_window})"
            for moment in tail_exprs
        },
    )
    n = "(_head_n + _tail_n)"
    sum_of_squares = f"""_head_n * _head_var + _tail_n * _tail_var
        + pow(_head_mean - _tail_mean, 2) * _head_n * _tail_n / {n}"""
    std_expr = (
        f"IF({n} >= {max(2, min_values)}, sqrt(({sum_of_squares}) / ({n} - 1)), NULL)"
    )
    return with_columns(
        frame_moments, **{count_column: n, output_column: std_expr}
    ).drop("_row", "_block", *head_exprs, *tail_exprs)


def last_non_null(column: str, time: str = "date") -> str:
    """Return an aggregate expression for the column's last non-null value in time order."""
    return (
        f"max_by({quoted(column)}, IF({quoted(column)} IS NULL, NULL, {quoted(time)}))"
    )


def resample_month_end(
    df: DataFrame, columns: Sequence[str], entity: str = "ticker", time: str = "date"
) -> DataFrame:
    """Resample to one row per entity and month end, from the entity's first month to its last.

    Each column independently takes its last non-null value of the month. Missing months are
    filled with nulls, so row offsets in the result equal month offsets.
    """
    time_col = quoted(time)
    monthly = aggregate(
        with_columns(df, _month=f"last_day({time_col})"),
        [entity, "_month"],
        **{column: last_non_null(column, time) for column in columns},
    )
    next_month = f"lead(_month) {over([entity], '_month')}"
    spans = with_columns(
        monthly, _span=f"coalesce(int(months_between({next_month}, _month)), 1)"
    )
    return spans.selectExpr("*", "explode(sequence(0, _span - 1)) AS _step").selectExpr(
        quoted(entity),
        f"last_day(add_months(_month, _step)) AS {time_col}",
        *(f"IF(_step = 0, {name}, NULL) AS {name}" for name in map(quoted, columns)),
    )


def compound_returns(
    returns: DataFrame, curves: Mapping[str, str], time: str = "date"
) -> DataFrame:
    """For each `name: column`, add the cumulative product of `1 + column`; null returns count as 0.

    `returns` has one row per date, so the unpartitioned window is bounded by the number of dates.
    """
    cumulative_window = Window.orderBy(time).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return returns.withColumns(
        {
            name: F.product(F.expr(f"1 + coalesce({quoted(column)}, 0D)")).over(
                cumulative_window
            )
            for name, column in curves.items()
        }
    )
