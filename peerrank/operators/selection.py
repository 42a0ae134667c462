"""Row and column selection: top-k per group, date coverage filters, splits and renames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from peerrank.functions.sql import with_columns, is_in, literal, over, quoted
from peerrank.operators.groups import rows_per_date


def top_per_group(
    df: DataFrame, by: Sequence[str], order: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `k` rows of each group by the SQL ordering `order`, ranked from 1.

    Spark applies the limit in every task before the shuffle, so skewed groups stay small.
    """
    return with_columns(df, **{rank: f"row_number() {over(by, order)}"}).filter(
        f"{quoted(rank)} <= {k}"
    )


def drop_sparse_dates(df: DataFrame, min_rows: int, column: str = "date") -> DataFrame:
    """Keep dates with at least `min_rows` rows, using a filter that is pushed down to the scan."""
    return df.filter(is_in(quoted(column), rows_per_date(df, column, min_rows)))


def latest_snapshot(
    df: DataFrame, min_rows: int = 1, column: str = "date"
) -> DataFrame:
    """Return the rows for the latest date with at least `min_rows` rows; empty if none qualifies."""
    eligible_dates = list(rows_per_date(df, column, min_rows))
    return df.filter(is_in(quoted(column), eligible_dates[-1:]))


def split_by_date(
    df: DataFrame, train_end: date, test_start: date, column: str = "date"
) -> tuple[DataFrame, DataFrame]:
    """Split into a train set up to `train_end` and a test set from `test_start`, both inclusive."""
    if test_start <= train_end:
        raise ValueError(
            "test_start must lie after train_end, or rows would be on both sides"
        )
    date_col = quoted(column)
    return df.filter(f"{date_col} <= {literal(train_end)}"), df.filter(
        f"{date_col} >= {literal(test_start)}"
    )


def conform_columns(
    df: DataFrame,
    target_columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select `target_columns` in order, skipping duplicates and missing columns.

    `aliases` maps a legacy name to the current one, and applies only where the current name is
    absent. Name matching is case-sensitive.
    """
    names = list(df.columns)
    for old_name, new_name in (aliases or {}).items():
        if old_name in names and new_name not in names:
            names[names.index(old_name)] = new_name
    # Select by position, since Spark's case-insensitive resolution conflates `Sector` and `sector`.
    by_position = df.toDF(*(f"_{position}" for position in range(len(names))))
    selected_columns = [name for name in dict.fromkeys(target_columns) if name in names]
    return by_position.selectExpr(
        *(f"_{names.index(name)} AS {quoted(name)}" for name in selected_columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
