"""Running totals and ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerrank.functions.sql import aggregate, with_columns, name_list, over, quoted
from peerrank.operators.groups import Grouping
from peerrank.runtime import materialize

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def running_totals(
    df: DataFrame,
    count_columns: Sequence[str],
    order_by: Sequence[str],
    by: Grouping | Sequence[str] = (),
) -> DataFrame:
    """Add `<name>_so_far` (inclusive running sum) and `<name>_total` for each non-null count column.

    `order_by` must be unique within a group, so aggregate ties first. Groups too large for one
    task are range-partitioned on that ordering. Each partition is summed independently and then
    offset by the totals of the preceding ones, using a lookup table with one row per range.
    """
    grouping = Grouping.of(df, by)
    keys, order = grouping.keys, name_list(order_by)
    if grouping.fits_one_task(df):
        return _windowed_totals(df, count_columns, keys, order)

    # Range bounds are sampled, so materialize to give both consumers below the same partitions.
    partitioned = with_columns(
        df.repartitionByRange(*keys, *order_by), _range="spark_partition_id()"
    )
    partitioned = materialize(partitioned, "ranges")
    # Each partition adds at most one extra (group, range) pair and is stored in at least one file.
    max_ranges = grouping.count + len(partitioned.inputFiles())
    range_grouping = Grouping(
        (*keys, "_range"), count=max_ranges, largest=grouping.largest
    )
    range_sums = aggregate(
        partitioned,
        range_grouping.keys,
        **{name: f"sum({name})" for name in count_columns},
    )
    offsets = with_columns(
        _windowed_totals(range_sums, count_columns, keys, "_range"),
        **{f"{name}_so_far": f"{name}_so_far - {name}" for name in count_columns},
    )
    with_offsets = range_grouping.attach(
        partitioned, materialize(offsets.drop(*count_columns), "offsets")
    )
    range_window = over(range_grouping.keys, order, _CUMULATIVE_FRAME)
    running_exprs = {
        f"{name}_so_far": f"{name}_so_far + sum({name}) {range_window}"
        for name in count_columns
    }
    return with_columns(with_offsets, **running_exprs).drop("_range")


def percentile_rank(
    df: DataFrame,
    column: str,
    output_column: str,
    by: Grouping | Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add each value's 1-based rank divided by the number of non-null values in its group.

    Ties get their average rank, unlike with `percent_rank` or `cume_dist`, and null values get a
    null rank. For large groups, the distinct values are ranked and the result is joined back.
    """
    grouping = Grouping.of(df, by)
    value_col = quoted(column)
    if grouping.fits_one_task(df):
        order = f"{value_col} NULLS LAST"
        min_rank = f"rank() {over(grouping.keys, order)}"
        max_rank = f"count({value_col}) {over(grouping.keys, order)}"
        total = (
            f"count({value_col}) {over(grouping.keys, order, _FULL_PARTITION_FRAME)}"
        )
        rank_expr = _percentile_rank_expr(min_rank, max_rank, total, descending)
        return with_columns(
            df, **{output_column: f"IF({value_col} IS NULL, NULL, {rank_expr})"}
        )

    value_grouping = grouping.refine(column)
    value_counts = aggregate(
        df.filter(f"{value_col} IS NOT NULL"), value_grouping.keys, _ties="count(*)"
    )
    rank_expr = _percentile_rank_expr(
        "_ties_so_far - _ties + 1", "_ties_so_far", "_ties_total", descending
    )
    ranks = with_columns(
        running_totals(value_counts, ["_ties"], [column], grouping),
        **{output_column: rank_expr},
    )
    return value_grouping.attach(
        df, materialize(ranks.select(*value_grouping.keys, output_column), "ranks")
    )


def _windowed_totals(
    df: DataFrame, count_columns: Sequence[str], keys: Sequence[str], order: str
) -> DataFrame:
    total_exprs = {
        f"{name}_{suffix}": f"sum({name}) {over(keys, order, frame)}"
        for name in count_columns
        for suffix, frame in (
            ("so_far", _CUMULATIVE_FRAME),
            ("total", _FULL_PARTITION_FRAME),
        )
    }
    return with_columns(df, **total_exprs)


def _percentile_rank_expr(
    min_rank: str, max_rank: str, total: str, descending: bool
) -> str:
    avg_rank = f"({min_rank} + {max_rank}) / 2"
    return f"try_divide({f'{total} + 1 - {avg_rank}' if descending else avg_rank}, {total})"
