"""Group size statistics that operators use to choose a safe execution plan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.functions.sql import aggregate, with_columns, literal, name_list, over
from peerrank.operators.joins import salted_join
from peerrank.runtime import collect_bounded, materialize, max_group_rows

# A table with one row per group is broadcast up to this many groups, and shuffled otherwise.
MAX_BROADCAST_GROUPS = 100_000
# Limit on distinct dates collected to the driver; covers over 1,000 years of daily data.
MAX_DATES = 400_000


@dataclass(frozen=True)
class Grouping:
    """Grouping keys with upper bounds on the number of groups and the size of the largest.

    Operators that take `by` accept either a Grouping or column names, which cost one extra pass to
    measure. The bounds also hold for any subset of the rows, so several steps can reuse them.
    Null is treated as a regular key value. With no keys, the whole table is a single group.
    """

    keys: tuple[str, ...]
    count: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, by: Grouping | Sequence[str] = ()) -> Grouping:
        """Measure the group sizes of `df`, or return `by` if it is already a Grouping."""
        if isinstance(by, Grouping):
            return by
        if not by:
            return cls((), 1, df.count())
        sizes = aggregate(df, by, _rows="count(*)")
        n_groups, max_size = aggregate(
            sizes, count="count(*)", largest="max(_rows)"
        ).first()
        return cls(tuple(by), n_groups, max_size or 0)

    def refine(self, *keys: str) -> Grouping:
        """Return a Grouping with additional keys, deriving its upper bounds from this one."""
        return Grouping((*self.keys, *keys), self.count * self.largest, self.largest)

    def fits_one_task(self, df: DataFrame) -> bool:
        """Return whether the largest group is within the per-task row limit of `df`'s session."""
        return self.largest <= max_group_rows(df.sparkSession)

    def attach(self, df: DataFrame, per_group: DataFrame) -> DataFrame:
        """Left join `per_group`, which has one row per group, to `df` on the grouping keys.

        With few groups this is a broadcast join, so `df` is not shuffled regardless of skew.
        """
        if not self.keys:
            return with_constants(df, per_group)
        # Wrap the keys in a struct to make the join null-safe.
        join_key = f"struct({name_list(self.keys)})"
        keyed = with_columns(df, _group=join_key)
        lookup = with_columns(per_group, _group=join_key).drop(*self.keys)
        if self.count <= MAX_BROADCAST_GROUPS:
            return keyed.join(F.broadcast(lookup), "_group", "left").drop("_group")
        return salted_join(keyed, lookup, ["_group"], "left").drop("_group")


def with_constants(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame as literals, avoiding a join."""
    row = single_row.first() or [None] * len(single_row.columns)
    constants = {
        field.name: f"CAST({literal(value)} AS {field.dataType.simpleString()})"
        for field, value in zip(single_row.schema, row, strict=True)
    }
    return with_columns(df, **constants)


def with_aggregates(
    df: DataFrame, grouping: Grouping, /, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row. Each must be a single call such as `avg(x)`.

    Small groups use a window, so that consecutive steps share one shuffle. Large groups are
    pre-aggregated, materialized and joined back, so that no task holds an entire group.
    """
    if not grouping.keys:
        return grouping.attach(df, aggregate(df, **aggregates))
    if grouping.fits_one_task(df):
        window = over(grouping.keys)
        return with_columns(
            df, **{name: f"{expr} {window}" for name, expr in aggregates.items()}
        )
    return grouping.attach(
        df, materialize(aggregate(df, grouping.keys, **aggregates), "groups")
    )


def rows_per_date(
    df: DataFrame, column: str = "date", min_rows: int = 1
) -> dict[date, int]:
    """Return the row count of each date with at least `min_rows` rows, in date order.

    The result is bounded by the date range, so it is safe to collect.
    """
    counts = aggregate(df.dropna(subset=column), [column], n_rows="count(*)")
    filtered = counts.filter(f"n_rows >= {min_rows}")
    return dict(sorted(collect_bounded(filtered, MAX_DATES, "distinct dates")))
