"""Backward as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerrank.functions.sql import with_columns, name_list, over, quoted


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str] = ("ticker",),
    left_on: str = "date",
    right_on: str = "date",
    tie_break: str | None = None,
) -> DataFrame:
    """Join each left row to the latest right row of the same entity at or before its time.

    Both sides are unioned and sorted by time per entity, which takes a single shuffle and avoids
    a range join. The right row is forward-filled as a struct, so its nulls are not filled from
    older rows. Unmatched rows get nulls in the added columns. Ties on time go to the right row with
    the highest `tie_break`. `right_on` is also added, unless it has the same name as `left_on`.
    """
    key_columns = {*by, *([right_on] if right_on == left_on else [])}
    value_columns = [column for column in right.columns if column not in key_columns]
    if conflicts := set(value_columns) & set(left.columns):
        raise ValueError(f"both sides have the columns {sorted(conflicts)}")

    left_tagged = with_columns(left, _time=quoted(left_on), _is_left="true")
    right_tagged = right.dropna(subset=[*by, right_on]).selectExpr(
        *map(quoted, by),
        f"{quoted(right_on)} AS _time",
        "false AS _is_left",
        f"struct({name_list(value_columns)}) AS _match",
    )
    order_by = "_time, _is_left" + (
        f", _match.{quoted(tie_break)}" if tie_break else ""
    )
    filled = with_columns(
        left_tagged.unionByName(right_tagged, allowMissingColumns=True),
        _match=f"last(_match, true) {over(by, order_by, 'ROWS UNBOUNDED PRECEDING')}",
    )
    return filled.filter("_is_left").selectExpr(
        "* EXCEPT (_time, _is_left, _match)", "_match.*"
    )
