"""Helpers for SQL quoting and for applying named SQL expressions to a DataFrame."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def name_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, never decimals."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{value}D" if math.isfinite(value) else f"double('{value}')"
        case str():
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build an IN predicate for `value`, or `false` if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def lookup(key: str, mapping: Mapping[str, object], value_type: str = "string") -> str:
    """Look up `key` in a small constant map, or return null. Earlier entries are found faster."""
    map_json = literal(json.dumps(mapping, separators=(",", ":")))
    return f"try_element_at(from_json({map_json}, 'map<string, {value_type}>'), {key})"


def over(keys: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build an OVER clause partitioned by `keys`, with optional ordering and window frame."""
    partition = name_list(keys)
    clauses = [
        partition and f"PARTITION BY {partition}",
        order_by and f"ORDER BY {order_by}",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would parse or
    clean a document twice. Wrapping the expressions in a generator prevents this.
    """
    fields = ", ".join(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate(
    df: DataFrame, keys: Iterable[str] = (), /, **expressions: str
) -> DataFrame:
    """Compute the named aggregates grouped by `keys`, or globally if there are no keys."""
    agg_exprs = [
        F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
