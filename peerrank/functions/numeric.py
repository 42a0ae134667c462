"""Arithmetic expressions that represent missing values as null rather than NaN or an error."""

from __future__ import annotations

from peerrank.functions.sql import literal

INFINITY = "double('inf')"


def is_finite(value: str) -> str:
    """Return false for NaN or infinite values and null for null. Spark sorts NaN above infinity."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def divide(top: str, bottom: str) -> str:
    """Divide `top` by `bottom`, returning null on division by zero."""
    return f"try_divide({top}, {bottom})"


def divide_to_infinity(top: str, bottom: str) -> str:
    """Divide, returning infinity with the sign of `top` on division by zero, and null for 0/0.

    This preserves the ratio as an outlier: infinity is later clipped to a bound, whereas null
    would be imputed with the median.
    """
    return f"IF({bottom} = 0, nullif({top}, 0) * {INFINITY}, {divide(top, bottom)})"


def clip(value: str, lower: str, upper: str) -> str:
    """Clip the value to [lower, upper]. Null values are preserved and null bounds are ignored."""
    return f"IF({value} < {lower}, {lower}, IF({value} > {upper}, {upper}, {value}))"


def floored_log(value: str, floor: float) -> str:
    """Clip the value to a minimum of `floor` and take its natural log, preserving nulls."""
    return f"ln(IF({value} < {literal(floor)}, {literal(floor)}, {value}))"


def fraction_where(condition: str) -> str:
    """Aggregate to the fraction of rows matching the condition, excluding rows where it is null."""
    return f"avg(int({condition}))"
