"""Date parsing and calendar key expressions, independent of the session time zone."""

from __future__ import annotations

from peerrank.functions.sql import literal

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_EXACT_DATE_PATTERN = literal(rf"^{_DATE_PATTERN}\z")
_LEADING_DATE_PATTERN = literal(rf"^\s*({_DATE_PATTERN})(?:[\sT]|\z)")
_ZONE_SUFFIX_PATTERN = literal(r":\d{2}(\.\d+)? ?(Z|[+-]\d{2}(:?\d{2})?)\s*\z")
_MINUTE_PRECISION_PATTERN = literal(r"([T ]\d{1,2}:\d{2})(?= ?[Z+-])")
_SECONDS_PER_DAY = 86_400


def strict_date(text: str) -> str:
    """Parse a date strictly as yyyy-MM-dd, returning null if it is invalid."""
    return f"IF({text} RLIKE {_EXACT_DATE_PATTERN}, try_cast({text} AS DATE), NULL)"


def wall_clock_date(text: str) -> str:
    """Extract the date part of a date or timestamp string, ignoring the time and time zone."""
    return (
        f"try_cast(nullif(regexp_extract({text}, {_LEADING_DATE_PATTERN}), '') AS DATE)"
    )


def utc_date(text: str) -> str:
    """Convert a timestamp string to its UTC date, or use its date part if it has no time zone."""
    # Spark only parses a zone offset if the timestamp includes seconds.
    with_seconds = f"regexp_replace({text}, {_MINUTE_PRECISION_PATTERN}, '$1:00')"
    epoch_seconds = f"unix_seconds(try_cast({with_seconds} AS TIMESTAMP))"
    date_utc = f"date_from_unix_date(int(floor({epoch_seconds} / {_SECONDS_PER_DAY})))"
    return f"coalesce(IF({text} RLIKE {_ZONE_SUFFIX_PATTERN}, {date_utc}, NULL), {wall_clock_date(text)})"


def quarter_start(date: str) -> str:
    """Return the first day of the date's calendar quarter."""
    return f"trunc({date}, 'quarter')"


def quarter_end(date: str) -> str:
    """Return the last day of the date's calendar quarter."""
    return f"last_day(add_months({quarter_start(date)}, 2))"
