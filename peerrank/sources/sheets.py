"""Unpivot wide multi-ticker CSV sheets, each with its own columns, into a long price table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerrank.functions.dates import utc_date, wall_clock_date
from peerrank.functions.numeric import is_finite
from peerrank.functions.sql import aggregate, with_columns_once, literal
from peerrank.functions.strings import to_number, to_bigint
from peerrank.runtime import spread
from peerrank.sources.quotes import PRICE_KEY

_LINE_END_PATTERN = literal(r"\r?\n")
_HAS_BOTH_COLUMNS = "least(stock.close_at, stock.volume_at) >= 0"


def unpivot_sheets(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet, line and requested ticker with a valid date and a finite close.

    Column positions are resolved once per sheet, and each line is split once for all its tickers.
    """
    lines = _with_column_positions(spread(sheets, "sheet_id")).selectExpr(
        "sheet_id",
        f"filter(layout, stock -> {_HAS_BOTH_COLUMNS}) AS layout",
        f"posexplode(split(sheet, {_LINE_END_PATTERN})) AS (line_no, line)",
    )
    with_cells = with_columns_once(
        lines.filter("line_no > 0"), cells="split(line, ',')"
    )
    with_dates = with_columns_once(
        with_cells, date=wall_clock_date("cells[0]"), utc_date=utc_date("cells[0]")
    )
    quotes = with_dates.filter("date IS NOT NULL").selectExpr(
        "sheet_id",
        "line_no",
        "date",
        "utc_date",
        f"""inline(transform(layout, stock -> struct(
            stock.ticker AS ticker,
            {to_number("get(cells, stock.close_at)")} AS close,
            get(cells, stock.volume_at) AS volume)))""",
    )
    return quotes.filter(is_finite("close")).selectExpr(
        "sheet_id",
        "line_no",
        "ticker",
        "date",
        "utc_date",
        "close",
        f"{to_bigint('volume')} AS volume",
    )


def find_skipped_tickers(sheets: DataFrame) -> DataFrame:
    """Return (sheet_id, ticker, reason) for requested tickers with a missing sheet or column."""
    return (
        _with_column_positions(sheets)
        .selectExpr("sheet_id", "sheet IS NULL AS no_sheet", "layout")
        .selectExpr("sheet_id", "no_sheet", "explode(layout) AS stock")
        .filter(f"no_sheet OR NOT {_HAS_BOTH_COLUMNS}")
        .selectExpr(
            "sheet_id",
            "stock.ticker",
            """CASE WHEN no_sheet THEN 'no sheet'
                    WHEN stock.close_at < 0 THEN 'no close column'
                    ELSE 'no volume column' END AS reason""",
        )
    )


def get_latest_sheet_prices(sheets: DataFrame) -> DataFrame:
    """Return (ticker, date, close, volume), keeping the latest sheet's last line for each key."""
    latest = aggregate(
        unpivot_sheets(sheets),
        PRICE_KEY,
        quote="max_by(struct(close, volume), struct(sheet_id, line_no))",
    )
    return latest.select(*PRICE_KEY, "quote.*")


def _with_column_positions(sheets: DataFrame) -> DataFrame:
    """Add `layout` with each requested ticker's close and volume column indexes (-1 if missing)."""
    with_header = with_columns_once(
        sheets,
        header=f"split(split(sheet, {_LINE_END_PATTERN}, 2)[0], ',')",
        asked="array_distinct(array_compact(tickers))",
    )
    close_index, volume_index = (
        f"int(array_position(header, IF(size(asked) = 1, '', ticker || '_') || '{field}')) - 1"
        for field in ("Close", "Volume")
    )
    struct_expr = f"struct(ticker AS ticker, {close_index} AS close_at, {volume_index} AS volume_at)"
    return with_columns_once(
        with_header, layout=f"transform(asked, ticker -> {struct_expr})"
    )
