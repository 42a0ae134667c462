"""Deduplicate the archive of downloaded quotes to one price per ticker and date.

Most days are fetched once, so map-side aggregation saves little and spills the whole archive. A
large archive is therefore repartitioned by ticker first, with a partition count based on its size.
That single shuffle compresses well and is reused by downstream joins and windows on ticker.

A repeatedly fetched ticker can make up much of the archive. Such hot keys are pre-aggregated by
ticker and date, which distributes their rows across partitions. Only then is a ticker's history
limited to one row per day and safe to process in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from peerrank.functions.numeric import is_finite
from peerrank.functions.sql import aggregate, with_columns, literal
from peerrank.runtime import ROWS_PER_TASK, max_group_rows, num_partitions_for
from peerrank.settings import Settings

PRICE_KEY = ("ticker", "date")

_LATEST_QUOTE_AGGS = {
    "close": "max_by(close, fetched_at)",
    "volume": "max_by(volume, fetched_at)",
}
# Exceeds the microseconds in years 1 to 9999; 16 times this value still fits in a bigint.
_TIMESTAMP_RANGE_MICROS = 32 * 10**16
# 2**14 HyperLogLog registers give a distinct count with a standard error of about 0.8%.
_HLL_PRECISION = 14


def select_valid_quotes(daily_quotes: DataFrame) -> DataFrame:
    """Return (ticker, date, close, volume, fetched_at) for quotes with a finite close."""
    return daily_quotes.filter(is_finite("close_price")).selectExpr(
        "ticker", "trade_date AS date", "close_price AS close", "volume", "fetched_at"
    )


def to_quote_schema(prices: DataFrame) -> DataFrame:
    """Rename price columns to the archive schema, undoing the renames in `select_valid_quotes`."""
    return prices.withColumnsRenamed({"date": "trade_date", "close": "close_price"})


def last_fetched(quotes: DataFrame, layout: str | None = None) -> DataFrame:
    """Deduplicate valid quotes to the latest per ticker and date. Other columns take their max.

    `layout` is an optional SQL expression over ticker and date by which the output is clustered.
    """
    other_cols = [
        name for name in quotes.columns if name not in (*PRICE_KEY, *_LATEST_QUOTE_AGGS)
    ]
    aggs = _LATEST_QUOTE_AGGS | {name: f"max({name})" for name in other_cols}
    n_rows, is_hot_key = _measure_size_and_skew(quotes)
    if layout is None and n_rows <= max_group_rows(quotes.sparkSession):
        return aggregate(quotes, PRICE_KEY, **aggs)
    if is_hot_key:
        pre_aggregated = aggregate(quotes.filter(is_hot_key), PRICE_KEY, **aggs)
        quotes = quotes.filter(f"NOT {is_hot_key}").unionByName(pre_aggregated)
    n_partitions = num_partitions_for(quotes.sparkSession, n_rows)
    if layout is None:
        return aggregate(quotes.repartition(n_partitions, "ticker"), PRICE_KEY, **aggs)
    range_cols = ["_label"] if n_rows <= ROWS_PER_TASK else ["_label", "ticker"]
    partitioned = with_columns(quotes, _label=layout).repartitionByRange(
        n_partitions, *range_cols
    )
    return aggregate(partitioned, ["_label", *PRICE_KEY], **aggs).drop("_label")


def get_daily_prices(daily_quotes: DataFrame) -> DataFrame:
    """Return (ticker, date, close, volume) from each day's latest quote with a finite close."""
    return last_fetched(select_valid_quotes(daily_quotes)).drop("fetched_at")


def get_monthly_closes(daily_quotes: DataFrame) -> DataFrame:
    """Return (ticker, date, close) with each month's last daily close, dated at month end.

    That is the latest fetch of the latest day, so one aggregation finds it without shuffling daily
    rows. Day and fetch time are packed into one number because a struct would force a sort.
    """
    fetched_micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', fetched_at)"
    )
    quotes_with_recency = with_columns(
        select_valid_quotes(daily_quotes),
        recency=f"(day(date) - 16) * {_TIMESTAMP_RANGE_MICROS} + {fetched_micros}",
        date="last_day(date)",
    )
    return aggregate(quotes_with_recency, PRICE_KEY, close="max_by(close, recency)")


def summarize_price_revisions(daily_quotes: DataFrame) -> DataFrame:
    """Return daily prices with their fetch count and whether the close was ever revised."""
    quotes = select_valid_quotes(daily_quotes)
    spark = daily_quotes.sparkSession
    revision_aggs = {
        "n_fetches": "count(DISTINCT fetched_at)",
        "revised": "min(close) <> max(close)",
    }
    aggs = _LATEST_QUOTE_AGGS | revision_aggs
    n_rows, is_hot_key = _measure_size_and_skew(quotes)
    non_skewed = quotes.filter(f"NOT {is_hot_key}") if is_hot_key else quotes
    prices = aggregate(
        non_skewed.repartition(num_partitions_for(spark, n_rows), "ticker"),
        PRICE_KEY,
        **aggs,
    )
    return (
        prices.union(aggregate(quotes.filter(is_hot_key), PRICE_KEY, **aggs))
        if is_hot_key
        else prices
    )


def build_prices(
    daily_quotes: DataFrame,
    stocks: DataFrame,
    end: date,
    start: date = Settings.price_start,
) -> DataFrame:
    """Build daily prices for the tickers in `stocks`, from `start` up to but excluding `end`.

    Spark pushes the semi join below the aggregation only if the tickers are few enough to
    broadcast. Otherwise it joins the deduplicated rows, which have no hot keys.
    """
    in_range = daily_quotes.filter(
        f"trade_date >= {literal(start)} AND trade_date < {literal(end)}"
    )
    return get_daily_prices(in_range).join(
        stocks.select("ticker").distinct(), "ticker", "left_semi"
    )


def find_tickers_without_prices(financials: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the tickers that have financials but no prices."""
    quoted_tickers = prices.select("ticker").distinct()
    return (
        financials.select("ticker")
        .distinct()
        .join(quoted_tickers, "ticker", "left_anti")
    )


def profile_archive(daily_quotes: DataFrame) -> DataFrame:
    """Profile each year in one pass: rows, date range, approximate ticker and ticker-day counts."""
    return aggregate(
        with_columns(daily_quotes, trade_year="year(trade_date)"),
        ["trade_year"],
        n_rows="count(*)",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
        approx_tickers=_estimate_distinct("ticker"),
        approx_ticker_days=_estimate_distinct("ticker, trade_date"),
    )


def _measure_size_and_skew(quotes: DataFrame) -> tuple[int, str | None]:
    """Return the row count and a SQL predicate for tickers exceeding `max_group_rows`, if any."""
    max_rows = max_group_rows(quotes.sparkSession)
    n_rows, hot_keys = aggregate(
        aggregate(quotes, ["ticker"], _rows="count(*)"),
        n_rows="coalesce(sum(_rows), 0)",
        hot=f"collect_list(IF(_rows > {max_rows}, coalesce(ticker, ''), NULL))",
    ).first()
    return n_rows, (
        f"(coalesce(ticker, '') IN ({', '.join(map(literal, hot_keys))}))"
        if hot_keys
        else None
    )


def _estimate_distinct(columns: str) -> str:
    return f"hll_sketch_estimate(hll_sketch_agg(xxhash64({columns}), {_HLL_PRECISION}))"
