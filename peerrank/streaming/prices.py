"""Update daily prices, month-end prices and current momentum from a stream of quotes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerrank.factors.price_history import LookbackWindows
from peerrank.factors.prices import DEFAULT_WINDOWS, current_momentum, recent_prices
from peerrank.functions.sql import aggregate, with_columns
from peerrank.operators.timeseries import last_non_null
from peerrank.plans import tables
from peerrank.plans.upkeep import quoted_tickers, upsert_quotes
from peerrank.runtime import staged
from peerrank.sources.quotes import last_fetched, select_valid_quotes
from peerrank.sources.store import TableStore, hash_bucket_expr
from peerrank.streaming.base import start_merge_stream

_MONTH_KEY = ["ticker", "month_end"]


def keep_prices(
    quotes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts one price per ticker and date into the live price table."""
    return start_merge_stream(
        quotes, store, tables.LIVE_PRICES, partial(upsert_quotes, store), every
    )


def keep_month_ends(
    quotes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts daily and month-end prices. Do not run with `keep_prices`."""
    return start_merge_stream(
        quotes, store, tables.LIVE_MONTH_ENDS, partial(merge_months, store), every
    )


def keep_momentum(
    quotes: DataFrame,
    store: TableStore,
    every: str | None = None,
    windows: LookbackWindows = DEFAULT_WINDOWS,
) -> StreamingQuery:
    """Start a stream that upserts each ticker's current momentum and volatility."""
    merge_fn = partial(merge_momentum, store, windows=windows)
    return start_merge_stream(quotes, store, tables.LIVE_MOMENTUM, merge_fn, every)


def merge_months(store: TableStore, daily_quotes: DataFrame) -> None:
    """Upsert quotes and recompute the affected ticker-months.

    A correction can set a volume to null, so each month is rebuilt from its stored daily rows.
    These are aggregated before filtering to the affected months, to avoid shuffling daily rows.
    """
    upsert_quotes(store, daily_quotes)
    month_keys_df = select_valid_quotes(daily_quotes).selectExpr(
        "ticker", "last_day(date) AS month_end"
    )
    with staged(month_keys_df.distinct(), store.spark) as affected_months:
        prices_df = store.read(
            tables.LIVE_PRICES, like=with_columns(affected_months, date="month_end")
        )
        monthly_df = aggregate(
            with_columns(prices_df, month_end="last_day(date)"),
            _MONTH_KEY,
            last_trade_date="max(date)",
            close=last_non_null("close"),
            volume=last_non_null("volume"),
            n_days="count(*)",
        )
        updates_df = monthly_df.join(affected_months, _MONTH_KEY, "left_semi")
        partition_by = (
            f"concat(year(month_end), '-', {hash_bucket_expr(store.spark, 'ticker')})"
        )
        store.replace_keys(
            tables.LIVE_MONTH_ENDS, updates_df, affected_months, partition_by
        )


def merge_momentum(
    store: TableStore, daily_quotes: DataFrame, windows: LookbackWindows
) -> None:
    """Upsert quotes and recompute current momentum for the affected tickers.

    Only the latest year of prices is retained per ticker. Downloads never delete a date, so a price
    that has left the lookback window is never needed again.
    """

    def merge_recent_prices(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return recent_prices(
            last_fetched(existing_df.unionByName(new_df)), windows
        ).drop("age")

    quotes = select_valid_quotes(daily_quotes)
    partition_by = hash_bucket_expr(store.spark, "ticker", per_core=1)
    store.merge(tables.LIVE_RECENT_PRICES, quotes, merge_recent_prices, partition_by)
    with staged(quoted_tickers(daily_quotes), store.spark) as affected_tickers:
        prices_df = store.read(tables.LIVE_RECENT_PRICES, like=affected_tickers)
        updates_df = current_momentum(
            prices_df.join(affected_tickers, "ticker", "left_semi"), windows
        )
        store.replace_keys(
            tables.LIVE_MOMENTUM, updates_df, affected_tickers, partition_by
        )
