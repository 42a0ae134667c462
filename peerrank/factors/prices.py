"""Compute returns, momentum and volatility from daily prices (one row per ticker and date)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from peerrank.columns import FORWARD_RETURN, PRICE_FACTORS
from peerrank.factors import price_history
from peerrank.factors.price_history import LookbackWindows
from peerrank.functions.sql import aggregate
from peerrank.operators.selection import top_per_group
from peerrank.operators.timeseries import (
    forward_change,
    relative_changes,
    resample_month_end,
    rolling_std,
)
from peerrank.runtime import register_pickle_by_value
from peerrank.settings import Settings

RETURNS = ("return", "mom_3m", "mom_6m", "mom_12m")

register_pickle_by_value(price_history)


def windows_from_settings(settings: Settings) -> LookbackWindows:
    """Build the lookback window for each price factor, in trading days."""
    momentum_rows = dict(zip(RETURNS, (1, *settings.momentum_rows), strict=True))
    return LookbackWindows(
        momentum_rows, settings.volatility_rows, settings.min_returns
    )


DEFAULT_WINDOWS = windows_from_settings(Settings())


def momentum(
    prices: DataFrame, windows: LookbackWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Add the daily return and momentum over three horizons, without look-ahead."""
    change_specs = {name: ("close", lag) for name, lag in windows.momentum_rows.items()}
    return relative_changes(prices, change_specs)


def rolling_volatility(
    prices: DataFrame, windows: LookbackWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Add the daily `return`, plus `n_returns` and `volatility` over a trailing window."""
    returns = relative_changes(prices, {"return": ("close", 1)})
    window_args = windows.volatility_rows, windows.min_returns
    return rolling_std(returns, "return", "volatility", "n_returns", *window_args)


def price_factors(
    prices: DataFrame,
    month_ends_only: bool = False,
    windows: LookbackWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Add the five price factors, imputed and winsorized per stock, with log-scaled volatility.

    The values match chaining `momentum`, `rolling_volatility`, `impute_median` and `winsorize` by
    ticker. That chain needs four sorts and six exact percentiles over the largest table, so this
    uses one vectorised pass per stock instead. Group size is bounded by the number of trading days.
    Medians and clipping bounds use the stock's full history, including future dates.

    `month_ends_only` returns only the rows needed for month-end resampling (about 5%).
    """
    factor_fields = [StructField(name, DoubleType()) for name in PRICE_FACTORS]
    schema = StructType([*prices.schema.toNullable(), *factor_fields])
    func = (
        price_history.with_month_end_factors
        if month_ends_only
        else price_history.with_factors
    )
    return prices.groupBy("ticker").applyInArrow(
        lambda group: func(group, windows), schema
    )


def recent_prices(
    prices: DataFrame, windows: LookbackWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the prices needed for each stock's current factors, ranked by `age` (1 is latest)."""
    lookback = max(*windows.momentum_rows.values(), windows.volatility_rows) + 1
    return top_per_group(prices, ["ticker"], "date DESC", lookback, rank="age")


def current_momentum(
    prices: DataFrame, windows: LookbackWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return one row per stock with its price, momentum and volatility as of its latest date."""
    return_in_window = f"IF(age <= {windows.volatility_rows}, `return`, NULL)"
    return aggregate(
        momentum(recent_prices(prices, windows), windows),
        ["ticker"],
        date="max(date)",
        **{name: f"max_by(`{name}`, date)" for name in ("close", *RETURNS)},
        volatility=f"IF(count({return_in_window}) >= {windows.min_returns}, stddev_samp({return_in_window}), NULL)",
    )


def month_end_returns(
    daily_df: DataFrame,
    columns: Sequence[str] = ("close", "volume"),
    horizon_months: int = Settings.horizon_months,
) -> DataFrame:
    """Resample daily columns to consecutive month ends and add the forward return."""
    monthly_df = resample_month_end(daily_df, columns)
    return forward_change(monthly_df, "close", FORWARD_RETURN, horizon_months)
