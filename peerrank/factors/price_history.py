"""The cleaned price factors of a single stock, computed inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from peerrank.operators.cross_section import CLIP_QUANTILES

VOLATILITY_FLOOR = 1e-8

# Below this ratio of spread to magnitude, a difference of sums loses too many digits.
_NEAR_CONSTANT_TOLERANCE = 1e-3


class LookbackWindows(NamedTuple):
    """The trading days that each return and the volatility look back."""

    momentum_rows: dict[str, int]
    volatility_rows: int
    min_returns: int


def with_factors(prices: pa.Table, windows: LookbackWindows) -> pa.Table:
    """One stock's prices in date order, with the four returns and the log volatility."""
    prices = prices.sort_by("date")
    close = prices["close"].to_numpy()
    base = np.where(close == 0, np.nan, close)
    changes = {name: np.full(len(close), np.nan) for name in windows.momentum_rows}
    for name, rows in windows.momentum_rows.items():
        changes[name][rows:] = close[rows:] / base[:-rows] - 1
        filled = np.where(np.isnan(changes[name]), 0.0, changes[name])
        prices = prices.append_column(name, pa.array(_winsorize(filled)))

    volatility = _rolling_std(changes["return"], windows)
    unknown = np.isnan(volatility)
    if unknown.all():
        return prices.append_column("vol_6m", pa.nulls(len(close), pa.float64()))
    volatility[unknown] = _quantiles(volatility[~unknown], 0.5)
    logarithm = np.log(np.maximum(_winsorize(volatility), VOLATILITY_FLOOR))
    return prices.append_column("vol_6m", pa.array(logarithm))


def with_month_end_factors(prices: pa.Table, windows: LookbackWindows) -> pa.Table:
    """Those rows of `with_factors` that hold some column's last value of a month."""
    factors = with_factors(prices, windows)
    months = factors["date"].to_numpy().astype("datetime64[M]")
    wanted = _month_end_indices(months, np.arange(len(months)))
    for column in factors.columns:
        if column.null_count:
            filled = np.flatnonzero(column.is_valid().to_numpy())
            wanted = np.union1d(wanted, _month_end_indices(months, filled))
    return factors.take(wanted)


def _month_end_indices(months: np.ndarray, rows: np.ndarray) -> np.ndarray:
    newest_first = rows[::-1]
    return newest_first[np.unique(months[newest_first], return_index=True)[1]]


def _quantiles(
    values: np.ndarray, probabilities: float | tuple[float, ...]
) -> np.ndarray:
    positions = np.multiply(probabilities, len(values) - 1)
    return np.interp(positions, np.arange(len(values)), np.sort(values))


def _winsorize(values: np.ndarray) -> np.ndarray:
    return values.clip(*_quantiles(values, CLIP_QUANTILES))


def _rolling_std(returns: np.ndarray, windows: LookbackWindows) -> np.ndarray:
    """Each frame is summed on its own, so an outlier leaves no trace once it is out of frame."""
    known = ~np.isnan(returns)
    values = np.where(known, returns, 0.0)
    count, total, squares = (
        np.convolve(series, np.ones(windows.volatility_rows))[: len(returns)]
        for series in (known, values, values**2)
    )
    count[count < windows.min_returns] = np.nan
    spread = squares - total**2 / count
    for row in np.flatnonzero(spread < _NEAR_CONSTANT_TOLERANCE * squares):
        frame = returns[max(0, row + 1 - windows.volatility_rows) : row + 1]
        spread[row] = np.nanvar(frame) * count[row]
    return np.sqrt(spread / (count - 1))
