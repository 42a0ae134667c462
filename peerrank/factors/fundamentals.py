"""Accounting ratios and as-of joins of quarterly reports to stock-months."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from peerrank.columns import RATIOS
from peerrank.functions.numeric import divide, divide_to_infinity, floored_log
from peerrank.functions.sql import aggregate, with_columns, literal, over
from peerrank.operators.asof import asof_join
from peerrank.operators.cross_section import (
    impute_median,
    null_non_finite,
    winsorize,
    winsorize_and_impute,
)
from peerrank.operators.groups import Grouping
from peerrank.operators.timeseries import forward_fill, relative_changes
from peerrank.runtime import materialize
from peerrank.sources.facts import AMOUNT_COLUMNS
from peerrank.sources.universe import expand_to_tickers

# Numerator and denominator of each ratio, both taken from the same report.
RATIO_OPERANDS = {
    "roa": ("net_income", "total_assets"),
    "roe": ("net_income", "total_equity"),
    "operating_margin": ("operating_income", "revenue"),
    "debt_to_equity": ("total_debt", "total_equity"),
    "debt_to_assets": ("total_debt", "total_assets"),
    "current_ratio": ("current_assets", "current_liabilities"),
    "accrual_ratio": ("net_income - operating_cashflow", "total_assets"),
}
GROWTH_SOURCE_COLUMNS = {
    "revenue_yoy": "revenue",
    "income_yoy": "net_income",
    "asset_growth": "total_assets",
}


def accounting_ratios(
    financials: DataFrame, quotient: Callable[[str, str], str] = divide
) -> DataFrame:
    """Add the profitability, leverage, liquidity and accrual ratios of each report."""
    return with_columns(
        financials,
        **{name: quotient(*operands) for name, operands in RATIO_OPERANDS.items()},
    )


def growth_rates(
    financials: DataFrame,
    lag: int = 4,
    fill: bool = True,
    quotient: Callable[[str, str], str] = divide,
) -> DataFrame:
    """Add revenue, income and asset growth rates, forward-filling missing amounts by default.

    `lag` counts reports, not quarters. The fourth quarter has no quarterly report, so a lag of
    four usually spans more than a year. A negative base flips the sign of the growth rate.
    """
    temp_columns = {
        f"_known_{amount}": amount for amount in GROWTH_SOURCE_COLUMNS.values()
    }
    series = with_columns(financials, **temp_columns)
    if fill:
        series = forward_fill(series, list(temp_columns), time="report_date")
    changes = {
        name: (f"_known_{amount}", lag)
        for name, amount in GROWTH_SOURCE_COLUMNS.items()
    }
    return relative_changes(
        series, changes, time="report_date", quotient=quotient
    ).drop(*temp_columns)


def fundamental_factors(financials: DataFrame) -> DataFrame:
    """Add ten ratios, each winsorized and then median-imputed over the whole table.

    A zero denominator makes a ratio infinite: rare infinities are clipped to a bound, frequent ones
    become null. Bounds and medians use the full history, which introduces slight look-ahead bias.
    """
    global_grouping = Grouping.of(financials)
    cleaned = winsorize_and_impute(_raw_ratios(financials), RATIOS, global_grouping)
    return null_non_finite(cleaned, RATIOS)


def sector_imputed_factors(financials: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute the `fundamental_factors` ratios per (ticker, sector), imputing sector medians."""
    winsorized = winsorize(_raw_ratios(financials), RATIOS, Grouping.of(financials))
    sector_ratios = materialize(winsorized.join(sectors, "ticker"), "sector-ratios")
    return null_non_finite(impute_median(sector_ratios, RATIOS, ["sector"]), RATIOS)


def attach_reports(
    monthly_df: DataFrame, reports: DataFrame, effective_date_col: str = "report_date"
) -> DataFrame:
    """As-of join the latest report to each stock-month and compute its market cap.

    By default a report is effective from the end of its period, weeks before it is published.
    """
    joined = asof_join(
        monthly_df,
        with_columns(reports, date=effective_date_col),
        tie_break="report_date",
    )
    with_market_cap = with_columns(joined, market_cap="close * shares_outstanding")
    return with_columns(with_market_cap, log_market_cap=floored_log("market_cap", 1.0))


def attach_filed_figures(
    monthly_df: DataFrame,
    companies: DataFrame,
    facts: DataFrame,
    fields: Sequence[str] = AMOUNT_COLUMNS,
) -> DataFrame:
    """Join point-in-time financials, by filing date, to each month of the tickers in `companies`.

    Each field takes its value from the latest period, then the latest filing, so a restatement of
    an older period never overrides a newer one. Facts are aggregated into one snapshot per company
    and filing date before the as-of join.
    """
    latest_exprs = {
        field: f"max(struct(report_date, filed, pos, val)) FILTER (WHERE field = {literal(field)})"
        for field in fields
    }
    filings = aggregate(facts.dropna(subset="filed"), ["cik", "filed"], **latest_exprs)
    window = over(["cik"], "filed", "ROWS UNBOUNDED PRECEDING")
    snapshots = with_columns(
        filings, **{field: f"max({field}) {window}" for field in fields}
    ).selectExpr(
        "cik",
        "filed",
        "revenue.report_date",
        *(f"{field}.val AS {field}" for field in fields),
    )
    matched_months = monthly_df.join(companies, "ticker", "left_semi")
    ticker_snapshots = expand_to_tickers(companies, snapshots).drop("cik")
    return asof_join(matched_months, ticker_snapshots, right_on="filed").drop("filed")


def _raw_ratios(financials: DataFrame) -> DataFrame:
    ratios = accounting_ratios(financials, divide_to_infinity)
    return growth_rates(ratios, quotient=divide_to_infinity).select(
        *financials.columns, *RATIOS
    )
