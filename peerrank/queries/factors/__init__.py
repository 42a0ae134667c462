"""Queries over accounting factors, price factors and the monthly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerrank import columns
from peerrank.factors import dataset, fundamentals, panel, prices
from peerrank.functions.dates import quarter_start
from peerrank.functions.sql import with_columns, literal
from peerrank.operators import profile
from peerrank.plans.stages import TOLERATED_NULL_RATE
from peerrank.queries.context import QUERY_SETTINGS, create_research
from peerrank.runtime import materialize
from peerrank.settings import Settings
from peerrank.sources.landed import LandedTables
from peerrank.sources.quotes import get_daily_prices
from peerrank.text.quarterly import aggregate_quarterly_sentiment


def accounting_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute the raw accounting ratios of each quarterly report, before cleaning."""
    ratios = fundamentals.accounting_ratios(
        create_research(spark, data_dir, settings).financials
    )
    return ratios.select("ticker", "report_date", *columns.LEVEL_RATIOS)


def growth_rates(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute revenue, income and asset growth over four reports."""
    rates = fundamentals.growth_rates(
        create_research(spark, data_dir, settings).financials
    )
    return rates.select("ticker", "report_date", *columns.GROWTH_RATES)


def sector_filled_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the ten cleaned ratios with nulls imputed per sector rather than market-wide."""
    research = create_research(spark, data_dir, settings)
    sectors = panel.sector_memberships(research.landed["ticker_sectors"])
    ratios = fundamentals.sector_imputed_factors(research.financials, sectors)
    return ratios.select("ticker", "report_date", "sector", *columns.RATIOS)


def price_momentum(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute raw daily returns and momentum over three horizons for every stock with prices."""
    return prices.momentum(
        _load_daily_closes(spark, data_dir), prices.windows_from_settings(settings)
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute trailing six-month volatility per stock and trading day."""
    closes = _load_daily_closes(spark, data_dir)
    volatility = prices.rolling_volatility(
        closes, prices.windows_from_settings(settings)
    )
    return volatility.select("ticker", "date", "n_returns", "volatility")


def approx_clip_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Estimate market-wide clip bounds and medians of the daily return factors from sketches."""
    factors = price_momentum(spark, data_dir, settings).select(*prices.RETURNS)
    return profile.estimate_clip_bounds(
        materialize(factors, "momentum"), prices.RETURNS
    )


def month_end_returns(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Resample each stock's prices to a gapless month-end grid, with six-month forward returns."""
    return create_research(spark, data_dir, settings).quoted_months


def asof_fundamentals(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """As-of join reports to stock-months and flag market caps above the microcap floor."""
    research = create_research(spark, data_dir, settings)
    joined = fundamentals.attach_reports(
        research.monthly_returns.select("ticker", "date", "close"),
        research.financials.select(
            "ticker", "report_date", "revenue", "shares_outstanding"
        ),
    )
    microcap_floor = literal(research.settings.microcap_floor)
    return with_columns(
        joined, above_floor=f"coalesce(market_cap > {microcap_floor}, false)"
    )


def point_in_time_fundamentals(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Join each stock-month to only the accounting figures that were public as of that date."""
    research = create_research(spark, data_dir, settings)
    stock_months = research.monthly_returns.select("ticker", "date")
    return fundamentals.attach_filed_figures(
        stock_months, research.companies, research.quarterly_facts
    )


def lagged_sentiment(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Join each stock-month to the sentiment of the latest quarter completed by that date."""
    research = create_research(spark, data_dir, settings)
    stock_months = research.monthly_returns.select("ticker", "date")
    return dataset.attach_completed_quarters(
        stock_months, aggregate_quarterly_sentiment(research.filing_sentiment)
    )


def lagged_model_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Build the model dataset with publication lags.

    Reports use their originally filed values and are available from the filing date. Quarterly
    sentiment is available once the quarter has ended.
    """
    return create_research(
        spark, data_dir, settings.with_publication_lags()
    ).model_dataset


def sentiment_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute the monthly share of priced stocks whose sentiment comes from actual filings."""
    research = create_research(spark, data_dir, settings)
    filing_quarters = with_columns(research.filings, date=quarter_start("date"))
    return dataset.sentiment_coverage(research.monthly_returns, filing_quarters)


def engineered_factors(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return composite factors and sector-relative scores per stock-month, labelled or not."""
    return create_research(spark, data_dir, settings).text_free_panel.select(
        *columns.PANEL_KEY,
        *columns.COMPOSITES,
        *columns.SECTOR_SCORES,
        columns.FORWARD_RETURN,
    )


def sector_momentum_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the top five stocks per sector by momentum in the latest month."""
    research = create_research(spark, data_dir, settings)
    return panel.top_momentum_stocks(
        research.numeric_panel, research.landed["ticker_sectors"]
    )


def null_rates(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Compute per-column null rates for the fundamental ratios and the model dataset."""
    research = create_research(spark, data_dir, settings)
    dataset_null_rates = profile.null_rates(
        research.model_dataset, research.model_dataset.columns
    )
    ratio_null_rates = profile.null_rates(
        research.fundamental_factors, columns.RATIOS, TOLERATED_NULL_RATE
    )
    return ratio_null_rates.selectExpr("'fundamental_factors' AS job", "*").unionByName(
        dataset_null_rates.selectExpr("'model_dataset' AS job", "*")
    )


def _load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_prices(LandedTables(spark, data_dir)["daily_quotes"]).drop(
        "volume"
    )
