"""Build the monthly model dataset by joining price, accounting and text features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerrank.columns import (
    FORWARD_RETURN,
    GROWTH_RATES,
    LEVEL_RATIOS,
    N_TOPICS,
    NUMERIC_COLUMNS,
    PRICE_FACTORS,
    RATIOS,
    SENTIMENT,
    dataset_columns,
    topic_names,
)
from peerrank.factors.fundamentals import attach_reports
from peerrank.factors.prices import month_end_returns
from peerrank.functions.dates import quarter_end
from peerrank.functions.sql import aggregate, literal
from peerrank.operators.asof import asof_join
from peerrank.operators.cross_section import impute_median, winsorize
from peerrank.operators.groups import Grouping
from peerrank.runtime import materialize
from peerrank.settings import Settings


def default_text_features(n_topics: int = N_TOPICS) -> dict[str, float]:
    """Return neutral text feature values for a stock-month with no prior filing."""
    zeros = dict.fromkeys((*SENTIMENT, *topic_names(n_topics)), 0.0)
    return zeros | {"sentiment_bullish": 0.5, "sentiment_bearish": 0.5}


def monthly_factors(price_factors: DataFrame, settings: Settings) -> DataFrame:
    """Resample daily price factors to month ends and add the forward return."""
    daily_columns = ("close", "volume", *PRICE_FACTORS)
    return month_end_returns(price_factors, daily_columns, settings.horizon_months)


def numeric_panel(
    monthly_df: DataFrame, fundamental_factors: DataFrame, settings: Settings
) -> DataFrame:
    """Join fundamentals to `monthly_factors`, drop microcaps, then impute and winsorize per month.

    Forward returns are computed before the market cap filter, so a stock that later falls below
    the floor keeps its label. Recent months with no forward return yet are retained.
    """
    effective_date_col = "filed" if settings.wait_for_filing else "report_date"
    reports = fundamental_factors.selectExpr(
        "ticker",
        "report_date",
        f"{effective_date_col} AS date",
        "shares_outstanding",
        *RATIOS,
    )
    joined = attach_reports(monthly_df, reports, "date")
    eligible = joined.filter(f"market_cap > {literal(settings.microcap_floor)}")
    numeric_df = eligible.select(*NUMERIC_COLUMNS, FORWARD_RETURN).fillna(
        0.0, GROWTH_RATES
    )
    panel = materialize(numeric_df, "stock-months", "zstd")
    by_date = Grouping.of(panel, ["date"])
    imputed = impute_median(panel, LEVEL_RATIOS, by_date)
    return winsorize(imputed, (*RATIOS, *PRICE_FACTORS, "log_market_cap"), by_date)


def attach_sentiment(
    panel: DataFrame,
    sentiment_features: DataFrame | None,
    wait_for_quarter_end: bool = False,
    n_topics: int = N_TOPICS,
) -> DataFrame:
    """As-of join the latest quarter's text features, or add zeros if `sentiment_features` is None.

    By default a quarter is effective from its first day. This introduces look-ahead bias: January
    rows include features from March filings.
    """
    defaults = default_text_features(n_topics)
    if sentiment_features is None:
        return panel.selectExpr("*", *(f"0D AS {column}" for column in defaults))
    quarterly_df = sentiment_features.select("ticker", "date", *defaults)
    if wait_for_quarter_end:
        return attach_completed_quarters(panel, quarterly_df, n_topics).drop(
            "quarter_start"
        )
    return asof_join(panel, quarterly_df).fillna(defaults)


def attach_completed_quarters(
    panel: DataFrame, quarterly_df: DataFrame, n_topics: int = N_TOPICS
) -> DataFrame:
    """Add `quarter_start` and the text features of the latest completed quarter."""
    defaults = default_text_features(n_topics)
    columns = [column for column in defaults if column in quarterly_df.columns]
    quarter_end_df = quarterly_df.selectExpr(
        "ticker", f"{quarter_end('date')} AS date", "date AS quarter_start", *columns
    )
    return asof_join(panel, quarter_end_df).fillna(
        {column: defaults[column] for column in columns}
    )


def model_dataset(
    panel: DataFrame, sentiment: DataFrame | None, settings: Settings
) -> DataFrame:
    """Add text features to the numeric panel and select the columns in their stored order."""
    dataset = attach_sentiment(
        panel, sentiment, settings.wait_for_quarter_end, settings.n_topics
    )
    return dataset.select(*dataset_columns(settings.n_topics))


def sentiment_coverage(panel: DataFrame, quarterly_df: DataFrame) -> DataFrame:
    """Compute the count and share of rows per date with observed rather than default sentiment."""
    first_quarters = aggregate(quarterly_df, ["ticker"], first_quarter="min(date)")
    n_covered = "count_if(first_quarter <= date)"
    return aggregate(
        panel.join(first_quarters, "ticker", "left"),
        ["date"],
        n_rows="count(*)",
        n_covered=n_covered,
        coverage=f"{n_covered} / count(*)",
    )
