"""Column name groups shared across pipeline stages."""

from __future__ import annotations

N_TOPICS = 15


def topic_names(n_topics: int = N_TOPICS) -> tuple[str, ...]:
    """Return the names of the topic weight columns."""
    return tuple(f"topic_{topic}" for topic in range(n_topics))


PANEL_KEY = ("ticker", "date", "sector")
FORWARD_RETURN = "fwd_6m_return"
LABEL = "outperforms"

PRICE_FACTORS = ("return", "mom_3m", "mom_6m", "mom_12m", "vol_6m")
GROWTH_RATES = ("revenue_yoy", "income_yoy", "asset_growth")
RATIOS = (
    "roa",
    "roe",
    "operating_margin",
    "debt_to_equity",
    "debt_to_assets",
    "current_ratio",
    *GROWTH_RATES,
    "accrual_ratio",
)
LEVEL_RATIOS = tuple(name for name in RATIOS if name not in GROWTH_RATES)
SENTIMENT = (
    "sentiment_avg",
    "sentiment_bullish",
    "sentiment_bearish",
    "sentiment_vol",
    "sentiment_count",
)
TOPICS = topic_names()
COMPOSITES = (
    "mom_reversal",
    "quality_spread",
    "earnings_quality",
    "leverage_growth",
    "mom_composite",
    "roic_proxy",
)
# Factors that also get a sector-relative z-score, named `<name>_rel`.
SECTOR_RELATIVE_FACTORS = (
    "mom_3m",
    "mom_6m",
    "mom_12m",
    "vol_6m",
    "log_market_cap",
    "roa",
    "roe",
    "mom_composite",
    "earnings_quality",
    "roic_proxy",
)
SECTOR_SCORES = tuple(f"{name}_rel" for name in SECTOR_RELATIVE_FACTORS)

NUMERIC_COLUMNS = (
    "ticker",
    "date",
    "close",
    "volume",
    *PRICE_FACTORS,
    *RATIOS,
    "market_cap",
    "log_market_cap",
    "shares_outstanding",
)


def dataset_columns(n_topics: int = N_TOPICS) -> tuple[str, ...]:
    """Return the column names of the model dataset."""
    return (*NUMERIC_COLUMNS, *SENTIMENT, *topic_names(n_topics), FORWARD_RETURN)


def feature_names(n_topics: int = N_TOPICS) -> tuple[str, ...]:
    """Return the classifier's feature names (52 by default) in feature vector order."""
    price_cols = ("mom_3m", "mom_6m", "mom_12m", "vol_6m", "return")
    text_cols = (*SENTIMENT, *topic_names(n_topics))
    return (
        *price_cols,
        *RATIOS,
        "log_market_cap",
        *text_cols,
        *COMPOSITES,
        *SECTOR_SCORES,
    )


DATASET_COLUMNS = dataset_columns()
FEATURES = feature_names()
