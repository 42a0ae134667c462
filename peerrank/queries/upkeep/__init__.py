"""Queries that incrementally update a stored table and return it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from peerrank.factors.prices import windows_from_settings
from peerrank.functions.sql import aggregate, with_columns, literal
from peerrank.operators.joins import broadcast_if_small
from peerrank.plans import tables, upkeep
from peerrank.queries.context import (
    QUERY_SETTINGS,
    create_research,
    create_scratch_store,
)
from peerrank.settings import Settings
from peerrank.sources.landed import LandedTables
from peerrank.text.documents import get_latest_texts

DATABASE_URL_SETTING = "spark.peerrank.databaseUrl"


def update_text_cache(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Add the cleaned text of newly selected filings to the cache and flag the new entries."""
    research = create_research(spark, data_dir, settings)
    store = create_scratch_store(spark)
    existing_cache = upkeep.open_text_cache(store, research.landed["filing_text_cache"])
    last_seq = aggregate(existing_cache, seq="coalesce(max(seq), 0)").first().seq
    documents = research.landed["filing_documents"]
    updated_cache = upkeep.update_text_cache(
        store, research.filings, documents, settings.max_text_chars
    )
    return get_latest_texts(updated_cache, is_new=f"min(seq) > {last_seq}")


def backfill_prices(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Backfill missing prices from wide-format quote sheets and tag each row with its source."""
    landed = LandedTables(spark, data_dir)
    store = create_scratch_store(spark)
    upkeep.upsert_quotes(store, landed["daily_quotes"])
    prices = upkeep.backfill_from_sheets(store, landed["quote_sheets"])
    origin_expr = f"IF(fetched_at = {upkeep.SHEET_FETCH_TIME}, 'sheet', 'daily')"
    return with_columns(prices, origin=origin_expr).drop("fetched_at")


def refresh_price_factors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUERY_SETTINGS,
    loaded_at: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Build price factors as of `loaded_at`, then refresh them with the quotes fetched since."""
    quotes = LandedTables(spark, data_dir)["daily_quotes"]
    store = create_scratch_store(spark)
    new_quotes = quotes.filter(f"fetched_at >= {literal(loaded_at)}")
    for batch in (quotes.filter(f"fetched_at < {literal(loaded_at)}"), new_quotes):
        factors = upkeep.refresh_price_factors(
            store, batch, windows_from_settings(settings)
        )
    refreshed_tickers = broadcast_if_small(
        with_columns(upkeep.quoted_tickers(new_quotes), refreshed="true")
    )
    return factors.join(refreshed_tickers, "ticker", "left").fillna(
        {"refreshed": False}
    )
