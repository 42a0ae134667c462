"""Queries that stream a landed table into an empty store and return the resulting live table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from peerrank.plans import tables, upkeep
from peerrank.queries.context import (
    QUERY_SETTINGS,
    create_research,
    create_scratch_store,
)
from peerrank.runtime import small_splits
from peerrank.settings import Settings
from peerrank.sources.landed import LandedTables
from peerrank.sources.store import TableStore
from peerrank.streaming import calls, filings, prices
from peerrank.streaming.base import replay_as_stream


def stream_prices(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Upsert daily prices from a quote stream that includes corrections and duplicates."""
    store = _replay_quotes(spark, data_dir, prices.keep_prices)
    return store.read(tables.LIVE_PRICES).drop("fetched_at")


def stream_month_end_prices(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Maintain the last price per stock and month from the quote stream."""
    store = _replay_quotes(spark, data_dir, prices.keep_month_ends)
    return store.read(tables.LIVE_MONTH_ENDS)


def stream_latest_momentum(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Maintain each stock's momentum and volatility as of its latest price in the quote stream."""
    store = _replay_quotes(spark, data_dir, prices.keep_momentum)
    return store.read(tables.LIVE_MOMENTUM)


def stream_text_cache(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Clean filing documents as they arrive and return the texts that are new to the cache."""
    research = create_research(spark, data_dir, settings)
    store = create_scratch_store(spark)
    documents = replay_as_stream(
        research.landed, "filing_documents", "doc_name", "accession"
    )
    uncached = research.uncached_filings
    filings.start_text_upsert_stream(
        documents, uncached, store, settings.max_text_chars
    ).awaitTermination()
    return upkeep.read_new_texts(store)


def stream_quarterly_sentiment(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Update sentiment per stock and quarter as submission documents arrive."""
    research = create_research(spark, data_dir, settings)
    store = create_scratch_store(spark)
    job = filings.QuarterlySentimentStream.over(
        research.landed, research.reporting_companies, store, research.settings
    )
    job.start(
        replay_as_stream(research.landed, "company_submissions", "cik")
    ).awaitTermination()
    return store.read(tables.LIVE_QUARTERS).drop("sentiment_count")


def stream_hit_rate(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Update the hit rate per month and sector as resolved predictions arrive."""
    store = create_scratch_store(spark)
    stream = replay_as_stream(
        LandedTables(spark, data_dir), "scored_calls", "call_date", "ticker"
    )
    calls.keep_hit_rates(stream, store).awaitTermination()
    return store.read(tables.LIVE_HIT_RATES)


def _replay_quotes(
    spark: SparkSession, data_dir: str, start_query: Callable
) -> TableStore:
    landed = LandedTables(spark, data_dir)
    store = create_scratch_store(spark)
    # Each micro-batch's files are split using the session config in effect when the batch runs.
    with small_splits(spark):
        quotes = replay_as_stream(
            landed, "daily_quotes", "fetched_at", "trade_date", "ticker"
        )
        start_query(quotes, store).awaitTermination()
    return store
