"""Queries that parse landed pages, JSON documents and quote downloads into flat tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from peerrank.plans import checks, tables
from peerrank.plans.stages import universe_counts
from peerrank.plans.upkeep import log_skipped_tickers
from peerrank.queries.context import (
    QUERY_SETTINGS,
    create_research,
    create_scratch_store,
)
from peerrank.runtime import run_concurrently, materialize
from peerrank.settings import Settings
from peerrank.sources import facts, filings, quotes, sheets, universe
from peerrank.sources.landed import LandedTables

log = logging.getLogger(__name__)


def universe_tickers(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the tickers found on index pages, with the number of pages listing each."""
    return universe.get_universe_tickers(
        LandedTables(spark, data_dir)["universe_pages"]
    )


def cik_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the current CIK for each ticker in the ticker maps."""
    return universe.cik_lookup(LandedTables(spark, data_dir)["cik_maps"])


def matched_universe(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the universe tickers matched to a CIK, with the number of tickers sharing it."""
    landed = LandedTables(spark, data_dir)
    universe_df = materialize(
        universe.match_universe(landed["universe_pages"], landed["cik_maps"])
    )
    log.info(
        "%(n_listed)d tickers found, %(n_matched)d matched",
        universe_counts(universe_df),
    )
    return universe.with_share_classes(universe_df)


def rejected_payloads(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Quarantine invalid JSON payloads and return the rejection reason for each."""
    landed = LandedTables(spark, data_dir)
    store = create_scratch_store(spark)
    return checks.quarantine_invalid_payloads(
        landed, store, tables.REJECTED_PAYLOADS
    ).rejected.drop("payload")


def flatten_company_facts(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return one row per reported company fact, with its position in the source document."""
    return facts.flatten_facts(LandedTables(spark, data_dir)["company_facts"])


def quarterly_facts(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return quarterly facts for the eleven line items, each from one tag and unit per company."""
    return create_research(spark, data_dir, settings).quarterly_facts


def filing_index(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return every filing listed in the company submission documents."""
    return filings.filing_index(LandedTables(spark, data_dir)["company_submissions"])


def selected_filings(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the event filings selected for scoring, for each stock with financials."""
    return create_research(spark, data_dir, settings).filings


def latest_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Deduplicate quotes by ticker and date, adding a download count and a revision flag."""
    return quotes.summarize_price_revisions(
        LandedTables(spark, data_dir)["daily_quotes"]
    )


def unquoted_tickers(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Find tickers that have financials but no prices, and so are excluded from the panel."""
    research = create_research(spark, data_dir, settings)
    return quotes.find_tickers_without_prices(research.financials, research.prices)


def approx_quote_summary(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Profile the size of the raw quote archive per year, using approximate distinct counts."""
    return quotes.profile_archive(LandedTables(spark, data_dir)["daily_quotes"])


def unpivot_quote_sheets(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Unpivot all wide-format quote sheets into one long-format table."""
    quote_sheets = LandedTables(spark, data_dir)["quote_sheets"]
    log_skipped_tickers(sheets.find_skipped_tickers(quote_sheets))
    return sheets.unpivot_sheets(quote_sheets)


def skipped_sheet_tickers(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Find requested tickers that are missing from a quote sheet, so they can be retried."""
    return sheets.find_skipped_tickers(LandedTables(spark, data_dir)["quote_sheets"])


def input_checks(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the result of each data quality check that can abort a run."""
    research = create_research(spark, data_dir, settings)
    financials = research.financials
    results = run_concurrently(
        spark,
        lambda: checks.check_financials_not_empty(financials),
        lambda: checks.assets_scale(financials),
        lambda: checks.filings_not_empty(research.filings),
    )
    return checks.build_check_table(spark, results)
