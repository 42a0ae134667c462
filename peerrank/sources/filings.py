"""Parse company submission documents and select the event filings (8-K) to score."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerrank.functions.dates import strict_date
from peerrank.functions.sql import with_columns, literal
from peerrank.operators.selection import top_per_group
from peerrank.runtime import spread
from peerrank.settings import Settings
from peerrank.sources.payloads import parse_payloads
from peerrank.sources.universe import expand_to_tickers

EVENT_FORM = "8-K"

_ARRAY_FIELDS = ("form", "filingDate", "items", "accessionNumber", "primaryDocument")
_RECENT_FIELDS_DDL = ", ".join(f"{name}: array<string>" for name in _ARRAY_FIELDS)
SUBMISSION_SCHEMA = f"struct<filings: struct<recent: struct<{_RECENT_FIELDS_DDL}>>>"


def filing_index(submissions: DataFrame) -> DataFrame:
    """Return one row per filing present in both the `form` and `filingDate` arrays.

    The other three arrays may be shorter or absent; missing values default to an empty string.
    """
    arrays = parse_payloads(spread(submissions, "cik"), SUBMISSION_SCHEMA).selectExpr(
        "cik",
        *(
            f"coalesce(document.filings.recent.{name}, array()) AS {name}"
            for name in _ARRAY_FIELDS
        ),
    )
    zipped = f"slice(arrays_zip({', '.join(_ARRAY_FIELDS)}), 1, least(size(form), size(filingDate)))"
    return arrays.selectExpr(
        "cik", f"posexplode({zipped}) AS (pos, filing)"
    ).selectExpr(
        "cik",
        "pos",
        "filing.form",
        "filing.filingDate AS filing_date",
        "coalesce(filing.items, '') AS items",
        "coalesce(filing.accessionNumber, '') AS accession",
        "coalesce(filing.primaryDocument, '') AS primary_document",
    )


def reporting_companies(companies: DataFrame, financials: DataFrame) -> DataFrame:
    """Return (ticker, cik) for the stocks that have financials."""
    return companies.join(financials, "ticker", "left_semi")


def select_filings(
    companies: DataFrame,
    index: DataFrame,
    min_year: int = Settings.min_year,
    max_filings: int | None = Settings.max_filings,
) -> DataFrame:
    """Select the first `max_filings` event filings per stock, in the order the company lists them.

    Amendments are excluded. Filings are selected per company, before the join fans out to tickers.
    """
    events = with_columns(
        index.filter(f"form = {literal(EVENT_FORM)}"), date=strict_date("filing_date")
    )
    events = events.filter(f"year(date) >= {min_year}")
    if max_filings is not None:
        events = top_per_group(events, ["cik"], "pos", max_filings)
    return expand_to_tickers(companies, events).select(
        "ticker", "cik", "pos", "date", "items", "accession", "primary_document"
    )
