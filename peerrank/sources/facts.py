"""Flatten nested company facts documents into one row of amounts per stock and quarter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from peerrank.functions.dates import strict_date
from peerrank.functions.sql import aggregate, with_columns, literal, over, quoted
from peerrank.runtime import spread
from peerrank.settings import Settings
from peerrank.sources.payloads import parse_payloads
from peerrank.sources.universe import expand_to_tickers

# The US GAAP tags that report each amount, in order of preference.
FIELD_TAGS = {
    "revenue": (
        "Revenues",
        "RevenueFromContractWithCustomerExcludingAssessedTax",
        "SalesRevenueNet",
    ),
    "gross_profit": ("GrossProfit",),
    "operating_income": ("OperatingIncomeLoss",),
    "net_income": ("NetIncomeLoss",),
    "total_assets": ("Assets",),
    "current_assets": ("AssetsCurrent",),
    "current_liabilities": ("LiabilitiesCurrent",),
    "total_equity": ("StockholdersEquity",),
    "total_debt": ("LongTermDebt",),
    "operating_cashflow": ("NetCashProvidedByUsedInOperatingActivities",),
    "shares_outstanding": ("CommonStockSharesOutstanding",),
}
AMOUNT_COLUMNS = tuple(FIELD_TAGS)
QUARTERLY_FORM = "10-Q"

_FACT_SCHEMA = "struct<start: string, end: string, val: double, fy: int, form: string, filed: string>"
_CONCEPT_SCHEMA = f"struct<units: map<string, array<{_FACT_SCHEMA}>>>"
_PREFERRED_UNIT = """
    CASE WHEN size(units['USD']) > 0 THEN units['USD']
         WHEN size(units['shares']) > 0 THEN units['shares']
         ELSE get(map_values(units), 0) END"""


def flatten_facts(company_facts: DataFrame) -> DataFrame:
    """Return one row per fact across all tags and units, with its position in the document."""
    return (
        _parse_concepts(
            company_facts, _build_document_schema(f"map<string, {_CONCEPT_SCHEMA}>")
        )
        .selectExpr("cik", "explode(concepts) AS (tag, concept)")
        .selectExpr(
            "cik", "tag", "posexplode(concept.units) AS (unit_pos, unit, facts)"
        )
        .selectExpr(
            "cik", "tag", "unit", "unit_pos", "posexplode(facts) AS (pos, fact)"
        )
        .selectExpr(
            "* EXCEPT (fact)",
            "fact.start AS period_start",
            "fact.end AS period_end",
            "fact.val",
            "fact.fy",
            "fact.form",
            "fact.filed",
        )
    )


def build_facts_schema(field_tags: Mapping[str, Sequence[str]] = FIELD_TAGS) -> str:
    """Build the facts document schema, restricted to the tags in `field_tags`."""
    unique_tags = dict.fromkeys(tag for tags in field_tags.values() for tag in tags)
    return _build_document_schema(
        f"struct<{', '.join(f'{quoted(tag)}: {_CONCEPT_SCHEMA}' for tag in unique_tags)}>"
    )


def quarterly_facts(
    company_facts: DataFrame,
    min_year: int = Settings.min_year,
    field_tags: Mapping[str, Sequence[str]] = FIELD_TAGS,
) -> DataFrame:
    """Extract each company's quarterly facts, using one tag and one unit per field.

    The highest-priority tag present is used even if it has no quarterly facts, so a series never
    mixes definitions. Tag and unit are selected within the document's row and the parser skips
    unused tags, so neither selection needs a shuffle. Facts without a fiscal year are kept.
    """
    map_entries = ", ".join(
        f"{literal(field)}, coalesce({', '.join(f'concepts.{quoted(tag)}' for tag in tags)}).units"
        for field, tags in field_tags.items()
    )
    return (
        _parse_concepts(company_facts, build_facts_schema(field_tags))
        .selectExpr("cik", f"explode(map({map_entries})) AS (field, units)")
        .selectExpr("cik", "field", f"posexplode({_PREFERRED_UNIT}) AS (pos, fact)")
        .filter(f"fact.form = {literal(QUARTERLY_FORM)}")
        .filter(f"coalesce(fact.fy, 0) = 0 OR fact.fy >= {min_year}")
        .selectExpr(
            "cik",
            "field",
            "pos",
            f"{strict_date('fact.end')} AS report_date",
            "fact.val",
            f"{strict_date('fact.filed')} AS filed",
        )
        .filter("report_date IS NOT NULL")
    )


def company_reports(
    facts: DataFrame, fields: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Pivot facts to one row per company and report date, dropping rows without revenue.

    Facts are deduplicated by period end only, keeping the last listed value even if it is null.
    A year-to-date or restated value therefore overwrites the three-month value listed before it.
    """
    aggs = {
        field: f"max_by(val, IF(field = {literal(field)}, pos, NULL))"
        for field in fields
    }
    return aggregate(facts, ["cik", "report_date"], **aggs).dropna(subset="revenue")


def build_first_filed_reports(
    facts: DataFrame, fields: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Like `company_reports`, but as of `filed`, the date revenue was first published.

    Restatements and facts without a filing date are excluded. Reports filed after a later period's
    report are also excluded, as they would leak into that later report's growth rates.
    """
    first_filed = (
        f"min(IF(field = 'revenue', filed, NULL)) {over(['cik', 'report_date'])}"
    )
    as_of_facts = with_columns(facts, first_filed=first_filed).filter(
        "filed <= first_filed"
    )
    aggs = {
        field: f"max_by(val, IF(field = {literal(field)}, pos, NULL))"
        for field in fields
    }
    filed = "greatest(max(first_filed), report_date)"
    reports = aggregate(
        as_of_facts, ["cik", "report_date"], **aggs, filed=filed
    ).dropna(subset="revenue")
    with_min_filed = with_columns(
        reports, soonest=f"min(filed) {over(['cik'], 'report_date DESC')}"
    )
    return with_min_filed.filter("filed = soonest").drop("soonest")


def build_reports(facts: DataFrame, settings: Settings) -> DataFrame:
    """Build reports as first filed if `settings.wait_for_filing` is set, else as last restated."""
    return (
        build_first_filed_reports(facts)
        if settings.wait_for_filing
        else company_reports(facts)
    )


def build_financials(companies: DataFrame, reports: DataFrame) -> DataFrame:
    """Join reports to tickers, so every share class gets its company's reports."""
    return expand_to_tickers(companies, reports).drop("cik")


def _build_document_schema(concepts_type: str) -> str:
    return f"struct<facts: struct<`us-gaap`: {concepts_type}>>"


def _parse_concepts(company_facts: DataFrame, schema: str) -> DataFrame:
    documents = parse_payloads(spread(company_facts, "cik"), schema)
    return documents.selectExpr("cik", "document.facts.`us-gaap` AS concepts")
