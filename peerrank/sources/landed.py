"""The landed input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from peerrank.files import HadoopPath
from peerrank.runtime import empty_table

SCHEMAS = {
    "universe_pages": "page_id bigint, html string",
    "cik_maps": "map_id bigint, payload string",
    "ticker_sectors": "ticker string, sector string",
    "company_facts": "cik string, payload string",
    "company_submissions": "cik string, payload string",
    "filing_documents": (
        "accession string, pos int, doc_name string, doc_type string, doc_sequence string, "
        "body string"
    ),
    "filing_text_cache": "seq bigint, accession string, cached_text string",
    "daily_quotes": (
        "ticker string, trade_date date, close_price double, volume bigint, "
        "fetched_at timestamp_ntz"
    ),
    "quote_sheets": "sheet_id bigint, tickers array<string>, sheet string",
    "scored_calls": (
        "ticker string, call_date date, sector string, pred_prob double, realized_return double, "
        "actual_class int"
    ),
    "lexicon_terms": "term string, kind string, weight double",
    "item_descriptions": "item_code string, description string",
}

# The text cache does not exist yet on the first run.
OPTIONAL_TABLES = {"filing_text_cache"}


@dataclass(frozen=True)
class LandedTables:
    """Reader for a landing directory with one `<name>.parquet` file or directory per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if (
            name in OPTIONAL_TABLES
            and not HadoopPath(self.spark, self.path(name)).exists()
        ):
            return empty_table(self.spark, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
