"""Build the stock universe and map each ticker to its SEC Central Index Key (CIK)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerrank.functions.markup import cell_text, first_table_rows, row_cells
from peerrank.functions.sql import aggregate, with_columns, with_columns_once, literal
from peerrank.functions.strings import normalize_ticker, pad_cik, to_digits
from peerrank.operators.joins import salted_join
from peerrank.sources.payloads import parse_payloads

# Parse entries individually so that one malformed value does not invalidate the whole map.
CIK_MAP_SCHEMA = "map<string, string>"
CIK_ENTRY_SCHEMA = "ticker string, cik_str string"


def extract_page_listings(pages: DataFrame, header: str = "Symbol") -> DataFrame:
    """Return (page_id, ticker) for each non-empty cell under `header` in a page's first table."""
    tables_df = with_columns_once(pages, table_rows=first_table_rows("html"))
    headers_expr = (
        f"transform({row_cells('get(table_rows, 0)')}, cell -> {cell_text('cell')})"
    )
    indexed_df = with_columns_once(
        tables_df,
        symbol_at=f"int(array_position({headers_expr}, {literal(header)})) - 1",
    )
    constituents_df = indexed_df.filter("symbol_at >= 0").selectExpr(
        "page_id",
        "symbol_at",
        "explode(slice(table_rows, 2, size(table_rows))) AS member",
    )
    symbol_expr = cell_text(f"get({row_cells('member')}, symbol_at)")
    listings_df = with_columns_once(
        constituents_df, ticker=normalize_ticker(symbol_expr)
    )
    return listings_df.filter("ticker <> ''").select("page_id", "ticker")


def get_universe_tickers(pages: DataFrame) -> DataFrame:
    """Return each ticker with the number of pages that list it."""
    return aggregate(
        extract_page_listings(pages), ["ticker"], n_pages="count(DISTINCT page_id)"
    )


def cik_lookup(cik_maps: DataFrame) -> DataFrame:
    """Return (ticker, cik) using each ticker's latest valid entry, ordered by map and position."""
    entries_df = (
        parse_payloads(cik_maps, CIK_MAP_SCHEMA)
        .selectExpr("map_id", "posexplode(map_values(document)) AS (pos, entry)")
        .selectExpr(
            "map_id", "pos", f"inline(array(from_json(entry, '{CIK_ENTRY_SCHEMA}')))"
        )
        .selectExpr("map_id", "pos", "ticker", f"{to_digits('cik_str')} AS cik_str")
        .dropna()
    )
    latest_df = aggregate(
        entries_df, ["ticker"], cik="max_by(cik_str, struct(map_id, pos))"
    )
    return with_columns(latest_df, cik=pad_cik("cik"))


def match_universe(pages: DataFrame, cik_maps: DataFrame) -> DataFrame:
    """Return (ticker, cik) for every listed stock; cik is null for unmatched tickers."""
    tickers_df = extract_page_listings(pages).select("ticker").distinct()
    return tickers_df.join(cik_lookup(cik_maps), "ticker", "left")


def expand_to_tickers(companies: DataFrame, records_df: DataFrame) -> DataFrame:
    """Fan out `records_df` to every ticker sharing its `cik`, salting the join to handle skew."""
    matched_df = companies.filter("cik IS NOT NULL")
    return salted_join(matched_df, records_df, ["cik"]).select(
        "ticker", *records_df.columns
    )


def with_share_classes(companies: DataFrame) -> DataFrame:
    """Return each matched stock with the number of tickers that share its CIK."""
    return expand_to_tickers(
        companies, aggregate(companies, ["cik"], share_classes="count(*)")
    )
