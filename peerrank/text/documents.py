"""Resolve each filing's text from the cache, its documents or its item code descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.functions.numeric import fraction_where
from peerrank.functions.sql import (
    aggregate,
    with_columns,
    with_columns_once,
    literal,
    lookup,
)
from peerrank.functions.strings import document_path, index_path, strip
from peerrank.operators.joins import apply_bloom_filter, salted_join
from peerrank.runtime import collect_bounded
from peerrank.settings import Settings
from peerrank.text.cleaning import clean_text
from peerrank.text.topics import min_documents_required

# Fallback text for filings with neither a document nor a known item code.
DEFAULT_FILING_TEXT = "company filing announcement"
MAX_ITEM_CODES = 10_000
MAX_BROADCAST_FILINGS = 1_000_000

_MAX_SEQ = str(2**63 - 1)
_IS_PRIMARY = "doc_name = primary_document AND body IS NOT NULL"
_IS_MAIN_ENTRY = "doc_type IN ('8-K', '8-K/A') OR doc_sequence = '1'"


def get_latest_texts(cache: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the latest cached text per accession, even if empty, plus any extra aggregates."""
    valid_df = with_columns(cache, accession=strip("accession")).filter(
        "accession <> ''"
    )
    return aggregate(
        valid_df, ["accession"], cached_text="max_by(cached_text, seq)", **extra_aggs
    )


def filter_cache_by_filings(cache: DataFrame, filings: DataFrame) -> DataFrame:
    """Filter the cache to the accessions in `filings`, so small jobs avoid shuffling all of it."""
    accessions_df = filings.select("accession").distinct()
    return with_columns(cache, accession=strip("accession")).join(
        accessions_df, "accession", "left_semi"
    )


def uncached_filings(filings: DataFrame, cache: DataFrame) -> DataFrame:
    """Return one row per uncached filing that names a primary document, with its fetch paths.

    For a joint filing, the paths come from the listing whose ticker sorts first.
    """
    deduplicated_df = aggregate(
        filings.filter("accession <> '' AND primary_document <> ''"),
        ["accession"],
        listing="min(struct(ticker, pos, cik, primary_document))",
    )
    cached_df = get_latest_texts(cache).select("accession")
    uncached_df = deduplicated_df.join(cached_df, "accession", "left_anti")
    return with_columns(
        uncached_df.select("accession", "listing.cik", "listing.primary_document"),
        document_path=document_path("cik", "accession", "primary_document"),
        index_path=index_path("cik", "accession"),
    )


def find_document_candidates(uncached_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return (accession, fallback, pos, doc_name, body) for each filing's candidate documents.

    A typical run has few uncached filings, so they are broadcast to avoid shuffling unneeded
    bodies. Documents are never broadcast, as compression makes their size estimate far too low.
    With many uncached filings, a Bloom filter keeps exhibits and cached filings out of the shuffle.
    `uncached_df` is read more than once, so it should be materialized.
    """
    lookup_df = uncached_df.select("accession", "primary_document")
    if (n_uncached := lookup_df.count()) <= MAX_BROADCAST_FILINGS:
        matched_df = documents.join(F.broadcast(lookup_df), "accession")
    else:
        prefiltered_df = prefilter_candidates(lookup_df, n_uncached, documents)
        matched_df = salted_join(
            prefiltered_df, lookup_df, ["accession"], strategy="merge"
        )
    return matched_df.filter(f"({_IS_PRIMARY}) OR {_IS_MAIN_ENTRY}").selectExpr(
        "accession", f"NOT ({_IS_PRIMARY}) AS fallback", "pos", "doc_name", "body"
    )


def prefilter_candidates(
    uncached_df: DataFrame, n_uncached: int, documents: DataFrame
) -> DataFrame:
    """Select the uncached filings' primary documents and main entries with a Bloom filter.

    False positives are possible. Main entries match regardless of name, so they are hashed with
    an empty name.
    """
    keys_df = uncached_df.selectExpr(
        "accession", "explode(array('', primary_document)) AS name"
    )
    hashes_df = keys_df.selectExpr("xxhash64(accession, name) AS hash")
    hash_expr = f"xxhash64(accession, IF({_IS_MAIN_ENTRY}, '', doc_name))"
    return apply_bloom_filter(documents, hash_expr, hashes_df, 2 * n_uncached)


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each filing's primary document, else its first main index entry, even with no body.

    The selection is associative, so it can be applied incrementally across batches.
    """
    fields = ", ".join(column for column in candidates.columns if column != "accession")
    best_expr = f"min_by(struct({fields}), struct(fallback, pos))"
    return aggregate(candidates, ["accession"], best=best_expr).select(
        "accession", "best.*"
    )


def resolve_documents(uncached_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each uncached filing's selected document and how it was resolved, or 'none'."""
    selected_df = select_documents(uncached_df, documents)
    return uncached_df.join(selected_df, "accession", "left").selectExpr(
        "accession",
        "IF(body IS NULL, 'none', IF(fallback, 'index', 'primary')) AS resolved_by",
        "doc_name",
        "body",
    )


def select_documents(uncached_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the best candidate for each uncached filing, dropping those with a null body."""
    return select_best_candidates(
        find_document_candidates(uncached_df, documents)
    ).filter("body IS NOT NULL")


def build_cache_entries(
    selected_df: DataFrame, max_chars: int | None = Settings.max_text_chars
) -> DataFrame:
    """Return (accession, cached_text) for selected documents whose cleaned text is non-empty."""
    cleaned_df = with_columns_once(
        selected_df, cached_text=clean_text("body", max_chars)
    )
    return cleaned_df.filter("cached_text <> ''").select("accession", "cached_text")


def merge_cached_texts(
    cache: DataFrame,
    selected_df: DataFrame,
    max_chars: int | None = Settings.max_text_chars,
) -> DataFrame:
    """Return (accession, cached_text), with selected documents overriding existing cache entries."""
    return get_latest_texts(
        cache.unionByName(
            with_columns(build_cache_entries(selected_df, max_chars), seq=_MAX_SEQ)
        )
    )


def item_phrases(item_descriptions: DataFrame) -> dict[str, str]:
    """Collect a mapping of item code to description. The form defines only a few dozen codes."""
    descriptions_df = item_descriptions.filter("description <> ''").select(
        "item_code", "description"
    )
    return dict(collect_bounded(descriptions_df, MAX_ITEM_CODES, "item codes"))


def describe_items(items: str, phrases: dict[str, str]) -> str:
    """Build SQL mapping comma-separated item codes to descriptions in order; never null or empty."""
    descriptions_expr = (
        f"transform(split({items}, ','), code -> {lookup(strip('code'), phrases)})"
    )
    return f"coalesce(nullif(array_join({descriptions_expr}, ' '), ''), {literal(DEFAULT_FILING_TEXT)})"


def with_score_text(
    filings: DataFrame, texts: DataFrame, phrases: dict[str, str]
) -> DataFrame:
    """Add `score_source` and `score_text`, falling back to item descriptions if text is missing."""
    non_empty_df = texts.filter("cached_text <> ''").select("accession", "cached_text")
    return with_columns(
        salted_join(filings, non_empty_df, ["accession"], "left"),
        score_source="IF(cached_text IS NULL, 'items', 'text')",
        score_text=f"coalesce(cached_text, {describe_items('items', phrases)})",
    ).drop("cached_text")


def text_coverage(filings: DataFrame) -> DataFrame:
    """Return one row of text coverage metrics, including whether a topic model can be fitted."""
    has_text = "score_source = 'text'"
    return aggregate(
        filings,
        n_filings="count(*)",
        n_text=f"count_if({has_text})",
        n_items=f"count_if(NOT {has_text})",
        text_share=fraction_where(has_text),
        enough_for_topics=f"count_if({has_text}) >= {min_documents_required()}",
    )
