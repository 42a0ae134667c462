"""Incremental jobs that update stored tables. Each is idempotent and safe to interrupt."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from peerrank.factors.price_history import LookbackWindows
from peerrank.factors.prices import DEFAULT_WINDOWS, price_factors
from peerrank.functions.sql import aggregate, with_columns, literal
from peerrank.operators.joins import (
    apply_bloom_filter,
    broadcast_if_small,
    anti_join_keys,
)
from peerrank.plans import tables
from peerrank.runtime import (
    empty_table,
    small_splits,
    spread,
    staged,
    num_partitions_for,
)
from peerrank.settings import Settings
from peerrank.sources.landed import SCHEMAS
from peerrank.sources.quotes import PRICE_KEY, last_fetched, select_valid_quotes
from peerrank.sources.sheets import get_latest_sheet_prices, find_skipped_tickers
from peerrank.sources.store import TableStore, hash_bucket_expr
from peerrank.text.documents import (
    select_documents,
    get_latest_texts,
    build_cache_entries,
    uncached_filings,
)

log = logging.getLogger(__name__)

# Sheets have no fetch timestamp. This sentinel lets any later daily quote overwrite their prices.
SHEET_FETCH_TIME = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"
# Approximate number of task waves between text cache commits.
WAVES_PER_COMMIT = 4
FACTOR_BUCKETS_PER_CORE = 3

_STOCK_DAY_HASH = "xxhash64(ticker, date)"
_STOCK_MONTH_HASH = "xxhash64(ticker, last_day(date))"
_SPARSE_DAYS_PER_MONTH = 10
_MAX_SPARSE_DAYS = 50_000_000


def price_partition_expr(spark: SparkSession) -> str:
    """Return a SQL expression that partitions prices by month and ticker bucket.

    A daily batch rewrites one month, and re-adjusting a stock's history rewrites one bucket.
    """
    return f"concat(left(string(date), 7), '-', {hash_bucket_expr(spark, 'ticker')})"


def upsert_quotes(store: TableStore, daily_quotes: DataFrame) -> DataFrame:
    """Upsert quotes into the live price table and return the table.

    Each key keeps the row with the latest fetch timestamp, so batch order does not matter. Only
    partitions with new or updated rows are rewritten, so replaying a batch writes nothing.
    """
    incoming_df = select_valid_quotes(daily_quotes)
    layout = price_partition_expr(store.spark)
    if not store.has(tables.LIVE_PRICES):
        with small_splits(store.spark):
            prices = last_fetched(incoming_df, layout)
            return store.replace(tables.LIVE_PRICES, prices, layout, arranged=True)
    with (
        small_splits(store.spark),
        _stage_price_changes(store, incoming_df) as changes_df,
    ):
        stale_keys = changes_df.filter("is_stored").select(*PRICE_KEY)
        return _replace_rows(
            store,
            tables.LIVE_PRICES,
            changes_df.drop("is_stored"),
            stale_keys,
            changes_df,
            layout,
        )


def backfill_from_sheets(store: TableStore, sheets: DataFrame) -> DataFrame:
    """Backfill missing days in the live price table from sheets and return the table."""
    skipped_tickers = store.replace(
        tables.SKIPPED_SHEET_TICKERS, find_skipped_tickers(sheets)
    )
    log_skipped_tickers(skipped_tickers)
    prices = with_columns(get_latest_sheet_prices(sheets), fetched_at=SHEET_FETCH_TIME)
    if not store.has(tables.LIVE_PRICES):
        return store.replace(
            tables.LIVE_PRICES, prices, price_partition_expr(store.spark)
        )
    with (
        small_splits(store.spark),
        staged(prices, store.spark) as incoming_df,
        _stage_price_changes(store, incoming_df) as changes_df,
    ):
        return store.append(tables.LIVE_PRICES, changes_df.drop("is_stored"))


def read_live_prices(store: TableStore, tickers: DataFrame) -> DataFrame:
    """Read the full price history of `tickers`, scanning only their buckets."""
    months = sorted(
        {f"{partition[:7]}-01" for partition in store.partitions(tables.LIVE_PRICES)}
    )
    ticker_months = with_columns(
        tickers, date=f"explode(CAST({literal(months)} AS array<date>))"
    )
    pruned_df = store.read(tables.LIVE_PRICES, like=ticker_months)
    return pruned_df.join(broadcast_if_small(tickers), "ticker", "left_semi")


def stock_months(prices: DataFrame) -> DataFrame:
    """Count prices per ticker and month, returning (ticker, date, n_rows) with month-end dates."""
    return aggregate(
        with_columns(prices, date="last_day(date)"), PRICE_KEY, n_rows="count(*)"
    )


def find_merge_candidates(
    stored_df: DataFrame, incoming_df: DataFrame, ticker_months: DataFrame
) -> DataFrame:
    """Filter stored rows to the incoming (ticker, date) keys without shuffling them.

    Uses a Bloom filter, so the result may include false positives. `ticker_months` is
    `stock_months(incoming_df)`. Sparse corrections are matched by day. Batches with whole months,
    or too many days for the filter's capacity, are matched by month to keep the filter small.
    """
    n_months, n_days = aggregate(
        ticker_months, n="count(*)", days="coalesce(sum(n_rows), 0)"
    ).first()
    if n_days <= min(_SPARSE_DAYS_PER_MONTH * n_months, _MAX_SPARSE_DAYS):
        return apply_bloom_filter(
            stored_df,
            _STOCK_DAY_HASH,
            with_columns(incoming_df, hash=_STOCK_DAY_HASH),
            n_days,
        )
    return apply_bloom_filter(
        stored_df,
        _STOCK_MONTH_HASH,
        with_columns(ticker_months, hash=_STOCK_MONTH_HASH),
        n_months,
    )


def log_skipped_tickers(skipped_tickers: DataFrame) -> None:
    """Log the number of requested tickers missing from the sheets, grouped by reason."""
    reason_counts = aggregate(
        skipped_tickers, ["reason"], n="count(*)", example="min(ticker)"
    )
    for reason, count, example in reason_counts.collect():
        log.warning(
            "skipped %d requested tickers, such as %s: %s", count, example, reason
        )


def quoted_tickers(daily_quotes: DataFrame) -> DataFrame:
    """Return the distinct tickers that have valid quotes in the batch."""
    return select_valid_quotes(daily_quotes).select("ticker").distinct()


def refresh_price_factors(
    store: TableStore,
    daily_quotes: DataFrame,
    windows: LookbackWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Upsert quotes, recompute factors for the affected tickers and return all factors."""
    upsert_quotes(store, daily_quotes)
    return recompute_factors(store, quoted_tickers(daily_quotes), windows)


def recompute_factors(
    store: TableStore, tickers: DataFrame, windows: LookbackWindows
) -> DataFrame:
    """Fully recompute live factors for `tickers`, as their medians and clip bounds may change."""
    spark = store.spark
    n_buckets = FACTOR_BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
    # Shuffles also partition by `hash`, so each task writes a single bucket when the partition
    # count is a multiple of the bucket count.
    layout = f"pmod(hash(ticker), {n_buckets})"
    with small_splits(spark), staged(tickers, spark) as affected_tickers:
        prices = read_live_prices(store, affected_tickers).drop("fetched_at")
        n_partitions = n_buckets * math.ceil(
            num_partitions_for(spark, prices.count()) / n_buckets
        )
        factors = price_factors(
            prices.repartition(n_partitions, "ticker"), windows=windows
        )
        return _replace_rows(
            store,
            tables.LIVE_PRICE_FACTORS,
            factors,
            affected_tickers,
            affected_tickers,
            layout,
        )


def read_new_texts(store: TableStore) -> DataFrame:
    """Return (accession, cached_text) for streamed documents with non-empty text."""
    streamed_docs = store.read(tables.LIVE_DOCUMENTS)
    return streamed_docs.filter("cached_text <> ''").select("accession", "cached_text")


def cache_streamed_texts(store: TableStore) -> DataFrame:
    """Append streamed texts that are not yet cached and return the cache."""
    cache = open_text_cache(
        store, empty_table(store.spark, SCHEMAS["filing_text_cache"])
    )
    if not store.has(tables.LIVE_DOCUMENTS):
        return cache
    uncached_texts = read_new_texts(store).join(
        get_latest_texts(cache), "accession", "left_anti"
    )
    return cache if uncached_texts.isEmpty() else _append_texts(store, uncached_texts)


def open_text_cache(store: TableStore, initial_texts: DataFrame) -> DataFrame:
    """Return the stored text cache, initializing it from `initial_texts` if it does not exist."""
    if store.has(tables.TEXT_CACHE):
        return store.read(tables.TEXT_CACHE)
    return store.replace(tables.TEXT_CACHE, initial_texts)


def update_text_cache(
    store: TableStore,
    filings: DataFrame,
    documents: DataFrame,
    max_chars: int | None = Settings.max_text_chars,
    files_per_commit: int | None = None,
) -> DataFrame:
    """Clean the documents of uncached filings, append their text and return the cache.

    Selected documents are staged, then cleaned and committed in batches of files. An interrupted
    run loses at most one batch, and the next run skips those already committed. Texts truncated
    at a limit below `max_chars` are restored if their source document is still in `documents`.
    """
    spark = store.spark
    limits = record_text_limit(store, max_chars)
    cache = cache_streamed_texts(store)
    batch_size = (
        files_per_commit or WAVES_PER_COMMIT * spark.sparkContext.defaultParallelism
    )
    with (
        staged(uncached_filings(filings, cache), spark) as uncached,
        staged(select_documents(uncached, documents), spark) as pending_docs,
    ):
        files = sorted(pending_docs.inputFiles())
        for offset in range(0, len(files), batch_size):
            batch_df = spark.read.schema(pending_docs.schema).parquet(
                *files[offset : offset + batch_size]
            )
            cache = _append_texts(
                store, build_cache_entries(spread(batch_df, "accession"), max_chars)
            )
    if lower_limits := [
        limit for limit in limits if max_chars is None or limit < max_chars
    ]:
        truncated_texts = get_latest_texts(cache).filter(
            f"array_contains({literal(lower_limits)}, length(cached_text))"
        )
        cache = _restore_truncated_texts(
            store, truncated_texts, filings, documents, max_chars
        )
    return cache


def record_text_limit(store: TableStore, max_chars: int | None) -> list[int]:
    """Record `max_chars` as a truncation limit before use, and return all limits used so far.

    Imported texts are assumed to be truncated at the default limit.
    """
    limits = [Settings.max_text_chars]
    if store.has(tables.TEXT_LIMITS):
        limits = json.loads(store.read_text(tables.TEXT_LIMITS))
    if max_chars is not None and max_chars not in limits:
        limits.append(max_chars)
        store.write_text(tables.TEXT_LIMITS, json.dumps(limits))
    return limits


def _restore_truncated_texts(
    store: TableStore,
    truncated_texts: DataFrame,
    filings: DataFrame,
    documents: DataFrame,
    max_chars: int | None,
) -> DataFrame:
    """Reprocess the documents of `truncated_texts` and append texts that extend the cached ones."""
    spark = store.spark
    cache = store.read(tables.TEXT_CACHE)
    with staged(truncated_texts.toDF("accession", "cut_text"), spark) as truncated_df:
        affected_filings = filings.join(truncated_df, "accession", "left_semi")
        with staged(
            uncached_filings(affected_filings, cache.limit(0)), spark
        ) as pending_filings:
            reprocessed_df = build_cache_entries(
                select_documents(pending_filings, documents), max_chars
            ).join(truncated_df, "accession")
            extended_df = reprocessed_df.filter(
                "startswith(cached_text, cut_text) AND cached_text <> cut_text"
            )
            with staged(extended_df.drop("cut_text"), spark) as restored_df:
                return (
                    cache
                    if restored_df.isEmpty()
                    else _append_texts(store, restored_df)
                )


def _append_texts(store: TableStore, texts: DataFrame) -> DataFrame:
    last_seq = (
        aggregate(store.read(tables.TEXT_CACHE), seq="coalesce(max(seq), 0)")
        .first()
        .seq
    )
    texts_with_seq = with_columns(
        texts, seq=f"{last_seq} + 1 + monotonically_increasing_id()"
    )
    return store.append(tables.TEXT_CACHE, texts_with_seq)


@contextmanager
def _stage_price_changes(
    store: TableStore, incoming_df: DataFrame
) -> Iterator[DataFrame]:
    """Stage the latest incoming price per key if the key is new or the stored row is older.

    Updates are flagged with `is_stored`. The live table is scanned once, and only the stored rows
    returned by `find_merge_candidates` are shuffled.
    """
    spark = store.spark
    with staged(stock_months(incoming_df), spark) as ticker_months:
        stored_df = store.read(tables.LIVE_PRICES, like=ticker_months)
        stored_keys = stored_df.selectExpr(
            *PRICE_KEY, "fetched_at AS stored_at", "true AS is_stored"
        )
        with staged(
            find_merge_candidates(stored_keys, incoming_df, ticker_months), spark
        ) as candidates_df:
            combined_df = candidates_df.unionByName(
                with_columns(incoming_df, is_offered="true"), allowMissingColumns=True
            )
            latest_df = last_fetched(combined_df, price_partition_expr(spark))
            changes_df = latest_df.filter(
                "is_offered AND (stored_at IS NULL OR fetched_at > stored_at)"
            )
            with staged(
                changes_df.drop("stored_at", "is_offered"), spark
            ) as staged_changes:
                yield staged_changes


def _replace_rows(
    store: TableStore,
    table: str,
    updates_df: DataFrame,
    stale_keys: DataFrame,
    touched: DataFrame,
    layout: str,
) -> DataFrame:
    """Replace rows matching `stale_keys` with `updates_df`, already partitioned by `layout`.

    `touched` identifies the partitions to rewrite. Their other rows are copied without a shuffle.
    """

    def apply_changes(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return changes_df.unionByName(anti_join_keys(stored_df, stale_keys, layout))

    return store.merge(table, updates_df, apply_changes, layout, touched, arranged=True)
