"""Update filing text and quarterly sentiment from document and submission streams."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerrank.functions.sql import with_columns, with_columns_once
from peerrank.functions.strings import strip
from peerrank.operators.joins import salted_join
from peerrank.plans import tables
from peerrank.plans.upkeep import record_text_limit
from peerrank.runtime import run_concurrently, materialize, new_scratch_dir, staged
from peerrank.settings import Settings
from peerrank.sources.filings import filing_index, select_filings
from peerrank.sources.landed import LandedTables
from peerrank.sources.payloads import filter_valid_payloads, get_rejected_payloads
from peerrank.sources.store import TableStore, hash_bucket_expr
from peerrank.sources.universe import expand_to_tickers
from peerrank.streaming.base import start_merge_stream
from peerrank.text import documents as docs
from peerrank.text.cleaning import clean_text
from peerrank.text.lexicon import word_traits
from peerrank.text.quarterly import aggregate_quarterly_sentiment
from peerrank.text.sentiment import score_sentiment

log = logging.getLogger(__name__)


def start_text_upsert_stream(
    documents: DataFrame,
    uncached_df: DataFrame,
    store: TableStore,
    max_chars: int | None = Settings.max_text_chars,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the cleaned text of each uncached filing's best document so far.

    A selected document is stored even without usable text, since it still takes precedence over
    lower-ranked documents that arrive later. `uncached_df` is read for every batch, so it should be
    materialized. Stage 5 moves the texts into its cache.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        best_df = docs.select_best_candidates(
            docs.find_document_candidates(uncached_df, batch_df)
        )
        cleaned_df = with_columns_once(
            best_df, cached_text=clean_text("body", max_chars)
        ).drop("body")
        with staged(cleaned_df, store.spark) as updates_df:
            store.merge(
                tables.LIVE_DOCUMENTS,
                updates_df,
                lambda existing_df, new_df: docs.select_best_candidates(
                    existing_df.unionByName(new_df)
                ),
                hash_bucket_expr(store.spark, "accession"),
            )

    record_text_limit(store, max_chars)
    return start_merge_stream(
        documents, store, tables.LIVE_DOCUMENTS, upsert_batch, every
    )


@dataclass(frozen=True)
class QuarterlySentimentStream:
    """Scores the filings in incoming submission documents and updates quarterly sentiment.

    A company's new document replaces its stored filings. It can also change the text of a joint
    filing that another company listed earlier, so those listings are rescored too.
    """

    store: TableStore
    archive: TableStore
    settings: Settings
    companies: DataFrame
    traits: DataFrame
    phrases: dict[str, str]

    @classmethod
    def over(
        cls,
        landed: LandedTables,
        companies: DataFrame,
        store: TableStore,
        settings: Settings,
    ) -> QuarterlySentimentStream:
        """Create an instance, preparing its static inputs once: (ticker, cik), lexicon and texts.

        Texts are partitioned by filer (the accession number prefix), so each batch reads only the
        buckets for its own companies.
        """
        spark = store.spark
        archive = TableStore(spark, new_scratch_dir(spark, "archive"))
        partition_by = hash_bucket_expr(
            spark, "substring_index(accession, '-', 1)", per_core=2
        )
        cache_df = with_columns(
            landed["filing_text_cache"], accession=strip("accession")
        )
        *static_inputs, _, _ = run_concurrently(
            spark,
            lambda: materialize(companies, "companies"),
            lambda: word_traits(landed["lexicon_terms"]),
            lambda: docs.item_phrases(landed["item_descriptions"]),
            lambda: archive.replace("cache", cache_df, partition_by),
            lambda: archive.replace(
                "documents", landed["filing_documents"], partition_by
            ),
        )
        return cls(store, archive, settings, *static_inputs)

    def start(self, submissions: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query. Expects at most one submission document per company in each batch."""
        return start_merge_stream(
            submissions, self.store, tables.LIVE_QUARTERS, self.merge, every
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch. Malformed documents are quarantined and delete no filings."""
        with ExitStack() as stack:

            def stage(df: DataFrame) -> DataFrame:
                return stack.enter_context(staged(df, self.store.spark))

            limits = self.settings.min_year, self.settings.max_filings
            valid_ciks = filter_valid_payloads(batch_df).select("cik")
            incoming_df, resubmitted_tickers, _ = run_concurrently(
                self.store.spark,
                lambda: stage(
                    select_filings(self.companies, filing_index(batch_df), *limits)
                ),
                lambda: stage(
                    expand_to_tickers(self.companies, valid_ciks).select("ticker")
                ),
                lambda: self._quarantine(batch_df),
            )
            listings = stage(
                self._with_joint_listings(incoming_df, resubmitted_tickers)
            )
            cache_df, affected_tickers = run_concurrently(
                self.store.spark,
                lambda: stage(
                    docs.filter_cache_by_filings(
                        self.archive.read("cache", listings), listings
                    )
                ),
                lambda: stage(
                    listings.select("ticker").union(resubmitted_tickers).distinct()
                ),
            )
            uncached_df = stage(docs.uncached_filings(listings, cache_df))
            self._store(
                stage(self._score(listings, cache_df, uncached_df)),
                resubmitted_tickers,
                affected_tickers,
            )

    def _with_joint_listings(
        self, incoming_df: DataFrame, resubmitted_tickers: DataFrame
    ) -> DataFrame:
        """Union incoming filings with other tickers' stored listings of the affected accessions."""
        if not self.store.has(tables.LIVE_FILINGS):
            return incoming_df
        existing_df = self.store.read(tables.LIVE_FILINGS).select(*incoming_df.columns)
        pruned_df = self.store.read(
            tables.LIVE_FILINGS, like=resubmitted_tickers
        ).select(*incoming_df.columns)
        replaced_df = pruned_df.join(resubmitted_tickers, "ticker", "left_semi")
        affected_accessions = (
            incoming_df.unionByName(replaced_df)
            .filter("accession <> ''")
            .select("accession")
        )
        joint_df = salted_join(
            existing_df, affected_accessions.distinct(), ["accession"]
        )
        return incoming_df.unionByName(
            joint_df.join(resubmitted_tickers, "ticker", "left_anti")
        )

    def _score(
        self, listings: DataFrame, cache_df: DataFrame, uncached_df: DataFrame
    ) -> DataFrame:
        selected_df = docs.select_documents(
            uncached_df, self.archive.read("documents", like=uncached_df)
        )
        texts_df = docs.merge_cached_texts(
            cache_df, selected_df, self.settings.max_text_chars
        )
        enriched_df = docs.with_score_text(listings, texts_df, self.phrases)
        return score_sentiment(enriched_df, self.traits, "score_text")

    def _store(
        self,
        scored_df: DataFrame,
        resubmitted_tickers: DataFrame,
        affected_tickers: DataFrame,
    ) -> None:
        """Replace the affected tickers' quarterly sentiment first, then their filings.

        Order matters: the stored filings identify the tickers affected by a removed joint filing.
        A batch retried after a failure between the two writes must still find them unchanged.
        """
        store, filings = self.store, scored_df
        if store.has(tables.LIVE_FILINGS):
            unchanged_df = (
                store.read(tables.LIVE_FILINGS, like=affected_tickers)
                .join(
                    affected_tickers.subtract(resubmitted_tickers),
                    "ticker",
                    "left_semi",
                )
                .join(scored_df, ["ticker", "pos"], "left_anti")
            )
            filings = scored_df.unionByName(unchanged_df)
        partition_by = hash_bucket_expr(store.spark, "ticker")
        store.replace_keys(
            tables.LIVE_QUARTERS,
            aggregate_quarterly_sentiment(filings),
            affected_tickers,
            partition_by,
        )
        store.replace_keys(tables.LIVE_FILINGS, filings, affected_tickers, partition_by)

    def _quarantine(self, batch_df: DataFrame) -> None:
        table = tables.REJECTED_FROM_STREAM
        rejected_df = get_rejected_payloads(batch_df, "company_submissions", "cik")
        if n_rejected := rejected_df.count():
            log.warning(
                "skipped %d unreadable payloads; see table %s", n_rejected, table
            )
            keys_df = rejected_df.select("record_key")
            partition_by = hash_bucket_expr(self.store.spark, "record_key")
            self.store.replace_keys(table, rejected_df, keys_df, partition_by)
