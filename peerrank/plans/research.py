"""The stages' tables derived straight from landed inputs, for analyses that keep no store."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, wraps
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from peerrank.columns import feature_names
from peerrank.factors import dataset, fundamentals, panel, prices
from peerrank.model.classifier import RankingModel, TreeParams
from peerrank.model.training import TrainingSet
from peerrank.model.validation import log_search_budget
from peerrank.operators.selection import split_by_date
from peerrank.runtime import run_concurrently, materialize, small_splits, spread
from peerrank.settings import Settings
from peerrank.sources import facts, filings, quotes, universe
from peerrank.sources.landed import LandedTables
from peerrank.text import documents, quarterly
from peerrank.text.cleaning import clean_documents
from peerrank.text.lexicon import stop_words, word_traits
from peerrank.text.topics import TopicFit, fit_topics, get_topic_options

log = logging.getLogger(__name__)


def _built_once(build: Callable[[Research], Any]) -> property:
    """Like `cached_property`, but threads that ask at the same time share one build."""
    name = build.__name__

    @wraps(build)
    def built(research: Research) -> Any:
        with research._locks.setdefault(name, Lock()):
            if name not in research._built:
                research._built[name] = build(research)
        return research._built[name]

    return property(built)


@dataclass(frozen=True)
class Research:
    """Each table is built when first asked for, and once per instance.

    The results equal those of the stages. Only what is read more than once goes to scratch space;
    the daily tables, by far the largest, flow straight into the month-end grid.
    """

    landed: LandedTables
    settings: Settings = field(default_factory=Settings)
    _built: dict[str, Any] = field(default_factory=dict, init=False, repr=False)
    _locks: dict[str, Lock] = field(default_factory=dict, init=False, repr=False)

    def side_by_side(self, *names: str) -> list[Any]:
        """The named tables, built at the same time. What they have in common is built once."""
        return run_concurrently(
            self.landed.spark, *(partial(getattr, self, name) for name in names)
        )

    @_built_once
    def companies(self) -> DataFrame:
        """(ticker, cik) of the listed stocks that have a company number."""
        listed = universe.match_universe(
            self.landed["universe_pages"], self.landed["cik_maps"]
        )
        return materialize(listed.filter("cik IS NOT NULL"), "companies")

    @_built_once
    def quarterly_facts(self) -> DataFrame:
        """The usable figures of every company."""
        return facts.quarterly_facts(
            self.landed["company_facts"], self.settings.min_year
        )

    @_built_once
    def company_reports(self) -> DataFrame:
        """The amounts of every company per report date."""
        return materialize(
            facts.build_reports(self.quarterly_facts, self.settings), "reports"
        )

    @_built_once
    def financials(self) -> DataFrame:
        """The table of stage 1."""
        companies, reports = self.side_by_side("companies", "company_reports")
        return materialize(facts.build_financials(companies, reports), "financials")

    @_built_once
    def prices(self) -> DataFrame:
        """The table of stage 2."""
        window = self.settings.run_date, self.settings.price_start
        return quotes.build_prices(
            self.landed["daily_quotes"], self.financials, *window
        )

    @_built_once
    def fundamental_factors(self) -> DataFrame:
        """The table of stage 3."""
        return fundamentals.fundamental_factors(self.financials)

    @_built_once
    def reporting_companies(self) -> DataFrame:
        """(ticker, cik) of the stocks that have financials."""
        return filings.reporting_companies(self.companies, self.financials)

    @_built_once
    def filings(self) -> DataFrame:
        """The event filings selected for scoring."""
        index = filings.filing_index(self.landed["company_submissions"])
        limits = self.settings.min_year, self.settings.max_filings
        selected = filings.select_filings(self.reporting_companies, index, *limits)
        return materialize(selected, "filings")

    @_built_once
    def uncached_filings(self) -> DataFrame:
        """The selected filings that the landed text cache does not know."""
        uncached = documents.uncached_filings(
            self.filings, self.landed["filing_text_cache"]
        )
        return materialize(uncached, "uncached")

    @_built_once
    def item_phrases(self) -> dict[str, str]:
        """The description of each item code."""
        return documents.item_phrases(self.landed["item_descriptions"])

    @_built_once
    def filing_texts(self) -> DataFrame:
        """The selected filings, each with the text to score."""
        uncached, phrases = self.side_by_side("uncached_filings", "item_phrases")
        chosen = documents.select_documents(uncached, self.landed["filing_documents"])
        cache = self.landed["filing_text_cache"]
        max_chars = self.settings.max_text_chars
        texts = documents.merge_cached_texts(
            cache, spread(chosen, "accession"), max_chars
        )
        described = documents.with_score_text(self.filings, texts, phrases)
        return materialize(spread(described, "ticker", "pos"), "texts", "zstd")

    @_built_once
    def word_traits(self) -> DataFrame:
        """The valences, boosters and negators that sentiment is scored with."""
        return word_traits(self.landed["lexicon_terms"])

    @_built_once
    def stop_words(self) -> list[str]:
        """The words that topic models ignore."""
        return stop_words(self.landed["lexicon_terms"])

    @_built_once
    def filing_sentiment(self) -> DataFrame:
        """The first table of stage 5."""
        scores = quarterly.score_filings(
            *self.side_by_side("filing_texts", "word_traits")
        )
        return materialize(scores, "scores")

    @_built_once
    def filing_topics(self) -> DataFrame:
        """The topic weights of the selected filings that have real text."""
        texts, ignored = self.side_by_side("filing_texts", "stop_words")
        corpus = quarterly.select_topic_documents(texts)
        fit = fit_topics(
            corpus, "score_text", ignored, **get_topic_options(self.settings)
        )
        return fit.document_topics()

    @_built_once
    def sentiment_features(self) -> DataFrame:
        """The second table of stage 5."""
        return quarterly.sentiment_features(
            *self.side_by_side("filing_sentiment", "filing_topics")
        )

    @_built_once
    def monthly_factors(self) -> DataFrame:
        """Stage 4's factors at month end, for all matched stocks so as not to wait for stage 1."""
        window = self.settings.run_date, self.settings.price_start
        daily = quotes.build_prices(
            self.landed["daily_quotes"], self.companies, *window
        )
        windows = prices.windows_from_settings(self.settings)
        factors = prices.price_factors(daily, month_ends_only=True, windows=windows)
        # One shuffle by ticker then serves the monthly aggregate and both windows.
        months = dataset.monthly_factors(factors.repartition("ticker"), self.settings)
        with small_splits(self.landed.spark):
            return materialize(months, "monthly-factors", "zstd")

    @_built_once
    def numeric_panel(self) -> DataFrame:
        """The table of stage 6 without its text features."""
        months, reports = self.side_by_side("monthly_factors", "fundamental_factors")
        return dataset.numeric_panel(months, reports, self.settings)

    @_built_once
    def model_dataset(self) -> DataFrame:
        """The table of stage 6."""
        numeric, sentiment = self.side_by_side("numeric_panel", "sentiment_features")
        return dataset.model_dataset(numeric, sentiment, self.settings)

    @_built_once
    def text_free_panel(self) -> DataFrame:
        """The numeric panel with sectors, engineered factors and, where known, the label."""
        return panel.feature_panel(self.numeric_panel, self.landed["ticker_sectors"])

    @_built_once
    def feature_panel(self) -> DataFrame:
        """All features of every stock-month. No engineered factor uses text, so it comes last."""
        numeric, sentiment = self.side_by_side("text_free_panel", "sentiment_features")
        timing = self.settings.wait_for_quarter_end
        rows = dataset.attach_sentiment(
            numeric, sentiment, timing, self.settings.n_topics
        )
        return materialize(rows, "feature-panel", "zstd")

    @_built_once
    def training_panel(self) -> DataFrame:
        """The labelled rows of the feature panel."""
        return panel.filter_labelled(self.feature_panel)

    @_built_once
    def train_and_test(self) -> tuple[DataFrame, DataFrame]:
        """The labelled rows of the training window, and those of the test window."""
        return split_by_date(
            self.training_panel, self.settings.train_end, self.settings.test_start
        )

    @_built_once
    def training_set(self) -> TrainingSet:
        """The rows of the training window, ready to be fitted."""
        train, _ = self.train_and_test
        features = feature_names(self.settings.n_topics)
        return TrainingSet.prepare(train, 1, self.settings.half_life_months, features)

    @_built_once
    def params(self) -> TreeParams:
        """The tree settings used where no search is run."""
        log_search_budget(self.settings)
        params = TreeParams().under(self.settings)
        log.info("fitting with %s", params.to_json())
        return params

    @_built_once
    def model(self) -> RankingModel | None:
        """The classifier fitted on the training window; None if that is empty."""
        if not self.training_set.n_rows:
            return None
        return RankingModel.fit(self.training_set, self.params, self.settings.seed)

    @_built_once
    def quoted_months(self) -> DataFrame:
        """The month-end grid of every quoted stock, with or without financials."""
        # One shuffle by ticker then serves the monthly aggregate and both windows.
        daily = quotes.get_daily_prices(self.landed["daily_quotes"]).repartition(
            "ticker"
        )
        return prices.month_end_returns(
            daily, horizon_months=self.settings.horizon_months
        )

    @_built_once
    def monthly_returns(self) -> DataFrame:
        """`quoted_months` without the volume, which makes it far cheaper."""
        closes = quotes.get_monthly_closes(self.landed["daily_quotes"]).repartition(
            "ticker"
        )
        return prices.month_end_returns(closes, ["close"], self.settings.horizon_months)

    @_built_once
    def sector_labels(self) -> DataFrame:
        """The label of every quoted stock-month that has a sector and a forward return."""
        known = panel.filter_labelled(self.monthly_returns).drop("close")
        rows = panel.attach_sectors(known, self.landed["ticker_sectors"])
        return panel.label_outperformance(materialize(rows, "labels"))

    @_built_once
    def clean_documents(self) -> DataFrame:
        """The cleaned text of every landed document, whether or not a filing selects it."""
        return clean_documents(
            self.landed["filing_documents"], self.settings.max_text_chars
        )

    @_built_once
    def document_corpus(self) -> DataFrame:
        """The cleaned documents that hold any word."""
        return self.clean_documents.filter("clean_text <> ''")

    @_built_once
    def corpus_fit(self) -> TopicFit:
        """Topics fitted on the whole document corpus."""
        options = get_topic_options(self.settings)
        return fit_topics(
            self.document_corpus, "clean_text", self.stop_words, **options
        )
