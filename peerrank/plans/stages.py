"""Jobs for the eight stages. Each reads upstream tables, writes its output and returns a report."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from peerrank.columns import RATIOS, feature_names
from peerrank.factors import dataset, fundamentals, panel, prices
from peerrank.functions.sql import aggregate, with_columns, literal
from peerrank.model.classifier import RankingModel, TreeParams
from peerrank.model.training import TrainingSet
from peerrank.model.validation import log_search_budget
from peerrank.operators.joins import salted_join
from peerrank.operators.profile import null_rates
from peerrank.plans import backtesting, checks, ranking, tables, upkeep
from peerrank.plans.reports import Report, summarize_table, collect_summary
from peerrank.runtime import (
    run_concurrently,
    materialize,
    small_splits,
    spread,
    num_partitions_for,
)
from peerrank.settings import Settings
from peerrank.sources import facts, filings, quotes, universe
from peerrank.sources.landed import LandedTables
from peerrank.sources.store import TableStore
from peerrank.text import documents, quarterly
from peerrank.text.lexicon import stop_words, word_traits
from peerrank.text.topics import fit_topics, get_topic_options

log = logging.getLogger(__name__)

# Flag ratios whose null rate still exceeds this threshold after imputation.
TOLERATED_NULL_RATE = 0.05


@dataclass(frozen=True)
class Run:
    """The input tables, output store and settings of a pipeline run."""

    landed: LandedTables
    store: TableStore
    settings: Settings = field(default_factory=Settings)
    _panels: dict[tuple, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )


def build_financials(run: Run) -> Report:
    """Stage 1: build quarterly financials for every listed stock that has a CIK."""
    landed, store = run.landed, run.store
    sources = ("cik_maps", "company_facts")
    validation = checks.quarantine_invalid_payloads(
        landed, store, tables.REJECTED_FACTS, sources
    )
    matches = universe.match_universe(
        landed["universe_pages"], validation.readable["cik_maps"]
    )
    universe_df = materialize(matches, "universe")
    universe_payloads = validation.readable["company_facts"].join(
        universe_df, "cik", "left_semi"
    )
    facts_df = facts.quarterly_facts(universe_payloads, run.settings.min_year)
    reports_df = facts.build_reports(facts_df, run.settings)
    report = universe_counts(universe_df) | {
        "n_rejected_payloads": validation.n_rejected
    }

    def audit(written_df: DataFrame) -> None:
        report.update(summarize_table(written_df, "report_date"))
        if not report["n_rows"]:
            checks.Check("facts_found", facts_df.count()).require()

    store.replace(
        tables.FINANCIALS, facts.build_financials(universe_df, reports_df), audit=audit
    )
    return report


def build_prices(run: Run) -> Report:
    """Stage 2: build one price per ticker and day for the stocks that have financials.

    Prices upserted, backfilled or streamed into the store are treated the same as landed quotes.
    """
    store, settings = run.store, run.settings
    financials = store.read(tables.FINANCIALS)
    quotes_df = run.landed["daily_quotes"]
    if store.has(tables.LIVE_PRICES):
        quotes_df = quotes_df.unionByName(
            quotes.to_quote_schema(store.read(tables.LIVE_PRICES))
        )
    with small_splits(store.spark):
        daily_df = quotes.build_prices(
            quotes_df, financials, settings.run_date, settings.price_start
        )
        stored_df = store.replace(tables.PRICES, daily_df)
    unquoted_tickers = quotes.find_tickers_without_prices(financials, stored_df)
    report, n_unquoted = run_concurrently(
        store.spark,
        lambda: summarize_table(stored_df),
        lambda: store.replace(tables.UNQUOTED_TICKERS, unquoted_tickers).count(),
    )
    if n_unquoted:
        log.warning(
            "%d tickers have no quotes; see table %s",
            n_unquoted,
            tables.UNQUOTED_TICKERS,
        )
    return report | {"n_unquoted_tickers": n_unquoted}


def fundamental_factors(run: Run) -> Report:
    """Stage 3: compute and clean the ten accounting ratios."""
    financials = run.store.read(tables.FINANCIALS)
    checks.assets_scale(financials).require()
    factors = fundamentals.fundamental_factors(financials)
    stored_df = run.store.replace(tables.FUNDAMENTAL_FACTORS, factors)
    high_null_rates = _flagged_null_rates(
        null_rates(stored_df, RATIOS, TOLERATED_NULL_RATE)
    )
    if high_null_rates:
        log.warning("ratios that are often null: %s", high_null_rates)
    return {"high_null_rates": high_null_rates}


def price_factors(run: Run) -> Report:
    """Stage 4: compute return, momentum and volatility factors, cleaned per stock."""
    daily_df = run.store.read(tables.PRICES)
    partitioned_df = daily_df.repartition(
        num_partitions_for(run.store.spark, daily_df.count()), "ticker"
    )
    factors = prices.price_factors(
        partitioned_df, windows=prices.windows_from_settings(run.settings)
    )
    with small_splits(run.store.spark):
        stored_df = run.store.replace(tables.PRICE_FACTORS, factors)
    return summarize_table(stored_df)


def filing_sentiment(run: Run) -> Report:
    """Stage 5, part 1: select event filings, update the text cache and score sentiment."""
    landed = run.landed
    store = run.store
    settings = run.settings

    def select_event_filings() -> tuple[DataFrame, Report]:
        source = "company_submissions"
        validation = checks.quarantine_invalid_payloads(
            landed, store, tables.REJECTED_SUBMISSIONS, [source]
        )
        cik_lookup = universe.cik_lookup(landed["cik_maps"])
        companies = filings.reporting_companies(
            cik_lookup, store.read(tables.FINANCIALS)
        )
        companies = materialize(companies, "companies")
        filing_index = filings.filing_index(validation.readable[source])
        limits = settings.min_year, settings.max_filings
        filings_df, n_events = run_concurrently(
            store.spark,
            lambda: materialize(
                filings.select_filings(companies, filing_index, *limits), "filings"
            ),
            lambda: filings.select_filings(
                companies, filing_index, settings.min_year, None
            ).count(),
        )
        check = checks.filings_not_empty(filings_df)
        check.require()
        return filings_df, {
            "n_rejected_payloads": validation.n_rejected,
            "n_filings_over_limit": n_events - int(check.observed),
        }

    (selected_filings, exclusion_counts), lexicon, phrases, _ = run_concurrently(
        store.spark,
        select_event_filings,
        lambda: word_traits(landed["lexicon_terms"]),
        lambda: documents.item_phrases(landed["item_descriptions"]),
        lambda: upkeep.open_text_cache(store, landed["filing_text_cache"]),
    )
    cache = upkeep.update_text_cache(
        store, selected_filings, landed["filing_documents"], settings.max_text_chars
    )
    texts = documents.with_score_text(
        selected_filings, documents.get_latest_texts(cache), phrases
    )
    scores = quarterly.score_filings(spread(texts, "ticker", "pos"), lexicon)
    texts_at_limit = texts.filter(
        f"length(score_text) = {literal(settings.max_text_chars)}"
    )
    stored_df, exclusion_counts["n_texts_at_limit"] = run_concurrently(
        store.spark,
        lambda: store.replace(tables.FILING_SENTIMENT, scores),
        texts_at_limit.count,
    )
    return documents.text_coverage(stored_df).first().asDict() | exclusion_counts


def sentiment_features(run: Run) -> Report:
    """Stage 5, part 2: fit topics on document text and aggregate all text features by quarter."""
    store = run.store
    scores = store.read(tables.FILING_SENTIMENT)
    texts = documents.get_latest_texts(store.read(tables.TEXT_CACHE))
    scores_with_text = salted_join(
        scores, texts.toDF("accession", "score_text"), ["accession"]
    )
    corpus = spread(quarterly.select_topic_documents(scores_with_text), "ticker", "pos")
    stopwords = stop_words(run.landed["lexicon_terms"])
    topic_fit = fit_topics(
        corpus, "score_text", stopwords, **get_topic_options(run.settings)
    )

    def write_features() -> Report:
        features = quarterly.sentiment_features(scores, topic_fit.document_topics())
        return summarize_table(store.replace(tables.SENTIMENT_FEATURES, features))

    report, explained_variance, top_terms = run_concurrently(
        store.spark,
        write_features,
        lambda: collect_summary(topic_fit.explained_variance()),
        lambda: collect_summary(topic_fit.model.leading_terms()),
    )
    return report | {"topic_variance": explained_variance, "leading_terms": top_terms}


def model_dataset(run: Run) -> Report:
    """Stage 6: join the three feature tables into the monthly panel."""
    store, settings = run.store, run.settings
    monthly_df = dataset.monthly_factors(store.read(tables.PRICE_FACTORS), settings)
    numeric_df = dataset.numeric_panel(
        monthly_df, store.read(tables.FUNDAMENTAL_FACTORS), settings
    )
    has_sentiment = store.has(tables.SENTIMENT_FEATURES)
    if not has_sentiment:
        log.warning(
            "sentiment is missing, so all text features are 0; stage 5 builds it"
        )
    sentiment_df = store.read(tables.SENTIMENT_FEATURES) if has_sentiment else None
    dataset_df = dataset.model_dataset(numeric_df, sentiment_df, settings)
    stored_df = store.replace(tables.MODEL_DATASET, dataset_df)
    report, remaining_null_rates = run_concurrently(
        store.spark,
        lambda: summarize_table(stored_df),
        lambda: _flagged_null_rates(null_rates(stored_df, stored_df.columns)),
    )
    return report | {
        "has_sentiment": has_sentiment,
        "remaining_null_rates": remaining_null_rates,
    }


def train_and_rank(run: Run) -> Report:
    """Stage 7: train the ranking model and write its predictions."""
    return ranking.train_and_rank(load_training_panel(run), run.store, run.settings)


def backtest(run: Run) -> Report:
    """Stage 8: run the out-of-sample backtest."""
    return backtesting.backtest(load_training_panel(run), run.store, run.settings)


def forecast(run: Run) -> DataFrame:
    """Write and return the ranking model's scores for the latest, still unlabelled month."""
    return _store_forecast(run, ranking.load_current_model(run.store))


def refit_forecast(run: Run) -> DataFrame:
    """Like `forecast`, but refit on the training window first, without hyperparameter search."""
    store = run.store
    settings = run.settings
    model = None
    train_df = load_training_panel(run, through=settings.train_end)
    feature_cols = feature_names(settings.n_topics)
    training_set = TrainingSet.prepare(
        train_df, 1, settings.half_life_months, feature_cols
    )
    if training_set.n_rows:
        log_search_budget(settings)
        model = RankingModel.fit(
            training_set, TreeParams().under(settings), settings.seed
        )
    ranking.publish_model(store, tables.FORECAST_MODEL, model)
    return _store_forecast(
        run, model and ranking.load_current_model(store, tables.FORECAST_MODEL)
    )


def load_training_panel(run: Run, through: date | None = None) -> DataFrame:
    """Return the labelled rows of the stored model dataset, with all features.

    The result is cached per run and rebuilt only if the dataset or the sector list changes.
    """
    dataset_df = run.store.read(tables.MODEL_DATASET)
    sectors = run.landed["ticker_sectors"]
    checksum_df = aggregate(
        panel.sector_memberships(sectors), hash="bit_xor(xxhash64(ticker, sector))"
    )
    cache_key = (
        run.store.version(tables.MODEL_DATASET),
        checksum_df.first().hash,
        through,
    )
    if cache_key not in run._panels:
        labelled_df = panel.filter_labelled(
            panel.feature_panel(dataset_df, sectors, through)
        )
        run._panels[cache_key] = materialize(labelled_df, "training-panel", "zstd")
    return run._panels[cache_key]


def universe_counts(universe_df: DataFrame) -> Report:
    """Count the tickers in the universe and those matched to a CIK."""
    return (
        aggregate(universe_df, n_listed="count(*)", n_matched="count(cik)")
        .first()
        .asDict()
    )


def _store_forecast(run: Run, model: RankingModel | None) -> DataFrame:
    store = run.store
    latest_features = panel.get_latest_features(
        store.read(tables.MODEL_DATASET), run.landed["ticker_sectors"]
    )
    if model is None:
        predictions = with_columns(
            latest_features.limit(0), outperform_prob="double(NULL)"
        )
    else:
        predictions = model.score(latest_features, "outperform_prob")
    stored_df = store.replace(
        tables.FORECAST, predictions.select(*ranking.PREDICTION_COLUMNS)
    )
    store.replace(tables.FORECAST_PICKS, ranking.top_picks(stored_df))
    return stored_df


def _flagged_null_rates(rates: DataFrame) -> dict[str, float]:
    return {
        row["column_name"]: row["null_rate"]
        for row in collect_summary(rates.filter("flagged"))
    }
