"""Queries that run pipeline stages against an empty store and return their stored output."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peerrank.functions.sql import with_columns, is_in
from peerrank.plans import backtesting, ranking, runner, tables
from peerrank.plans.dashboard import publish_dashboard
from peerrank.plans.reports import write_report
from peerrank.plans.research import Research
from peerrank.plans.runner import Job, run_stages, summarize_store
from peerrank.plans.stages import Run
from peerrank.queries.context import (
    QUERY_SETTINGS,
    create_run,
    create_research,
    create_scratch_store,
)
from peerrank.runtime import run_concurrently
from peerrank.settings import Settings
from peerrank.sources.store import TableStore

# Settings for a study of large stocks: three-month horizon, short windows and no filing text limits.
QUARTERLY_STUDY_SETTINGS = replace(
    QUERY_SETTINGS,
    price_start=date(2015, 1, 1),
    run_date=date(2024, 10, 1),
    momentum_rows=(21, 63, 189),
    volatility_rows=63,
    min_returns=10,
    max_filings=None,
    max_text_chars=None,
    n_topics=10,
    vocabulary_size=10_000,
    microcap_floor=1e9,
    horizon_months=3,
    min_rows_per_date=10,
    half_life_months=12.0,
    train_end=date(2023, 6, 30),
    test_start=date(2023, 10, 1),
)


def build_financials(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Stage 1: build quarterly financials for every stock in the universe."""
    return _run_jobs(create_run(spark, data_dir, settings), runner.BUILD_FINANCIALS)


def build_prices(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Stage 2: build daily prices for the stocks that have financials."""
    jobs = runner.BUILD_FINANCIALS, runner.BUILD_PRICES
    return _run_jobs(create_run(spark, data_dir, settings), *jobs)


def fundamental_factors(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Stage 3: add ten clipped and imputed ratios to the financials."""
    jobs = runner.BUILD_FINANCIALS, runner.FUNDAMENTAL_FACTORS
    return _run_jobs(create_run(spark, data_dir, settings), *jobs)


def price_factors(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Stage 4: add returns, momentum and log volatility to the prices."""
    jobs = runner.BUILD_FINANCIALS, runner.BUILD_PRICES, runner.PRICE_FACTORS
    return _run_jobs(create_run(spark, data_dir, settings), *jobs)


def filing_sentiment(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Stage 5: score the sentiment of each selected filing."""
    jobs = runner.BUILD_FINANCIALS, runner.FILING_SENTIMENT
    return _run_jobs(create_run(spark, data_dir, settings), *jobs)


def sentiment_features(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Stage 5: compute sentiment statistics and mean topic weights per stock and quarter."""
    jobs = runner.BUILD_FINANCIALS, runner.FILING_SENTIMENT, runner.SENTIMENT_FEATURES
    return _run_jobs(create_run(spark, data_dir, settings), *jobs)


def model_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Stage 6: build the monthly panel. Its three independent inputs are built concurrently."""
    run = create_run(spark, data_dir, settings)
    _run_jobs(run, runner.BUILD_FINANCIALS)
    run_concurrently(
        spark,
        lambda: _run_jobs(run, runner.BUILD_PRICES, runner.PRICE_FACTORS),
        lambda: _run_jobs(run, runner.FUNDAMENTAL_FACTORS),
        lambda: _run_jobs(run, runner.FILING_SENTIMENT, runner.SENTIMENT_FEATURES),
    )
    return _run_jobs(run, runner.MODEL_DATASET)


def train_and_rank(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Stage 7: predict sector outperformance probabilities for the latest labelled month."""
    return _run_ranking(
        create_research(spark, data_dir, settings), create_scratch_store(spark)
    )


def top_picks_per_sector(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Return the top five stocks per sector from stage 7, with sector-relative context."""
    return ranking.top_picks(train_and_rank(spark, data_dir, settings))


def backtest(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Stage 8: generate predictions for every labelled month after the training window."""
    return _run_backtest(
        create_research(spark, data_dir, settings), create_scratch_store(spark)
    )


def backtest_report(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Run the backtest, write a text report and return its metrics as a single row."""
    store = create_scratch_store(spark)
    _run_backtest(create_research(spark, data_dir, settings), store)
    return backtesting.write_backtest_report(store, settings)


def dashboard_extracts(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Publish the dashboard tables from stages 7 and 8, and list them with their sizes."""
    research = create_research(spark, data_dir, settings)
    store = create_scratch_store(spark)
    run_concurrently(
        spark,
        lambda: _run_ranking(research, store),
        lambda: _run_backtest(research, store),
    )
    return publish_dashboard(store)


def run_all_stages(
    spark: SparkSession, data_dir: str, settings: Settings = QUERY_SETTINGS
) -> DataFrame:
    """Run all eight stages in order and summarise each stored table."""
    run = create_run(spark, data_dir, settings)
    run_stages(run)
    return summarize_store(run.store)


def resume_from_stage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUERY_SETTINGS,
    stage: int = 3,
    first_run_date: date = date(2024, 7, 1),
) -> DataFrame:
    """Simulate a run that stopped before `stage`, resume it and flag the rebuilt tables."""
    run = create_run(spark, data_dir, settings)
    first_run = replace(run, settings=replace(run.settings, run_date=first_run_date))
    run_stages(first_run, through=stage - 1)
    prior_versions = {job: run.store.version(job.table) for job in runner.JOBS}
    run_stages(run, start=stage)
    rebuilt_jobs = [
        job.name
        for job in runner.JOBS
        if run.store.version(job.table) > prior_versions[job]
    ]
    return with_columns(summarize_store(run.store), rebuilt=is_in("job", rebuilt_jobs))


def run_single_stage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUERY_SETTINGS,
    stage: int = 6,
) -> DataFrame:
    """Run a single stage on the outputs of stages 1 to 4, which include no sentiment data."""
    run = create_run(spark, data_dir, settings)
    run_stages(run, through=4)
    completed_jobs = run_stages(run, only=stage)
    return (
        run.store.read(completed_jobs[-1].table)
        if completed_jobs
        else summarize_store(run.store)
    )


def _run_jobs(run: Run, *jobs: Job) -> DataFrame:
    return [job.run(run) for job in jobs][-1]


def _run_ranking(research: Research, store: TableStore) -> DataFrame:
    report = ranking.train_and_rank(research.training_panel, store, research.settings)
    write_report(store, runner.TRAIN_AND_RANK.name, report)
    return store.read(tables.PREDICTIONS)


def _run_backtest(research: Research, store: TableStore) -> DataFrame:
    report = backtesting.backtest(research.training_panel, store, research.settings)
    write_report(store, runner.BACKTEST.name, report)
    return store.read(tables.BACKTEST_RESULTS)
