import json
from dataclasses import replace
from datetime import date

import pytest

from peerrank.cli import main
from peerrank.columns import FEATURES
from peerrank.functions.sql import with_columns
from peerrank.model.classifier import RankingModel
from peerrank.plans import backtesting, ranking, runner, stages, tables, upkeep
from peerrank.plans.checks import (
    JSON_TABLES,
    InputCheckError,
    quarantine_invalid_payloads,
)
from peerrank.plans.dashboard import publish_dashboard
from peerrank.plans.reports import collect_summary, read_report
from peerrank.plans.research import Research
from peerrank.plans.stages import Run
from peerrank.settings import Settings
from peerrank.sources.landed import SCHEMAS, LandedTables
from peerrank.sources.store import MissingTableError, TableStore
from tests.helpers import assert_same_rows, data_dir, collect_sorted_rows

SETTINGS = Settings(
    run_date=date(2024, 12, 31),
    min_rows_per_date=5,
    trials=1,
    max_trees=2,
    search_folds=2,
    validation_folds=2,
    importance_repeats=2,
)


@pytest.fixture(scope="module")
def landed(spark):
    return LandedTables(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def finished(spark, landed, tmp_path_factory):
    """Run all stages against a temporary store and return the completed run."""
    run = Run(landed, TableStore(spark, str(tmp_path_factory.mktemp("run"))), SETTINGS)
    runner.run_stages(run)
    return run


@pytest.fixture(scope="module")
def research(landed):
    return Research(landed, SETTINGS)


@pytest.fixture
def landed_without(spark, table, landed, tmp_path):
    """Return a factory that builds the sample inputs with the named table empty."""

    def build(empty_table_name):
        input_dir = tmp_path / "landed"
        table([], SCHEMAS[empty_table_name]).write.parquet(
            str(input_dir / f"{empty_table_name}.parquet")
        )
        for name in SCHEMAS.keys() - {empty_table_name}:
            (input_dir / f"{name}.parquet").symlink_to(landed.path(name))
        return LandedTables(spark, str(input_dir))

    return build


def stage_numbers(jobs):
    return [job.stage for job in jobs]


def test_jobs_are_selected_by_stage_range_or_single_stage(caplog):
    assert stage_numbers(runner.select_jobs()) == [1, 2, 3, 4, 5, 5, 6, 7, 8]
    assert stage_numbers(runner.select_jobs(start=6, through=7)) == [6, 7]
    assert stage_numbers(runner.select_jobs(only=5)) == [5, 5]
    assert runner.select_jobs(only=9) == [] and "no stage 9" in caplog.text
    with pytest.raises(ValueError, match="not both"):
        runner.select_jobs(start=3, only=6)
    with pytest.raises(SystemExit):
        main(["run", "--inputs", "a", "--store", "b", "--from", "3", "--only", "6"])


def test_overlapping_train_and_test_windows_are_rejected():
    with pytest.raises(ValueError, match="both sides"):
        Settings(test_start=Settings.train_end)


def test_each_payload_is_either_quarantined_or_accepted(store, landed):
    validation_result = quarantine_invalid_payloads(landed, store, "quarantine")
    n_valid = sum(df.count() for df in validation_result.readable.values())
    assert validation_result.n_rejected == store.read("quarantine").count() > 0
    assert validation_result.n_rejected + n_valid == sum(
        landed[name].count() for name in JSON_TABLES
    )


def test_run_persists_model_records_and_reports(spark, finished):
    store = finished.store
    assert (
        RankingModel.load(spark, store.location(tables.RANKING_MODEL)).features
        == FEATURES
    )
    assert len(json.loads(store.read_text(tables.VALIDATION_RECORD))["fold_aucs"]) == 2
    (overall_metrics,) = read_report(store, "backtest")["overall"]
    assert f"{overall_metrics['auc']:.4f}" in store.read_text(tables.BACKTEST_REPORT)
    assert (
        store.read(tables.TEXT_CACHE).count()
        > finished.landed["filing_text_cache"].count()
    )
    report = read_report(store, "build_financials")
    assert report["n_rows"] == store.read(tables.FINANCIALS).count()
    assert report["n_tickers"] <= report["n_matched"] <= report["n_listed"]
    assert len(read_report(store, "sentiment_features")["leading_terms"]) == 40


def test_sentiment_rerun_uses_text_cache_and_leaves_other_tables_unchanged(finished):
    store = finished.store
    scores_df = store.read(tables.FILING_SENTIMENT)
    cache_df = store.read(tables.TEXT_CACHE)
    versions = {job: store.version(job.table) for job in runner.JOBS}
    assert_same_rows(runner.FILING_SENTIMENT.run(finished), scores_df)
    assert_same_rows(store.read(tables.TEXT_CACHE), cache_df)
    updated_jobs = [
        job for job, version in versions.items() if store.version(job.table) != version
    ]
    assert updated_jobs == [runner.FILING_SENTIMENT]


def test_research_dataset_matches_stored_dataset(finished, research):
    assert_same_rows(research.model_dataset, finished.store.read(tables.MODEL_DATASET))


def test_dashboard_ranks_tickers_within_each_sector(finished):
    publish_dashboard(finished.store)
    rankings = (
        finished.store.read("dashboard_rankings").toPandas().sort_values("ticker")
    )
    by_sector = rankings.groupby("sector").outperform_prob
    assert (
        rankings.sector_rank == by_sector.rank(method="first", ascending=False)
    ).all()
    assert (rankings.sector_size == by_sector.transform("size")).all() and len(rankings)


def test_model_stages_write_empty_results_when_no_rows_qualify(store, research):
    no_rows_settings = replace(
        SETTINGS, min_rows_per_date=10**6, test_start=date(2100, 1, 1)
    )
    ranking.train_and_rank(research.training_panel, store, no_rows_settings)
    backtesting.backtest(research.training_panel, store, no_rows_settings)
    assert collect_sorted_rows(runner.summarize_store(store)) == [
        (7, "train_and_rank", 0, 0, None, None),
        (8, "backtest", 0, 0, None, None),
    ]
    assert "n/a" in store.read_text(tables.BACKTEST_REPORT)
    assert (
        dict(collect_sorted_rows(publish_dashboard(store), "extract", "n_rows"))[
            "rankings"
        ]
        == 0
    )


def test_uncommitted_table_blocks_downstream_stage(store, landed, research):
    research.financials.write.parquet(
        f"{store.root}/{tables.FINANCIALS}/00000001-stopped"
    )
    with pytest.raises(MissingTableError, match="stage 3 .* 'financials'"):
        runner.run_stages(Run(landed, store, SETTINGS), start=3)


def test_run_without_facts_fails_and_preserves_existing_table(
    store, landed_without, research
):
    store.replace(tables.FINANCIALS, research.financials)
    with pytest.raises(InputCheckError, match="facts_found"):
        runner.run_stages(Run(landed_without("company_facts"), store, SETTINGS))
    assert store.version(tables.FINANCIALS) == 1 and not store.has(tables.PRICES)


def test_run_without_filings_fails(store, landed_without, research):
    store.replace(tables.FINANCIALS, research.financials)
    with pytest.raises(InputCheckError, match="filings_not_empty"):
        runner.run_stages(
            Run(landed_without("company_submissions"), store, SETTINGS), only=5
        )


def test_log_transformed_assets_fail_scale_check(store, landed, research):
    log_assets_df = with_columns(research.financials, total_assets="ln(total_assets)")
    store.replace(tables.FINANCIALS, log_assets_df)
    with pytest.raises(InputCheckError, match="assets_scale"):
        runner.run_stages(Run(landed, store, SETTINGS), only=3)


def test_cli_runs_stage_or_reports_missing_dependency(store, landed, capsys):
    path_args = ["--inputs", landed.folder, "--store", store.root]
    with pytest.raises(SystemExit, match="needs an earlier stage"):
        main(["run", *path_args, "--only", "2"])
    main(["run", *path_args, "--through", "1"])
    assert "build_financials" in capsys.readouterr().out
    assert store.has(tables.FINANCIALS) and not store.has(tables.PRICES)


def test_forecast_matches_full_panel_scores_for_latest_month(spark, finished, research):
    store = finished.store
    main(["forecast", "--inputs", finished.landed.folder, "--store", store.root])
    model = RankingModel.load(spark, store.location(tables.RANKING_MODEL))
    expected_df = model.score(
        research.feature_panel.where("date = '2024-12-31'"), "outperform_prob"
    )
    assert expected_df.count() > 0
    assert_same_rows(
        store.read(tables.FORECAST), expected_df.select(*ranking.PREDICTION_COLUMNS)
    )


def test_cli_writes_query_output_and_lists_queries(spark, landed, tmp_path, capsys):
    main(
        [
            "query",
            "merged_lexicon",
            "--inputs",
            landed.folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "term",
        "valence",
        "origin",
    ]
    main(["list-queries"])
    assert "sector_momentum_leaders" in capsys.readouterr().out


def test_collect_summary_returns_all_rows(spark):
    assert len(collect_summary(spark.range(300))) == 300


def test_stages_persist_trials_and_report_filings_over_limit(finished, research):
    store = finished.store
    trial = store.read(tables.BACKTEST_TRIALS).first()
    report = read_report(store, "backtest")
    assert report["search_auc"] == trial.best_so_far
    assert report["train"]["n_rows"] == research.train_and_test[0].count()
    assert store.read(tables.RANKING_TRIALS).count() == SETTINGS.trials

    n_total_filings = Research(
        finished.landed, replace(SETTINGS, max_filings=None)
    ).filings.count()
    report = read_report(store, "filing_sentiment")
    assert report["n_filings"] + report["n_filings_over_limit"] == n_total_filings


def test_rerun_on_empty_input_leaves_no_stale_model(store, finished, research):
    ranking.publish_model(
        store, tables.RANKING_MODEL, ranking.load_current_model(finished.store)
    )
    ranking.train_and_rank(research.training_panel.limit(0), store, SETTINGS)
    assert json.loads(store.read_text(tables.VALIDATION_RECORD))["fold_aucs"] == []
    with pytest.raises(MissingTableError, match="no rows"):
        stages.forecast(replace(finished, store=store))


def test_price_corrections_propagate_to_dataset_and_forecast(store, finished):
    run = replace(finished, store=store)
    for name in (tables.FINANCIALS, tables.FUNDAMENTAL_FACTORS):
        store.replace(name, finished.store.read(name))
    december_df = run.landed["daily_quotes"].where("trade_date >= '2024-12-01'")
    corrected_df = with_columns(
        december_df, close_price="777D", fetched_at="TIMESTAMP_NTZ '2030-01-01'"
    )
    upkeep.upsert_quotes(store, corrected_df)
    runner.refresh_stages(run)

    latest_df = store.read(tables.MODEL_DATASET).where("date = '2024-12-31'")
    forecast_df = stages.refit_forecast(run)
    assert set(collect_sorted_rows(latest_df, "close")) == {(777,)}
    assert set(collect_sorted_rows(forecast_df, "market_cap")) <= set(
        collect_sorted_rows(latest_df, "market_cap")
    )
    assert 0 < store.read(tables.FORECAST_PICKS).count() <= forecast_df.count()


def test_cli_query_defaults_run_date_to_today(spark, landed, tmp_path):
    shifted_quotes_df = with_columns(
        landed["daily_quotes"], trade_date="date_add(trade_date, 364)"
    )
    shifted_quotes_df.write.parquet(str(tmp_path / "daily_quotes.parquet"))
    for name in SCHEMAS.keys() - {"daily_quotes"}:
        (tmp_path / f"{name}.parquet").symlink_to(landed.path(name))
    output_path = str(tmp_path / "leaders")
    main(
        [
            "query",
            "sector_momentum_leaders",
            "--inputs",
            str(tmp_path),
            "--output",
            output_path,
        ]
    )
    assert set(collect_sorted_rows(spark.read.parquet(output_path), "date")) == {
        (date(2025, 12, 31),)
    }
