"""Tests for the number of rows shuffled by the daily price jobs, using synthetic quotes."""

from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from peerrank.factors.prices import price_factors
from peerrank.operators import joins
from peerrank.plans import stages, tables, upkeep
from peerrank.runtime import MAX_GROUP_ROWS_SETTING
from peerrank.sources import quotes
from peerrank.streaming.prices import merge_months
from tests.helpers import assert_same_rows, collect_sorted_rows

STOCKS, DAYS = 100, 60
N_ROWS = STOCKS * DAYS


@pytest.fixture
def downloads(spark):
    """Return a factory that builds one quote per ticker and day, fetched at the given hour."""
    return lambda hour: spark.range(N_ROWS).selectExpr(
        f"concat('T', id div {DAYS}) AS ticker",
        f"DATE '2020-01-01' + int(id % {DAYS}) AS trade_date",
        f"double(1 + id % 17 + {hour}) AS close_price",
        "nullif(id % 5, 0) AS volume",
        f"TIMESTAMP_NTZ '2024-01-01 {hour}:00:00' AS fetched_at",
    )


@contextmanager
def shuffled(spark):
    """Count the shuffle records written by jobs in the block. The total is in `rows` after exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    shuffle_metrics = SimpleNamespace(rows=0)
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield shuffle_metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            shuffle_metrics.rows += (
                jvm_context.statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )


def test_refresh_does_not_shuffle_factors_or_unchanged_prices(spark, store, downloads):
    late_quotes_df = downloads(1).filter("ticker = 'T7'")
    with shuffled(spark) as load_metrics:
        upkeep.refresh_price_factors(store, downloads(0))
    with shuffled(spark) as refresh_metrics:
        refreshed_df = upkeep.refresh_price_factors(store, late_quotes_df)
    assert (
        N_ROWS <= load_metrics.rows < 2.5 * N_ROWS
        and refresh_metrics.rows < N_ROWS / 10
    )
    assert_same_rows(
        refreshed_df,
        price_factors(quotes.get_daily_prices(downloads(0).union(late_quotes_df))),
    )
    assert store.read(tables.LIVE_PRICES).count() == N_ROWS


def test_large_archive_with_skewed_ticker_is_shuffled_once(spark, downloads, configure):
    archive_df = downloads(0).union(downloads(1).filter("ticker = 'T7'"))
    expected = price_factors(quotes.get_daily_prices(archive_df)).toArrow()
    configure(MAX_GROUP_ROWS_SETTING, str(DAYS))
    with shuffled(spark) as shuffle_metrics:
        actual = price_factors(quotes.get_daily_prices(archive_df)).toArrow()
    assert N_ROWS + DAYS <= shuffle_metrics.rows < 1.1 * N_ROWS
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("filter_words", [1, joins.MAX_FILTER_WORDS])
def test_anti_join_is_exact_when_keys_exceed_broadcast_limit(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    unmatched_df = joins.anti_join_keys(
        spark.range(3000), spark.range(0, 4000, 3), "id % 2"
    )
    assert collect_sorted_rows(unmatched_df) == [(n,) for n in range(3000) if n % 3]


def test_month_ends_are_rebuilt_without_shuffling_stored_daily_prices(
    spark, store, downloads, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    merge_months(store, downloads(0))
    with shuffled(spark) as shuffle_metrics:
        merge_months(store, downloads(1).filter("ticker = 'T7'"))
    assert shuffle_metrics.rows < N_ROWS / 4
    month_ends_df = store.read(tables.LIVE_MONTH_ENDS).filter("ticker = 'T7'")
    assert collect_sorted_rows(month_ends_df, "n_days", "close") == [(29, 5), (31, 10)]


def test_upsert_of_new_tickers_shuffles_only_the_batch_once(
    spark, store, downloads, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    first_batch_df, second_batch_df = (
        downloads(0).filter(f"ticker {operator} 'T5'") for operator in ("<", ">=")
    )
    upkeep.upsert_quotes(store, first_batch_df)
    with shuffled(spark) as shuffle_metrics:
        stored_df = upkeep.upsert_quotes(store, second_batch_df)
    assert shuffle_metrics.rows < 1.5 * second_batch_df.count()
    assert_same_rows(stored_df, quotes.select_valid_quotes(downloads(0)))


def test_deduplication_preserves_extra_columns_from_superseded_rows(downloads):
    existing_df = quotes.select_valid_quotes(downloads(0)).selectExpr(
        "ticker", "date", "true AS was_known"
    )
    latest_df = quotes.select_valid_quotes(downloads(1))
    combined_df = latest_df.unionByName(
        existing_df.filter("ticker = 'T7'"), allowMissingColumns=True
    )
    expected_df = latest_df.selectExpr("*", "nullif(ticker = 'T7', false) AS was_known")
    assert_same_rows(quotes.last_fetched(combined_df), expected_df)


@pytest.mark.parametrize("group_rows", [DAYS, N_ROWS])
def test_price_revision_summary_shuffles_once(spark, downloads, configure, group_rows):
    configure(MAX_GROUP_ROWS_SETTING, str(group_rows))
    revised_df = downloads(1).filter("ticker = 'T7'")
    with shuffled(spark) as shuffle_metrics:
        rows = quotes.summarize_price_revisions(
            downloads(0).union(revised_df).union(revised_df)
        ).collect()
    assert len(rows) == N_ROWS <= shuffle_metrics.rows < 1.1 * N_ROWS
    actual = {(row.ticker == "T7", row.n_fetches, row.revised) for row in rows}
    assert actual == {(True, 2, True), (False, 1, False)}


def test_factor_stage_parallelism_scales_with_row_count(store, downloads, monkeypatch):
    monkeypatch.setattr("peerrank.runtime.ROWS_PER_TASK", N_ROWS // 20)
    store.replace(tables.PRICES, quotes.get_daily_prices(downloads(0)))
    assert stages.price_factors(stages.Run(None, store))["n_rows"] == N_ROWS
    assert len(store.read(tables.PRICE_FACTORS).inputFiles()) > 15


def test_sparse_corrections_do_not_shuffle_entire_months(spark, store, downloads):
    corrections_df = downloads(1).filter("day(trade_date) = 9")
    upkeep.upsert_quotes(store, downloads(0))
    with shuffled(spark) as shuffle_metrics:
        stored_df = upkeep.upsert_quotes(store, corrections_df)
    assert shuffle_metrics.rows < N_ROWS / 3
    expected_df = quotes.get_daily_prices(downloads(0).union(corrections_df))
    assert_same_rows(stored_df.drop("fetched_at"), expected_df)
