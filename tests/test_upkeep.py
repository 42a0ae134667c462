"""Tests for incremental and streaming jobs, using synthetic quotes, filings and predictions."""

import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from peerrank.evaluation.calls import compute_hit_rates, get_resolved_predictions
from peerrank.factors.prices import current_momentum, price_factors
from peerrank.plans import tables, upkeep
from peerrank.settings import Settings
from peerrank.sources.landed import SCHEMAS, LandedTables
from peerrank.sources.quotes import get_daily_prices
from peerrank.sources.store import TableStore
from peerrank.streaming import calls, filings, prices
from peerrank.streaming.base import read_landing_stream
from peerrank.text.documents import get_latest_texts
from tests.helpers import assert_same_rows, collect_sorted_rows

LISTINGS_SCHEMA = (
    "ticker string, pos int, cik string, accession string, primary_document string"
)


def make_quote(ticker, day, close, volume=1, hour=0):
    return (
        ticker,
        date(2020, 1, 1) + timedelta(day),
        close,
        volume,
        datetime(2024, 1, 1, hour),
    )


@pytest.fixture
def quotes(table):
    return lambda *rows: table(rows, SCHEMAS["daily_quotes"])


@pytest.fixture
def land(spark, table, tmp_path):
    """Return a helper that writes one Parquet file per batch and streams the landing directory."""

    def write_batches(name, *batches):
        landing_dir = tmp_path / "landed" / f"{name}.parquet"
        landing_dir.mkdir(parents=True, exist_ok=True)
        for rows in batches:
            file_index = len(list(landing_dir.iterdir()))
            pq.write_table(
                table(rows, SCHEMAS[name]).toArrow(),
                landing_dir / f"{file_index}.parquet",
            )
        return read_landing_stream(spark, name, str(landing_dir), files_per_batch=1)

    return write_batches


@pytest.fixture
def stop_after(monkeypatch):
    """Return a helper that patches a store method to fail once, after its nth call completes."""

    def inject_failure(method_name, fail_after_calls):
        original = getattr(TableStore, method_name)
        results = []

        def failing_method(*args, **kwargs):
            results.append(original(*args, **kwargs))
            if len(results) == fail_after_calls:
                raise InterruptedError("stopped")
            return results[-1]

        monkeypatch.setattr(TableStore, method_name, failing_method)

    return inject_failure


def test_upsert_is_order_independent_and_idempotent(store, quotes):
    early = [
        make_quote("A", 0, 1.0),
        make_quote("A", 400, 2.0),
        make_quote("B", 0, 3.0),
    ]
    late = [
        make_quote("A", 0, 1.5, None, hour=2),
        make_quote("B", 0, math.nan, hour=2),
        make_quote("C", 0, 0.0),
    ]
    for batch in (late, early, early, [], late):
        stored_df = upkeep.upsert_quotes(store, quotes(*batch))
    assert collect_sorted_rows(stored_df) == sorted(
        [late[0], early[1], early[2], late[2]]
    )


def test_upsert_rewrites_only_changed_partitions_and_replay_is_noop(store, quotes):
    upkeep.upsert_quotes(
        store, quotes(make_quote("A", 0, 1.0), make_quote("A", 40, 2.0))
    )
    partitions_before = set(store.live_folders(tables.LIVE_PRICES))
    for _ in range(2):
        upkeep.upsert_quotes(
            store, quotes(make_quote("A", 0, 1.0), make_quote("A", 41, 3.0))
        )
    (unchanged_partition,) = partitions_before & set(
        store.live_folders(tables.LIVE_PRICES)
    )
    assert "=2020-01-" in unchanged_partition and store.version(tables.LIVE_PRICES) == 2


def test_ticker_lookup_reads_only_matching_bucket(store, quotes, table):
    stored_df = upkeep.upsert_quotes(
        store, quotes(*(make_quote(ticker, 0, 1.0) for ticker in "ABCDEFGH"))
    )
    history_df = upkeep.read_live_prices(store, table([("A",)], "ticker string"))
    assert (
        history_df.count()
        == len(history_df.inputFiles())
        == 1
        < len(stored_df.inputFiles())
    )


def test_sheet_backfill_only_fills_gaps_and_is_overwritten_by_later_quotes(
    store, quotes, table, caplog
):
    sheet_csv = "date,A_Close,A_Volume\n2020-01-01,9,9\n2020-01-02,8,8\n2020-01-02,7,7"
    sheets_df = table([(1, ["A", "B"], sheet_csv)], SCHEMAS["quote_sheets"])
    upkeep.upsert_quotes(store, quotes(make_quote("A", 0, 1.0, None)))
    for _ in range(2):
        backfilled_df = upkeep.backfill_from_sheets(store, sheets_df)
        assert collect_sorted_rows(backfilled_df, "close", "volume") == [
            (1, None),
            (7, 7),
        ]
    assert "such as B: no close column" in caplog.text
    assert collect_sorted_rows(
        upkeep.upsert_quotes(store, quotes(make_quote("A", 1, 2.0))), "close"
    ) == [(1,), (2,)]


def test_incremental_refresh_matches_full_recompute(store, quotes):
    rng = random.Random(8)
    initial = [
        make_quote(ticker, day, rng.uniform(5, 6))
        for ticker in "ABCD"
        for day in range(70)
    ]
    late = [
        make_quote("A", 3, 50.0, hour=1),
        make_quote("B", 70, None, hour=1),
        make_quote("NEW", 0, 1.0),
    ]
    for batch in (initial, late, late):
        refreshed_df = upkeep.refresh_price_factors(store, quotes(*batch))
    assert_same_rows(
        refreshed_df, price_factors(get_daily_prices(quotes(*initial, *late)))
    )
    assert collect_sorted_rows(upkeep.quoted_tickers(quotes(*late))) == [
        ("A",),
        ("NEW",),
    ]


def test_interrupted_cache_update_resumes_without_duplicates(
    store, table, configure, stop_after
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    bodies = {f"new-{i}": "<p>Fresh</p>" for i in range(30)} | {
        "blank": "<hr>",
        "known": "other",
    }
    listings_df = table(
        [("A", i, "1", accession, "main") for i, accession in enumerate(bodies)],
        LISTINGS_SCHEMA,
    )
    documents_df = table(
        [
            (accession, 0, "main", None, None, body)
            for accession, body in bodies.items()
        ],
        SCHEMAS["filing_documents"],
    )
    upkeep.open_text_cache(
        store, table([(7, " known", None)], SCHEMAS["filing_text_cache"])
    )
    stop_after("append", 1)
    with pytest.raises(InterruptedError):
        upkeep.update_text_cache(store, listings_df, documents_df, files_per_commit=4)
    assert 1 < store.read(tables.TEXT_CACHE).count() < 31

    cache_rows = collect_sorted_rows(
        upkeep.update_text_cache(store, listings_df, documents_df)
    )
    assert (
        collect_sorted_rows(upkeep.update_text_cache(store, listings_df, documents_df))
        == cache_rows
    )
    assert cache_rows[0] == (7, " known", None)
    assert len(cache_rows) == len({seq for seq, _, _ in cache_rows}) == 31
    texts = dict(get_latest_texts(store.read(tables.TEXT_CACHE)).collect())
    assert texts == {f"new-{i}": "fresh" for i in range(30)} | {"known": None}


def test_raising_char_limit_restores_truncated_texts(store, table):
    bodies = {"long": "abcdefghijkl", "exact": "abcd", "other": "not what was cached"}
    listings_df = table(
        [("A", i, "1", accession, "main") for i, accession in enumerate(bodies)],
        LISTINGS_SCHEMA,
    )
    documents_df = table(
        [
            (accession, 0, "main", None, None, body)
            for accession, body in bodies.items()
        ],
        SCHEMAS["filing_documents"],
    )
    seed_rows = [(1, "other", "wxyz"), (2, "unlanded", "mnop")]
    upkeep.open_text_cache(store, table(seed_rows, SCHEMAS["filing_text_cache"]))
    unchanged = {"exact": "abcd", "other": "wxyz", "unlanded": "mnop"}
    for max_chars in (4, 8, None, None):
        cache_df = upkeep.update_text_cache(store, listings_df, documents_df, max_chars)
        assert dict(get_latest_texts(cache_df).collect()) == unchanged | {
            "long": bodies["long"][:max_chars]
        }
    assert cache_df.count() == 6


def test_month_end_stream_recovers_from_failure_between_merges(store, land, stop_after):
    stream_df = land(
        "daily_quotes",
        [
            make_quote("A", 0, 1.0, 10),
            make_quote("A", 1, 2.0, 20),
            make_quote("A", 40, 5.0, 50, hour=3),
        ],
        [
            make_quote("A", 1, 2.5, None, hour=1),
            make_quote("A", 40, 4.0, 40),
            make_quote("A", 2, None, 30),
        ],
    )
    stop_after("merge", 3)
    with pytest.raises(StreamingQueryException, match="stopped"):
        prices.keep_month_ends(stream_df, store).awaitTermination()
    prices.keep_month_ends(stream_df, store).awaitTermination()
    assert collect_sorted_rows(store.read(tables.LIVE_MONTH_ENDS)) == [
        ("A", date(2020, 1, 31), date(2020, 1, 2), 2.5, 10, 2),
        ("A", date(2020, 2, 29), date(2020, 2, 10), 5.0, 50, 1),
    ]


def test_restarted_price_stream_reads_only_new_files(store, land):
    prices.keep_prices(
        land("daily_quotes", [make_quote("A", 0, 1.0)]), store
    ).awaitTermination()
    prices.keep_prices(
        land("daily_quotes", [make_quote("A", 1, 2.0)]), store
    ).awaitTermination()
    assert collect_sorted_rows(store.read(tables.LIVE_PRICES), "close") == [(1,), (2,)]
    assert store.version(tables.LIVE_PRICES) == 2


def test_streaming_momentum_matches_batch_for_out_of_order_quotes(store, land, quotes):
    rng = random.Random(12)
    rows = [
        make_quote(ticker, day, rng.choice([None, 0.0, *range(10, 60)]), hour=hour)
        for ticker, num_days in (("LONG", 600), ("SHORT", 15))
        for day in range(num_days)
        for hour in range(2)
    ]
    rng.shuffle(rows)
    stream_df = land(
        "daily_quotes", rows[:800], [make_quote("LONG", 999, None)], rows[700:]
    )
    prices.keep_momentum(stream_df, store).awaitTermination()
    expected_df = current_momentum(get_daily_prices(quotes(*rows)))
    assert_same_rows(store.read(tables.LIVE_MOMENTUM), expected_df)


def test_later_document_replaces_or_retracts_streamed_text(store, land, table):
    accessions = ("replaced", "withdrawn", "kept", "blocked")
    requested_filings = [(accession, "main") for accession in accessions]
    uncached_df = table(requested_filings, "accession string, primary_document string")
    first_batch = [
        (accession, 5, "entry", "8-K", None, "First") for accession in accessions[:3]
    ]
    second_batch = [
        ("replaced", 9, "main", None, None, "Second"),
        ("withdrawn", 0, "lost", None, "1", None),
        ("kept", 6, "entry", "8-K", None, "Second"),
        ("blocked", 6, "entry", "8-K", None, "Second"),
        ("unwanted", 0, "main", "8-K", "1", "Second"),
    ]
    for batch in (
        [*first_batch, ("blocked", 0, "lost", "8-K", None, None)],
        second_batch + first_batch,
    ):
        filings.start_text_upsert_stream(
            land("filing_documents", batch), uncached_df, store
        ).awaitTermination()
    expected = [("kept", "first"), ("replaced", "second")]
    assert collect_sorted_rows(upkeep.read_new_texts(store)) == expected

    listings_df = table([("A", 0, "1", "kept", "main")], LISTINGS_SCHEMA)
    for _ in range(2):
        cache_df = upkeep.update_text_cache(
            store, listings_df, table([], SCHEMAS["filing_documents"])
        )
        assert collect_sorted_rows(cache_df, "accession", "cached_text") == expected


def test_quarterly_sentiment_stream_handles_joint_filings_and_resubmissions(
    spark, store, land, table, tmp_path, stop_after
):
    def make_submission(filing_date, primary_document):
        joint_filing = {"form": ["8-K"], "accessionNumber": ["J"]}
        recent = joint_filing | {
            "filingDate": [filing_date],
            "primaryDocument": [primary_document],
        }
        return json.dumps({"filings": {"recent": recent}})

    land("filing_documents", [("J", 0, "main", None, None, "Sales beat plans")])
    for name in ("filing_text_cache", "item_descriptions", "lexicon_terms"):
        land(name, [])
    companies_df = table([("A", "1"), ("B", "2")], "ticker string, cik string")
    landed = LandedTables(spark, str(tmp_path / "landed"))
    job = filings.QuarterlySentimentStream.over(landed, companies_df, store, Settings())

    def run_batch(*rows):
        job.start(land("company_submissions", rows)).awaitTermination()
        return collect_sorted_rows(
            store.read(tables.LIVE_QUARTERS), "ticker", "date", "sentiment_avg"
        )

    q1, q2 = date(2020, 1, 1), date(2020, 4, 1)
    assert run_batch(("1", make_submission("2020-02-02", ""))) == [("A", q1, 0)]
    assert run_batch(
        ("2", make_submission("2020-05-05", "main")), ("1", '{"cut off')
    ) == [
        ("A", q1, 0.6124),
        ("B", q2, 0.6124),
    ]
    assert collect_sorted_rows(
        store.read(tables.REJECTED_FROM_STREAM), "record_key"
    ) == [("1",)]
    stop_after("replace_keys", 1)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_batch(("2", "{}"))
    assert run_batch() == [("A", q1, 0)]


def test_filing_batch_reads_only_matching_filer_partitions(
    spark, store, land, table, tmp_path, monkeypatch
):
    filers = range(40)
    land(
        "filing_documents",
        [(f"{n}-20-1", 0, "main", None, None, "Sales beat") for n in filers],
    )
    land("filing_text_cache", [(n, f" {n}-20-2", "sales beat") for n in filers])
    for name in ("item_descriptions", "lexicon_terms"):
        land(name, [])
    companies_df = table([("A", "7")], "ticker string, cik string")
    landed = LandedTables(spark, str(tmp_path / "landed"))
    job = filings.QuarterlySentimentStream.over(landed, companies_df, store, Settings())
    original_read, files_read = job.archive.read, {}

    def spy_read(name, like=None):
        df = original_read(name, like)
        files_read[name] = len(df.inputFiles())
        return df

    monkeypatch.setattr(job.archive, "read", spy_read)
    recent = {
        "form": ["8-K"] * 2,
        "accessionNumber": ["7-20-1", "7-20-2"],
        "filingDate": ["2020-02-02"] * 2,
        "primaryDocument": ["main"] * 2,
    }
    payload = json.dumps({"filings": {"recent": recent}})
    job.merge(table([("7", payload)], SCHEMAS["company_submissions"]))
    assert collect_sorted_rows(store.read(tables.LIVE_FILINGS), "score_source") == [
        ("text",),
        ("text",),
    ]
    assert files_read == {"cache": 1, "documents": 1}
    assert (
        len(original_read("cache").inputFiles()) > 1
        and len(original_read("documents").inputFiles()) > 1
    )


def test_hit_rate_stream_deduplicates_predictions_across_batches(
    store, land, table, stop_after
):
    rng = random.Random(13)
    rows = [
        (f"T{i}", call_date, rng.choice(["x", "y", None]), rng.random(), 0.1, actual)
        for i, actual in enumerate(rng.choices([0, 1, None], k=100))
        for call_date in (date(2022, 1, 31), date(2023, 1, 31))
    ]
    stream_df = land("scored_calls", rows[:120], rows[80:])
    stop_after("merge", 2)
    with pytest.raises(StreamingQueryException, match="stopped"):
        calls.keep_hit_rates(stream_df, store).awaitTermination()
    resumed_query = calls.keep_hit_rates(stream_df, store)
    resumed_query.awaitTermination()
    assert "rocksdb" in resumed_query.lastProgress.json
    resolved_df = get_resolved_predictions(table(rows, SCHEMAS["scored_calls"])).filter(
        "sector IS NOT NULL"
    )
    assert_same_rows(
        store.read(tables.LIVE_HIT_RATES),
        compute_hit_rates(resolved_df, ["call_date", "sector"]),
    )
