"""Tests for the input split size used to read highly compressed files, using synthetic quotes."""

from contextlib import ExitStack
from datetime import date, datetime

from peerrank.plans import upkeep
from peerrank.runtime import small_splits
from peerrank.sources.landed import SCHEMAS
from peerrank.sources.store import TableStore

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def test_overlapping_contexts_restore_split_size(spark, configure):
    configure(MAX_PARTITION_BYTES_SETTING, "64m")
    with ExitStack() as outer_stack:
        outer_stack.enter_context(small_splits(spark))
        with small_splits(spark):
            outer_stack.close()
            assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == str(8 << 20)
    assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == "64m"


def test_smaller_configured_split_size_is_preserved(spark, configure):
    configure(MAX_PARTITION_BYTES_SETTING, "1m")
    with small_splits(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_SETTING) == str(1 << 20)


def test_upsert_writes_use_small_input_splits(spark, store, table, monkeypatch):
    original_write = TableStore._write
    split_sizes = []

    def write_spy(*args):
        split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_SETTING))
        return original_write(*args)

    monkeypatch.setattr(TableStore, "_write", write_spy)
    for hour in (0, 1):
        quote = "A", date(2020, 1, 1), 1.0, 1, datetime(2024, 1, 1, hour)
        upkeep.upsert_quotes(store, table([quote], SCHEMAS["daily_quotes"]))
    assert split_sizes == [str(8 << 20)] * 2


def test_backfill_deduplication_uses_small_input_splits(
    spark, store, table, monkeypatch
):
    quote = "A", date(2020, 1, 1), 1.0, 1, datetime(2024, 1, 1)
    upkeep.upsert_quotes(store, table([quote], SCHEMAS["daily_quotes"]))
    original_last_fetched = upkeep.last_fetched
    split_sizes = []

    def last_fetched_spy(*args):
        split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_SETTING))
        return original_last_fetched(*args)

    monkeypatch.setattr(upkeep, "last_fetched", last_fetched_spy)
    sheets_df = table(
        [(1, ["A"], "date,A_Close,A_Volume\n2020-01-02,8,8")], SCHEMAS["quote_sheets"]
    )
    upkeep.backfill_from_sheets(store, sheets_df)
    assert split_sizes == [str(8 << 20)]
