"""Tests for the input split size the price stages use before a shuffle, using a synthetic quote."""

from datetime import date, datetime

from peerrank.plans import stages, tables
from peerrank.sources.landed import SCHEMAS
from peerrank.sources.store import TableStore


def test_both_price_stages_use_small_input_splits(spark, store, table, monkeypatch):
    original_write = TableStore._write
    split_sizes = {}

    def write_spy(self, name, *args):
        split_sizes[name] = spark.conf.get("spark.sql.files.maxPartitionBytes")
        return original_write(self, name, *args)

    monkeypatch.setattr(TableStore, "_write", write_spy)
    quote = "A", date(2020, 1, 1), 1.0, 1, datetime(2024, 1, 1)
    run = stages.Run({"daily_quotes": table([quote], SCHEMAS["daily_quotes"])}, store)
    store.replace(tables.FINANCIALS, table([("A",)], "ticker string"))
    assert (
        stages.build_prices(run)["n_rows"] == stages.price_factors(run)["n_rows"] == 1
    )
    assert (
        split_sizes[tables.PRICES] == split_sizes[tables.PRICE_FACTORS] == str(8 << 20)
    )
