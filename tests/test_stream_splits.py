"""Tests for input split sizing in quote stream micro-batches, using synthetic quotes."""

from peerrank.plans import tables
from peerrank.queries.streams import stream_prices
from peerrank.streaming import prices


def test_quote_batches_are_read_in_small_splits(spark, tmp_path, monkeypatch):
    quotes_path = str(tmp_path / "daily_quotes.parquet")
    partition_counts = []
    spark.range(0, 60_000, numPartitions=3).selectExpr(
        "string(id) AS ticker",
        "DATE '2020-01-01' AS trade_date",
        "rand(1) AS close_price",
        "id AS volume",
        "TIMESTAMP_NTZ '2024-01-01' AS fetched_at",
    ).write.parquet(quotes_path)

    def fake_upsert(store, batch_df):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        store.append(tables.LIVE_PRICES, batch_df)

    monkeypatch.setattr("peerrank.runtime._DENSE_SPLIT_BYTES", 50_000)
    monkeypatch.setattr(prices, "upsert_quotes", fake_upsert)
    assert stream_prices(spark, str(tmp_path)).count() == 60_000
    assert len(partition_counts) == 3 and min(partition_counts) > 3
