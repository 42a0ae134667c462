"""Compute hit rates per month and sector from a stream of resolved calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from peerrank.evaluation.calls import IS_RESOLVED, compute_hit_rates
from peerrank.plans import tables
from peerrank.runtime import configured, staged
from peerrank.sources.store import TableStore
from peerrank.streaming.base import start_merge_stream

_RATE_KEY = ["call_date", "sector"]
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def keep_hit_rates(
    calls: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates calls and upserts hit rates by date and sector.

    The state store holds the key of every call seen and four counters per group, and only changed
    groups are merged. State grows with the number of calls, so it is kept in RocksDB rather than
    on the heap.
    """
    resolved_df = calls.filter(f"{IS_RESOLVED} AND sector IS NOT NULL")
    rates_df = compute_hit_rates(
        resolved_df.dropDuplicates(["ticker", "call_date"]), _RATE_KEY
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        with staged(batch_df, store.spark) as updates_df:
            keys_df = updates_df.select(*_RATE_KEY)
            store.replace_keys(
                tables.LIVE_HIT_RATES, updates_df, keys_df, "year(call_date)"
            )

    with configured(rates_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        return start_merge_stream(
            rates_df, store, tables.LIVE_HIT_RATES, upsert_batch, every
        )
