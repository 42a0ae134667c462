"""Helpers for reading landed tables as streams and merging streams into a table store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerrank.runtime import new_scratch_dir
from peerrank.sources.landed import SCHEMAS, LandedTables
from peerrank.sources.store import TableStore

REPLAY_BATCHES = 3


def read_landing_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from `folder` using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def replay_as_stream(
    landed: LandedTables, table: str, *order_cols: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an archived table as a stream of micro-batches to backfill a live table.

    A table with at least `n_batches` files is streamed in place. Otherwise it is first
    range-partitioned by `order_cols` into more files.
    """
    archive_df = landed[table]
    folder = landed.path(table)
    n_files = len(archive_df.inputFiles())
    if n_files < n_batches:
        n_files = n_batches * max(1, archive_df.rdd.getNumPartitions())
        folder = new_scratch_dir(landed.spark, table)
        archive_df.repartitionByRange(n_files, *order_cols).write.parquet(folder)
    return read_landing_stream(landed.spark, table, folder, n_files // n_batches)


def start_merge_stream(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    merge_fn: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call `merge_fn` on each micro-batch, checkpointing under the table's directory.

    If `every` gives a trigger interval, such as "1 minute", the query runs until stopped.
    Otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_fn(batch_df)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/{table}/progress")
        .foreachBatch(merge_batch)
        .trigger(**trigger)
        .start()
    )
