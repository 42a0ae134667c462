"""Readers for the input tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerrank.runtime import spread


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which may be a single file or a directory of files."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if there are too few files to use all cores."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")
