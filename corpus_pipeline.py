"""Corpus pipeline: toxicity filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the output of the previous one and reads any labels or benchmark items from the
corpus directory `sf_dir`. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from peerrank.llm import queries
from peerrank.llm.decontamination import drop_contaminated
from peerrank.llm.mixing import resample_by_plan, source_sizes
from peerrank.llm.simhash import drop_near_duplicates
from peerrank.llm.tables import read_documents, read_table
from peerrank.llm.toxicity import drop_toxic
from peerrank.runtime import materialize, get_shared_dir

# Config key for the parent directory of each run's shards. Defaults to `spark.checkpoint.dir`.
TOKEN_FOLDER_SETTING = "spark.peerrank.tokenFolder"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic span."""
    return drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return resample_by_plan(docs, queries.build_mix_plan(source_sizes(docs)))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards to a new persistent directory and return the location of each row."""
    base_dir = spark.conf.get(TOKEN_FOLDER_SETTING, None) or get_shared_dir(spark)
    return queries.write_and_verify(
        docs, f"{base_dir.rstrip('/')}/tokens-{uuid.uuid4().hex}"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
