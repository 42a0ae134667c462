"""Queries that run each operator on its full corpus table with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerrank.functions.sql import aggregate, literal
from peerrank.llm import mixing
from peerrank.llm.decontamination import find_contamination
from peerrank.llm.neighbours import nearest_neighbours
from peerrank.llm.passages import find_repeated_passages
from peerrank.llm.simhash import near_duplicate_groups
from peerrank.llm.tables import read_documents, read_table
from peerrank.llm.token_counts import count_tokens
from peerrank.llm.token_shards import read_token_shards, write_token_shards
from peerrank.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from peerrank.llm.url_filter import classify_urls
from peerrank.runtime import materialize, new_scratch_dir

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# Hold out 20% of the documents for evaluating the toxicity model.
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"

# DuckDB SQL equivalent of `url_verdicts`.
URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words sampled."""
    docs = read_documents(spark, data_dir)
    doc_sizes = materialize(
        docs.selectExpr("doc_id", "source", f"{mixing.WORD_COUNT} AS size")
    )
    plan = build_mix_plan(mixing.source_sizes(doc_sizes, "size"))
    # Add a row with `copies` = 0 for every document so unsampled documents stay in the output.
    sampled = mixing.resample_by_plan(doc_sizes, plan).selectExpr("*", "1 AS copies")
    combined = sampled.union(doc_sizes.selectExpr("*", "0 AS copies"))
    copy_counts = aggregate(combined, doc_sizes.columns, copies="sum(copies)")
    return mixing.with_plan(copy_counts, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages that match no rule are allowed."""
    values_sql = ", ".join(f"({', '.join(map(literal, rule))})" for rule in URL_RULES)
    rules = spark.sql(f"VALUES {values_sql} AS rules(host, path, verdict)")
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of those whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count, token count and context-window truncation point."""
    counts = count_tokens(
        read_documents(spark, data_dir), COUNTING_TOKENIZER, CONTEXT_TOKENS
    )
    over_limit = f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's five-word shingles."""
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark_items)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Training excludes held-out labels."""
    scored = score_toxicity(
        read_documents(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "spans",
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are repeated from earlier documents."""
    return find_repeated_passages(read_documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as scratch token shards and read back their locations and checksums."""
    docs = read_table(spark, data_dir, "documents")
    return write_and_verify(docs, new_scratch_dir(spark, "tokens"))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the held-out set."""
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def build_mix_plan(source_sizes: DataFrame) -> DataFrame:
    """Compute the target size and sampling rate for each source."""
    weighted = mixing.with_cycled_weights(source_sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(weighted, BUDGET_SHARE, MAX_REPEATS)


def write_and_verify(docs: DataFrame, folder: str) -> DataFrame:
    """Write token shards, read each document back by key, and return its location and checksum."""
    write_token_shards(docs, folder, TRAINING_TOKENIZER, END_ID)
    return read_token_shards(docs.sparkSession, folder).selectExpr(
        "doc_id",
        "start",
        "n_tokens",
        "crc32(ids) AS ids_crc32",
        "copy",
        "file",
        "offset",
    )
