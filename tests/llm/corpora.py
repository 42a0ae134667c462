"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "salt",
    "parts",
    "rate",
    "score",
    "found",
    "fingerprint",
    "component_id",
    "start",
    "seed",
    "copy",
    "shard",
    "key",
    "host",
    "rule",
    "rank",
    "block",
    "cuts",
    "hashes",
    "_group",
)


def make_words(seed: int, n_words: int) -> list[str]:
    """Generate random pseudo-words. Different seeds share words, but no phrases."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "pe", "ri", "sé", "tu", "vo", "za", "bi", "do"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def make_text(seed: int, n_words: int) -> str:
    """Return the output of `make_words` as a space-separated string."""
    return " ".join(make_words(seed, n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Prepend columns whose names collide with the operators' internal columns."""
    return df.select(*(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS), "*")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
