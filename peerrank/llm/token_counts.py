"""Exact token counts for texts and all their prefixes."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank.llm.batches import text_column
from peerrank.llm.chunks import ChunkCache, read_tokenizer
from peerrank.llm.prefix_bpe import ChunkPrefixes, check_supported


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` and its table of prefix token counts, `prefix_tokens`.

    Entry `n` is the exact token count of the first `n` code points tokenized on their own, without
    BOS or EOS tokens. Counts are not monotonic, since a whole word may need fewer tokens than its
    prefix. Query a stored table with `prefix_tokens_expr` or `longest_prefix_expr` for any length
    or budget.

    Texts are never truncated, and a null text is treated as empty, giving `[0]`. Every row is
    counted, including duplicates and rows with a null id. Empty input returns no rows.
    """
    tables_col = _summarize_prefix_tables(
        tokenizer_path,
        lambda tables: pa.array(list(tables), pa.list_(pa.int32())),
        "array<int>",
    )
    return docs.select("doc_id", tables_col.alias("prefix_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Summarize `prefix_token_counts` for one token budget without sending its tables to Spark.

    Returns `doc_id`, `n_bytes` and `n_tokens`, plus the length of the longest prefix within
    `budget`, in code points (`fit_chars`) and in tokens (`fit_tokens`).
    """
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    fields = ("n_tokens", "fit_chars", "fit_tokens")

    def summarize_table(table: np.ndarray) -> tuple[int, int, int]:
        fit_chars = np.flatnonzero(table <= budget)[-1]
        return table[-1], fit_chars, table[fit_chars]

    def summarize_batch(tables: Iterator[np.ndarray]) -> pa.Array:
        return pa.array(
            list(map(summarize_table, tables)),
            pa.struct(dict.fromkeys(fields, pa.int64())),
        )

    summary_col = _summarize_prefix_tables(
        tokenizer_path, summarize_batch, ", ".join(f"{name} bigint" for name in fields)
    )
    n_bytes = F.expr("bigint(octet_length(coalesce(text, ''))) AS n_bytes")
    counts = docs.select("doc_id", n_bytes, summary_col.alias("found"))
    return counts.select("doc_id", "n_bytes", "found.*")


def prefix_tokens_expr(table: str, n_chars: str) -> str:
    """Build SQL that looks up the token count for `n_chars` code points in a prefix table."""
    return f"{table}[int(least(greatest({n_chars}, 0), size({table}) - 1))]"


def longest_prefix_expr(table: str, budget: str) -> str:
    """Build SQL that scans a prefix table for the most code points that fit in `budget` tokens."""
    return f"array_max(transform({table}, (_tokens, _chars) -> IF(_tokens <= {budget}, _chars, 0)))"


def _summarize_prefix_tables(
    tokenizer_path: str,
    summarize: Callable[[Iterator[np.ndarray]], pa.Array],
    result_type: str,
) -> Column:
    tokenizer_json = read_tokenizer(tokenizer_path)
    check_supported(json.loads(tokenizer_json))

    def create_batch_fn() -> Callable[[pa.Array], pa.Array]:
        get_deltas = ChunkCache(ChunkPrefixes(tokenizer_json).steps)
        return lambda texts: summarize(_iter_prefix_tables(*get_deltas(texts)))

    return text_column(create_batch_fn, result_type)


def _iter_prefix_tables(
    deltas: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    cumulative_counts = np.zeros(len(deltas) // 2 + 1, np.int32)
    np.cumsum(deltas.view(np.int16), dtype=np.int32, out=cumulative_counts[1:])
    for start, end in pairwise((offsets // 2).tolist()):
        yield cumulative_counts[start : end + 1] - cumulative_counts[start]
