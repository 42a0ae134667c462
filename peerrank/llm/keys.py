"""Helpers for skewed keys, duplicate ids and size-based broadcast joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.functions.sql import aggregate, with_columns, quoted
from peerrank.runtime import materialize

MAX_BROADCAST_ROWS = 1_000_000


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric table, adding a broadcast hint if its row count is small."""
    lookup = materialize(df, "lookup")
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


@dataclass(frozen=True)
class Salting:
    """Splits each hot key into `parts` buckets, identified by a `salt` column."""

    keys: list[str]
    hot: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        bucket_size: int,
        size: str = "count(*)",
    ) -> Salting:
        """Detect hot keys: those whose aggregate `size` exceeds `bucket_size`."""
        bucket_counts = aggregate(df, keys, parts=f"int(ceil({size} / {bucket_size}))")
        return cls(list(keys), materialize_lookup(bucket_counts.filter("parts > 1")))

    def deal(self, df: DataFrame, hash_cols: str) -> DataFrame:
        """Assign each row to one salt bucket of its key by hashing `hash_cols`."""
        return with_columns(
            self._with_parts(df), salt=f"int(pmod(xxhash64({hash_cols}), parts))"
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return with_columns(
            self._with_parts(df), salt="explode(sequence(0, parts - 1))"
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return with_columns(
            df.join(self.hot, self.keys, "left"), parts="coalesce(parts, 1)"
        )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `docs` with `ids` on `doc_id`, preserving column order."""
    remaining = docs.join(
        materialize_lookup(ids.select("doc_id")), "doc_id", "left_anti"
    )
    return remaining.select(*map(quoted, docs.columns))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last and all rows with a null id.

    Duplicates are detected from the id column alone, and only duplicated rows are shuffled.
    """
    counts = aggregate(docs.select("doc_id").dropna(), ["doc_id"], n_rows="count(*)")
    duplicate_ids = materialize(
        counts.filter("n_rows > 1").select("doc_id"), "repeated"
    )
    if duplicate_ids.isEmpty():
        return docs
    rows = docs.selectExpr("doc_id", "struct(*) AS row")
    duplicates = rows.join(materialize_lookup(duplicate_ids), "doc_id", "left_semi")
    deduped = aggregate(
        duplicates, ["doc_id"], row="max_by(row, struct(row.text, to_json(row)))"
    )
    return exclude_ids(docs, duplicate_ids).union(deduped.select("row.*"))
