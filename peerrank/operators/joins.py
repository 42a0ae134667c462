"""Equi-join helpers: salting for skewed keys and Bloom filters for selective joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.functions.sql import aggregate, with_columns, name_list, quoted
from peerrank.runtime import max_group_rows, small_table

# Only this many of the hottest keys are salted. Any other key holds less than 1 / MAX_HOT_KEYS of
# the rows and is joined without salting.
MAX_HOT_KEYS = 100_000
# Maximum size of a broadcast Bloom filter, in 64-bit words. Beyond about 17 million keys the
# filter stops growing and its false positive rate rises instead.
MAX_FILTER_WORDS = 1 << 22
# Maximum row count for broadcasting a table of keys.
MAX_BROADCAST_KEYS = 1_000_000

# These give a false positive rate of about 1 in 200.
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_BITS_PER_KEY = 4

# The partition ID spreads duplicate rows across salts and is stable across task retries.
_ROW_SALT_EXPR = (
    "pmod(xxhash64(*) ^ xxhash64(spark_partition_id()), coalesce(_parts, 1))"
)
_EXPLODE_SALTS_EXPR = "explode(sequence(0, coalesce(_parts, 1) - 1))"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Run an inner or left join, salting each hot key of `rows` into buckets that fit one task.

    One pass over the join keys finds the hot keys. Their rows are spread across several salts and
    only their `lookup` rows are replicated, once per salt. Without hot keys this is a plain join.
    `strategy` is a join hint, such as "merge" when neither side should be broadcast.
    """
    keys = list(keys)
    row_limit = max(1, max_group_rows(rows.sparkSession))
    salt_counts = aggregate(rows, keys, _parts=f"ceil(count(*) / {row_limit})").filter(
        "_parts > 1"
    )
    if hot_key_rows := salt_counts.orderBy("_parts", ascending=False).take(
        MAX_HOT_KEYS
    ):
        hot_keys = F.broadcast(
            small_table(rows.sparkSession, hot_key_rows, salt_counts.schema)
        )
        rows = with_columns(
            rows.join(hot_keys, keys, "left"), _salt=_ROW_SALT_EXPR
        ).drop("_parts")
        lookup = with_columns(
            lookup.join(hot_keys, keys, "left"), _salt=_EXPLODE_SALTS_EXPR
        ).drop("_parts")
        keys.append("_salt")
    return rows.join(lookup.hint(strategy) if strategy else lookup, keys, how).drop(
        "_salt"
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it has at most `MAX_BROADCAST_KEYS` rows."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def anti_join_keys(rows: DataFrame, keys: DataFrame, layout: str) -> DataFrame:
    """Return the rows with no match in `keys`, avoiding a shuffle for nearly all of them.

    The few rows that must be shuffled are rebalanced by the SQL expression `layout`.
    """
    n_keys = keys.count()
    columns = list(map(quoted, rows.columns))
    if n_keys <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, "left_anti").select(*columns)
    hash_expr = f"xxhash64({name_list(keys.columns)})"
    probed = _probe_bloom_filter(
        rows, hash_expr, with_columns(keys, hash=hash_expr), n_keys, "left"
    )
    false_positives = with_columns(
        probed.filter("_passes").join(keys, keys.columns, "left_anti"), _label=layout
    )
    rebalanced = false_positives.hint("rebalance", "_label").select(*columns)
    return probed.filter("_passes IS NOT TRUE").select(*columns).union(rebalanced)


def apply_bloom_filter(
    rows: DataFrame, hash_expr: str, key_hashes: DataFrame, n_keys: int
) -> DataFrame:
    """Keep rows whose `hash_expr` is in the `hash` column of `key_hashes`, plus false positives.

    This prunes wide rows map-side, before a join whose other side is too large to broadcast. Each
    64-bit hash sets a few bits within one word, so a row needs only a single lookup.
    """
    probed = _probe_bloom_filter(rows, hash_expr, key_hashes, n_keys, "inner")
    return probed.filter("_passes").select(*map(quoted, rows.columns))


def _probe_bloom_filter(
    rows: DataFrame, hash_expr: str, key_hashes: DataFrame, n_keys: int, how: str
) -> DataFrame:
    n_words = min(MAX_FILTER_WORDS, 1 + n_keys // _BLOOM_KEYS_PER_WORD)
    word_index = f"shiftrightunsigned(_hash, {6 * _BLOOM_BITS_PER_KEY}) % {n_words}"
    bit_positions = (
        f"int(shiftright(_hash, {6 * i}) & 63)" for i in range(_BLOOM_BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    keys = with_columns(key_hashes.selectExpr("hash AS _hash"), _word=word_index)
    bloom_filter = aggregate(keys, ["_word"], _bits=f"bit_or({bitmask})")
    probed = with_columns(with_columns(rows, _hash=hash_expr), _word=word_index).join(
        F.broadcast(bloom_filter), "_word", how
    )
    return with_columns(probed, _passes=f"({bitmask}) & ~_bits = 0")
