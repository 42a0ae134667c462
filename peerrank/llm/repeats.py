"""Two prefilters that prune seeds and chains from the passage search with no false negatives."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerrank.functions.sql import aggregate, with_columns
from peerrank.llm.batches import (
    SAFE_TEXT,
    from_byte_buffers,
    limit_arrow_batch_size,
    lengths_to_offsets,
    release_memory,
    run_starts,
    to_byte_buffers,
    text_column,
    text_slices,
)
from peerrank.llm.words import is_space, mix64
from peerrank.operators.joins import salted_join

# Approximate number of seeds a task buffers before bucketing them.
SEEDS_PER_BATCH = 200_000
# Seed extraction holds dozens of values per word in memory, so shrink its slices by this factor.
SEEDING_WEIGHT = 8
# Use one seed bucket per this many bytes of text, with at least `MIN_BUCKETS` buckets.
TEXT_BYTES_PER_BUCKET = 4 << 20
MIN_BUCKETS = 64
# Word hashes are joined in blocks that overlap by the maximum length of a hashed segment.
BLOCK_WORDS = 2048
MAX_MARKED_WORDS = 256

_SOURCE = "source_doc_id bigint, source_position int"
# Segments per bigram lookup table, chosen so the table fits in the CPU cache.
_STRETCHES_PER_TABLE = 16
_BYTES = np.arange(256, dtype=np.uint64)
_BYTE_HASHES = mix64(_BYTES).astype(np.uint8) * ~is_space(_BYTES)


def find_repeated_seeds(
    texts: DataFrame,
    extract_seeds: Callable[[pa.Array], pa.ListArray],
    schema: str,
    traced: bool = False,
) -> DataFrame:
    """Return the rows whose `seed` occurs more than once.

    `schema` describes `doc_id` followed by the integer fields returned by `extract_seeds`.

    Most seeds are unique, so they are shuffled in one binary block per bucket and never become
    Spark rows. To limit skew, each batch sends a seed's first two occurrences to its hash bucket
    and distributes the rest round-robin across all buckets.

    `traced` adds `source_doc_id` and `source_position`, the seed's first occurrence. Both are null
    for occurrences that were distributed round-robin.
    """
    spark = texts.sparkSession
    seed_schema = StructType.fromDDL(schema)
    bucket_schema = to_arrow_schema(seed_schema).append(
        pa.field("is_common", pa.bool_())
    )
    output_schema = (
        StructType.fromDDL(f"{schema}, {_SOURCE}") if traced else seed_schema
    )
    n_bytes = (
        aggregate(texts, n_bytes="coalesce(sum(octet_length(text)), 0)").first().n_bytes
    )
    n_buckets = max(MIN_BUCKETS, n_bytes // TEXT_BYTES_PER_BUCKET)

    def partition_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for rows in text_slices(batch["text"], SEEDING_WEIGHT):
                seed_lists = extract_seeds(batch["text"][rows])
                doc_ids = batch["doc_id"][rows].take(seed_lists.value_parent_indices())
                buffer.append(
                    pa.table(
                        [doc_ids, *seed_lists.flatten().flatten()], seed_schema.names
                    )
                )
                if (n_buffered := n_buffered + len(doc_ids)) >= SEEDS_PER_BATCH:
                    yield _serialize_buckets(
                        _bucket_seeds(pa.concat_tables(buffer), n_buckets)
                    )
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield _serialize_buckets(_bucket_seeds(pa.concat_tables(buffer), n_buckets))
        release_memory()

    def find_repeats(bucket: pa.Table) -> pa.Table:
        release_memory()
        return _find_repeats_in_bucket(
            _deserialize_bucket(bucket, bucket_schema)
        ).select(output_schema.names)

    limit_arrow_batch_size(spark)
    block_ddl = ", ".join(f"{name} binary" for name in bucket_schema.names)
    # Sort so that bucket assignment is deterministic across task retries.
    sorted_texts = texts.selectExpr(
        "doc_id", f"{SAFE_TEXT} AS text"
    ).sortWithinPartitions("doc_id")
    buckets = sorted_texts.mapInArrow(partition_seeds, f"bucket int, {block_ddl}")
    return buckets.groupBy("bucket").applyInArrow(find_repeats, output_schema)


def with_word_hashes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `marks`: one-byte hashes of the `n_words` words from word `start` of document `owner`.

    The column is null for segments longer than `MAX_MARKED_WORDS`.
    """
    hashed_texts = texts.withColumn("marks", text_column(lambda: _hash_words, "binary"))
    exploded = with_columns(
        hashed_texts, block=f"explode(sequence(0L, length(marks) div {BLOCK_WORDS}))"
    )
    block_expr = f"substring(marks, int(block * {BLOCK_WORDS}) + 1, {BLOCK_WORDS + MAX_MARKED_WORDS})"
    blocks = exploded.selectExpr("doc_id AS owner", "block", f"{block_expr} AS marks")
    keyed_segments = with_columns(segments, block=f"start div {BLOCK_WORDS}")
    joined = salted_join(keyed_segments, blocks, ["owner", "block"], strategy="merge")
    segment_expr = f"substring(marks, start % {BLOCK_WORDS} + 1, n_words)"
    return with_columns(
        joined, marks=f"IF(n_words <= {MAX_MARKED_WORDS}, {segment_expr}, NULL)"
    ).drop("block")


def may_align(
    hashes: bytes | None, source_hashes: bytes | None, n_words: int, identity: float
) -> bool:
    """Return False only if no alignment of the two segments has `n_words` on its longer side.

    An alignment has at most `1 / identity - 1` edits per word, and each edit breaks at most two
    word bigrams. Equal words have equal hashes, so every unbroken bigram is counted here.
    """
    if hashes is None or source_hashes is None:
        return True
    n_shared = sum(map(set(pairwise(source_hashes)).__contains__, pairwise(hashes)))
    return n_shared >= _min_shared_bigrams(n_words, identity)


def may_align_batch(
    hashes: pa.Array, source_hashes: pa.Array, n_words: int, identity: float
) -> np.ndarray:
    """Vectorized version of `may_align` for two Arrow columns."""
    (bigrams, rows), (source_bigrams, source_rows) = _encode_hash_bigrams(
        hashes
    ), _encode_hash_bigrams(source_hashes)
    boundaries = np.arange(
        0, len(hashes) + _STRETCHES_PER_TABLE, _STRETCHES_PER_TABLE, dtype=np.int32
    )
    ranges, source_ranges = (
        pairwise(np.searchsorted(x, boundaries)) for x in (rows, source_rows)
    )
    in_source = np.zeros(_STRETCHES_PER_TABLE << 16, bool)
    is_shared = np.zeros(len(bigrams), bool)
    for (start, end), (source_start, source_end) in zip(ranges, source_ranges):
        source_slots = source_bigrams[source_start:source_end]
        in_source[source_slots] = True
        is_shared[start:end] = in_source[bigrams[start:end]]
        in_source[source_slots] = False
    n_shared = np.bincount(rows[is_shared], minlength=len(hashes))
    has_null = pc.or_(hashes.is_null(), source_hashes.is_null()).to_numpy(
        zero_copy_only=False
    )
    return has_null | (n_shared >= _min_shared_bigrams(n_words, identity))


def _min_shared_bigrams(n_words: int, identity: float) -> int:
    return int((3 - 2 / identity) * n_words) - 1


def _encode_hash_bigrams(hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lookup table index and input row index of each word-hash bigram."""
    data, offsets = to_byte_buffers(hashes)
    rows = np.repeat(np.arange(len(hashes), dtype=np.int32), np.diff(offsets))
    slots = ((rows[1:] % _STRETCHES_PER_TABLE) << 8 | data[:-1]) << 8 | data[1:]
    is_same_row = rows[:-1] == rows[1:]
    return slots[is_same_row], rows[1:][is_same_row]


def _bucket_seeds(seeds: pa.Table, n_buckets: int) -> pa.RecordBatch:
    columns = {name: seeds[name].to_numpy() for name in seeds.column_names}
    keys = columns["seed"]
    is_common = np.zeros(len(seeds), bool)
    slots = keys & ((4 << len(keys).bit_length()) - 1)
    hot_candidates = np.flatnonzero(np.bincount(slots)[slots] > 2)
    order = hot_candidates[np.argsort(keys[hot_candidates], kind="stable")]
    sorted_keys = keys[order]
    is_common[order[2:]] = sorted_keys[2:] == sorted_keys[:-2]
    buckets = np.where(is_common, np.cumsum(is_common), keys) % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bucket_sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(bucket_sizes).astype(np.int32)
    offsets = lengths_to_offsets(bucket_sizes[nonempty_buckets]).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in (columns | {"is_common": is_common}).items()
    }
    return pa.record_batch({"bucket": nonempty_buckets} | list_columns)


def _serialize_buckets(buckets: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize list columns to binary so Spark copies them in bulk rather than per element."""
    columns = {"bucket": buckets["bucket"]}
    for name in buckets.schema.names[1:]:
        values = buckets[name].values.to_numpy(zero_copy_only=False)
        offsets = buckets[name].offsets.to_numpy() * np.int64(values.itemsize)
        columns[name] = from_byte_buffers(values, offsets, pa.large_binary()).cast(
            pa.binary()
        )
    return pa.record_batch(columns)


def _deserialize_bucket(bucket: pa.Table, schema: pa.Schema) -> dict[str, np.ndarray]:
    def decode_column(field: pa.Field) -> np.ndarray:
        data = np.concatenate(
            [to_byte_buffers(chunk)[0] for chunk in bucket[field.name].chunks]
        )
        return data.view(field.type.to_pandas_dtype())

    return {field.name: decode_column(field) for field in schema}


def _find_repeats_in_bucket(seeds: dict[str, np.ndarray]) -> pa.Table:
    """Return a bucket's duplicate seeds with their first occurrence, plus all `is_common` rows."""
    hashed_rows = np.flatnonzero(~seeds["is_common"])
    common_rows = np.flatnonzero(seeds["is_common"])
    hashed_rows = hashed_rows[np.argsort(seeds["seed"][hashed_rows])]
    counts = np.diff(run_starts(seeds["seed"][hashed_rows]), append=len(hashed_rows))
    hashed_rows = hashed_rows[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    starts = lengths_to_offsets(counts)[:-1]
    doc_ids = seeds["doc_id"][hashed_rows]
    positions = seeds["position"][hashed_rows]
    source_doc_ids = np.minimum.reduceat(doc_ids, starts).repeat(counts)
    positions[doc_ids != source_doc_ids] = np.iinfo(positions.dtype).max
    source_positions = np.minimum.reduceat(positions, starts).repeat(counts)

    output_rows = np.append(hashed_rows, common_rows)
    columns = {name: values[output_rows] for name, values in seeds.items()}
    for name, values in (
        ("source_doc_id", source_doc_ids),
        ("source_position", source_positions),
    ):
        columns[name] = pa.array(
            np.pad(values, (0, len(common_rows))), mask=columns["is_common"]
        )
    return pa.table(columns)


def _hash_words(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffers(texts)
    is_whitespace = is_space(data)
    can_start_word = np.append(True, is_whitespace)
    can_start_word[offsets] = True
    starts = np.flatnonzero(can_start_word[:-1] & ~is_whitespace)
    hashes = np.add.reduceat(_BYTE_HASHES[data], starts, dtype=np.uint8)
    return from_byte_buffers(
        hashes, np.searchsorted(starts, offsets), pa.large_binary()
    ).cast(pa.binary())
