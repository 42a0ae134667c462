"""Write a corpus as shards of raw token ids with a perfect-hash index, and read it by key.

See `token_files` for the format. Executors read and write the files directly, so the folder must
be on a shared file system that Arrow can open.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peerrank.files import HadoopPath
from peerrank.functions.sql import aggregate, with_columns
from peerrank.llm.batches import (
    SAFE_TEXT,
    limit_arrow_batch_size,
    lengths_to_offsets,
    cache_per_worker,
    release_memory,
    slices_by_size,
    text_slices,
)
from peerrank.llm.byte_bpe import ChunkEncoder, is_byte_level
from peerrank.llm.chunks import ChunkCache, read_tokenizer
from peerrank.llm.token_files import (
    MANIFEST_FILE,
    SLOT_DTYPE,
    TokenCorpusReader,
    create_unique_file,
    write_index,
)
from peerrank.runtime import collect_bounded, small_table

MAX_SHARDS = 1_000_000

# SQL equivalent of `format_key`.
_KEY_EXPR = "concat(coalesce(string(doc_id), ''), '/', copy)"
_RECORD_SCHEMA = (
    "doc_id bigint, copy bigint, shard int, offset bigint, n_tokens int, file string"
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to `folder` in `doc_id` order.

    The folder must not exist. `shards` defaults to the number of shuffle partitions. Texts are
    shuffled once and tokenized by the task that writes them.

    Texts are encoded without truncation or special tokens; a null or empty text yields only
    `end_id`. Every row is written. Null ids sort first, and rows with a duplicate id are written
    consecutively as copies 0, 1 and so on. Empty input produces a corpus with no keys.
    """
    spark = docs.sparkSession
    if HadoopPath(spark, folder).exists():
        raise FileExistsError(folder)
    uri = HadoopPath(spark, folder).uri()
    tokenizer_json = read_tokenizer(tokenizer_path)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    # The last two keys break ties between duplicate ids and let a hot id span several shards.
    sort_keys = ("doc_id", "text_hash", "origin")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "spark_partition_id() AS origin",
        "text",
    )
    partitioned_df = texts.repartitionByRange(
        *((shards, *sort_keys) if shards else sort_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).selectExpr(
        "doc_id", f"{SAFE_TEXT} AS text"
    )
    encoder = cache_per_worker(spark, partial(Encoder, tokenizer_json, id_type, end_id))
    write_partition = partial(_write_shard, folder=uri, encoder=encoder)
    limit_arrow_batch_size(spark)
    sorted_df.mapInArrow(write_partition, _RECORD_SCHEMA).write.parquet(
        f"{folder}/catalog"
    )

    summaries = _collect_shard_summaries(spark, folder)
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": _build_shard_entries(summaries),
    }
    catalog_df = _read_catalog(spark, folder, manifest)
    manifest["indexes"] = _write_indexes(catalog_df, uri, len(summaries) or 1)
    HadoopPath(spark, f"{folder}/{MANIFEST_FILE}").create_text(json.dumps(manifest))


def read_token_shards(
    spark: SparkSession, folder: str, keys: DataFrame | None = None
) -> DataFrame:
    """Look up `keys` (`doc_id`, `copy`) through the index, or read all documents if omitted.

    Returns `doc_id`, `copy`, the shard `file`, `offset` within the shard and `start` within the
    corpus (both in tokens), `n_tokens`, and `ids` as little-endian unsigned 32-bit integers.
    Unknown keys are dropped.
    """
    uri = HadoopPath(spark, folder).uri()
    manifest = json.loads(HadoopPath(spark, f"{folder}/{MANIFEST_FILE}").read_text())
    keys = (
        _read_catalog(spark, folder, manifest)
        if keys is None
        else keys.dropna(subset="copy")
    )
    keys = keys.selectExpr("bigint(doc_id) AS doc_id", "bigint(copy) AS copy")
    requested_df = _with_index_partition(keys, len(manifest["indexes"]))
    locations_df = (
        requested_df.repartitionById(
            len(manifest["indexes"]), F.col("part").cast("int")
        )
        .sortWithinPartitions("part")
        .mapInArrow(
            partial(_lookup_keys, folder=uri),
            "doc_id bigint, copy bigint, offset bigint, n_tokens int, shard int",
        )
    )
    return (
        locations_df.repartitionById(len(manifest["shards"]) or 1, "shard")
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            partial(_fetch_tokens, folder=uri),
            "doc_id bigint, copy bigint, file string, offset bigint, start bigint, "
            "n_tokens bigint, ids binary",
        )
    )


class Encoder:
    """Encodes batches of texts as token ids with the `tokenizers` library.

    A byte-level tokenizer never merges across `split_chunks` boundaries, so chunks are cached and
    only cache misses are tokenized. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str, id_type: str, end_id: int) -> None:
        use_chunk_cache = is_byte_level(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(id_type)
        self._end_id = end_id
        encode_chunks = ChunkEncoder(self._tokenizer, self._id_type)
        self._cache = (
            ChunkCache(encode_chunks, 12 * self._id_type.itemsize)
            if use_chunk_cache
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with the end id after each text, and per-text counts."""
        if self._cache:
            data, offsets = self._cache(texts)
            token_ids = data.view(self._id_type)
            offsets = offsets // self._id_type.itemsize
        else:
            encode = partial(self._tokenizer.encode, add_special_tokens=False)
            ids_per_text = [
                np.array(encode(text).ids, self._id_type) for text in texts.to_pylist()
            ]
            token_ids = np.concatenate(ids_per_text)
            offsets = lengths_to_offsets(list(map(len, ids_per_text)))
        return np.insert(token_ids, offsets[1:], self._end_id), np.diff(offsets) + 1


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Callable[[], Encoder]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encode = encoder()
    shard_id = TaskContext.get().partitionId()
    file_name, file = create_unique_file(folder, f"tokens-{shard_id:05}", "bin")
    tokens_written, previous_id, copy = 0, None, -1
    with file:
        for batch in chain([first_batch], batches):
            for row_slice in text_slices(batch["text"]):
                doc_ids, (token_ids, lengths) = batch["doc_id"][row_slice], encode(
                    batch["text"][row_slice]
                )
                file.write(token_ids.tobytes())
                copy_numbers = []
                for doc_id in doc_ids.to_pylist():
                    previous_id, copy = doc_id, copy + 1 if doc_id == previous_id else 0
                    copy_numbers.append(copy)
                records = {
                    "doc_id": doc_ids,
                    "copy": copy_numbers,
                    "shard": np.full(len(copy_numbers), shard_id, np.int32),
                    "offset": tokens_written + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths.astype(np.int32),
                    "file": pa.repeat(file_name, len(copy_numbers)),
                }
                tokens_written += len(token_ids)
                yield pa.record_batch(records)
    release_memory()


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_RECORD_SCHEMA).parquet(f"{folder}/catalog")


def _collect_shard_summaries(spark: SparkSession, folder: str) -> list[Row]:
    summaries_df = aggregate(
        _read_records(spark, folder),
        ["shard", "file"],
        n_tokens="sum(n_tokens)",
        first_id="min_by(doc_id, offset)",
        last_id="max_by(doc_id, offset)",
        last_copy="max_by(copy, offset)",
    )
    return sorted(
        collect_bounded(summaries_df, MAX_SHARDS, "shards"), key=lambda row: row.shard
    )


def _build_shard_entries(summaries: list[Row]) -> list[dict | None]:
    """Build each shard's manifest entry: its file, global token offset, first `doc_id`, and the
    number of copies of that id in earlier shards."""
    entries = []
    start = 0
    previous_id = None
    previous_copies = 0
    for summary in summaries:
        copy_offset = previous_copies if summary.first_id == previous_id else 0
        entries += [None] * (summary.shard - len(entries))
        entries.append(
            {
                "file": summary.file,
                "start": start,
                "first_id": summary.first_id,
                "carried": copy_offset,
            }
        )
        start += summary.n_tokens
        previous_id = summary.last_id
        previous_copies = (
            summary.last_copy
            + 1
            + (copy_offset if summary.last_id == summary.first_id else 0)
        )
    return entries


def _read_catalog(spark: SparkSession, folder: str, manifest: dict) -> DataFrame:
    """Read the catalog, converting per-shard `copy` numbers to corpus-wide ones."""
    copy_offsets = [
        (shard_id, entry["first_id"], entry["carried"])
        for shard_id, entry in enumerate(manifest["shards"])
        if entry and entry["carried"]
    ]
    copy_offsets_df = small_table(
        spark, copy_offsets, "shard int, first_id bigint, carried bigint"
    )
    records_df = _read_records(spark, folder).join(
        F.broadcast(copy_offsets_df), "shard", "left"
    )
    return with_columns(
        records_df, copy="copy + IF(doc_id <=> first_id, coalesce(carried, 0), 0)"
    )


def _write_indexes(
    catalog_df: DataFrame, folder: str, n_partitions: int
) -> list[str | None]:
    def write_partition(records: pa.Table) -> pa.Table:
        partition_id = records["part"][0].as_py()
        return pa.table(
            {
                "part": [partition_id],
                "file": [write_index(folder, partition_id, records)],
            }
        )

    keyed_df = _with_index_partition(catalog_df, n_partitions).select(
        "part", "key", *SLOT_DTYPE.names[1:]
    )
    files_df = keyed_df.groupBy("part").applyInArrow(
        write_partition, "part bigint, file string"
    )
    return list(map(dict(files_df.collect()).get, range(n_partitions)))


def _with_index_partition(keys: DataFrame, n_partitions: int) -> DataFrame:
    return with_columns(
        keys, key=_KEY_EXPR, part=f"crc32(binary({_KEY_EXPR})) % {n_partitions}"
    )


def _lookup_keys(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    reader = TokenCorpusReader(folder)
    for partition_id, keys in _iter_runs(batches, "part"):
        is_found, slots = reader.locate(partition_id, keys["key"].to_pylist())
        matches = keys.select(["doc_id", "copy"]).filter(is_found)
        for field in SLOT_DTYPE.names[1:]:
            matches = matches.append_column(
                field, pa.array(np.ascontiguousarray(slots[field]))
            )
        yield matches


def _fetch_tokens(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    reader = TokenCorpusReader(folder)
    for shard_id, locations in _iter_runs(batches, "shard"):
        entry = reader.shards[shard_id]
        with reader.open_shard(shard_id) as file:
            for row_slice in slices_by_size(
                4 * lengths_to_offsets(locations["n_tokens"].to_numpy())
            ):
                offsets, lengths = (
                    locations[name][row_slice].to_pylist()
                    for name in ("offset", "n_tokens")
                )
                ids_per_doc = map(partial(reader.read_ids, file), offsets, lengths)
                records = {
                    "doc_id": locations["doc_id"][row_slice],
                    "copy": locations["copy"][row_slice],
                    "file": pa.repeat(f"{folder}/{entry['file']}", len(offsets)),
                    "offset": offsets,
                    "start": np.add(offsets, entry["start"]),
                    "n_tokens": lengths,
                    "ids": [
                        token_ids.astype("<u4").tobytes() for token_ids in ids_per_doc
                    ],
                }
                yield pa.record_batch(records)


def _iter_runs(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (value, rows) for each run of consecutive equal `column` values within a batch."""
    for batch in batches:
        start = 0
        for value, run in groupby(batch[column].to_pylist()):
            length = len(list(run))
            yield value, batch.slice(start, length)
            start += length
