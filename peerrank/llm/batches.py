"""Apply Python functions to Arrow batches, in slices sized independently of the session config."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise, starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays take about 20x the memory of the input text.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Text passed to Python: nulls become empty strings and invalid UTF-8 is replaced.
SAFE_TEXT = "make_valid_utf8(coalesce(text, ''))"

BatchFastPath = Callable[[pa.RecordBatch], tuple[list, pa.RecordBatch]]

_VARIABLE_WIDTH_TYPES = (pa.string(), pa.binary())


def text_column(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    weight: int = 1,
) -> Column:
    """Compute a column by applying an Arrow UDF to slices of `text`.

    `make_transform` runs once per Python worker and returns the function applied to each slice.
    See `text_slices` for `weight`.
    """
    spark = SparkSession.active()
    get_transform = cache_per_worker(spark, make_transform)

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, weight):
                yield get_transform()(texts[row_slice])
        release_memory()

    limit_arrow_batch_size(spark)
    return F.arrow_udf(transform_batches, return_type)(F.expr(SAFE_TEXT))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Any]
) -> Callable[[], Any]:
    """Return a getter that lazily calls `factory` once per Python worker and caches the result.

    The cache is a broadcast variable, which a worker retains only while its tasks use it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Any:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values as arguments and return all the rows it yields."""
    spark_schema = StructType.fromDDL(schema)
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        partial(_flat_map_batches, func, to_arrow_schema(spark_schema), ()),
        spark_schema,
    )


def flat_map_groups(
    df: DataFrame,
    keys: list[str],
    order_by: str,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    *fast_paths: BatchFastPath,
) -> DataFrame:
    """Apply `flat_map` per group, passing its `keys` followed by a list for each other column.

    Lists are sorted ascending by the SQL expression `order_by`. Both it and the keys must be
    non-null integers. With many small groups, `collect_list` sorts all rows twice, whereas this
    needs one radix sort.

    A fast path processes a batch's simple groups in bulk, avoiding conversion to Python objects.
    It returns the output columns for those groups, if any, and the remaining groups.
    """
    spark_schema = StructType.fromDDL(schema)
    map_batches = partial(
        _flat_map_batches, func, to_arrow_schema(spark_schema), fast_paths
    )
    partitioned_df = df.repartition(*keys).withColumns(
        {"_order": F.expr(order_by), "_hash": F.xxhash64(*keys)}
    )
    limit_arrow_batch_size(df.sparkSession)
    return partitioned_df.sortWithinPartitions("_hash").mapInArrow(
        lambda batches: map_batches(
            _group_rows(table, keys) for table in _rebatch_by_hash(batches)
        ),
        spark_schema,
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at twice `SLICE_BYTES` unless the session already sets a limit.

    Spark's default 64 MB batches are buffered several times outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    # NumPy uses the system allocator, which also retains freed pages.
    pa.system_memory_pool().release_unused()


def text_slices(texts: pa.Array, weight: int = 1) -> Iterator[slice]:
    """Split rows into consecutive slices of at most `SLICE_BYTES`, excluding each one's last text.

    `weight` scales the byte count for operations with proportionally larger intermediate arrays.
    """
    return slices_by_size(weight * to_byte_buffers(texts)[1])


def slices_by_size(offsets: np.ndarray) -> Iterator[slice]:
    """Slice arbitrary rows as `text_slices` does, given their byte offsets."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a `large_string` or `large_binary` array. This is the inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build one list of structs per row by splitting flat field arrays at `offsets`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate every `range(start, end)` into a single array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def _flat_map_batches(
    func: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
    fast_paths: tuple[BatchFastPath, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    var_width_indices = [
        i
        for i, data_type in enumerate(schema.types)
        if data_type in _VARIABLE_WIDTH_TYPES
    ]
    rows, estimated_bytes = [], 0
    for batch in batches:
        for fast_path in fast_paths:
            output_columns, batch = fast_path(batch)
            if output_columns:
                yield pa.record_batch(output_columns, schema=schema)
        for row in chain.from_iterable(starmap(func, _row_values(batch))):
            rows.append(row)
            estimated_bytes += 64
            for i in var_width_indices:
                estimated_bytes += len(row[i] or "")
            if estimated_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, estimated_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
    rows.clear()
    release_memory()


def _rebatch_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the input so that consecutive rows with the same `_hash` stay in one table."""
    pending = []
    for batch in filter(len, batches):
        if last_run_start := run_starts(batch["_hash"].to_numpy())[-1]:
            yield pa.Table.from_batches([*pending, batch[:last_run_start]])
            pending = []
        elif pending and pending[-1]["_hash"][0] != batch["_hash"][0]:
            yield pa.Table.from_batches(pending)
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _group_rows(rows: pa.Table, keys: list[str]) -> pa.RecordBatch:
    sort_indices = np.lexsort([rows[name].to_numpy() for name in ("_order", *keys)])
    (rows,) = (
        rows.drop_columns(["_order", "_hash"])
        .take(sort_indices)
        .combine_chunks()
        .to_batches()
    )
    starts = run_starts(*(rows[name].to_numpy() for name in keys))
    offsets = np.append(starts, len(rows)).astype(np.int32)
    value_columns = [name for name in rows.schema.names if name not in keys]
    value_lists = {
        name: pa.ListArray.from_arrays(offsets, rows[name]) for name in value_columns
    }
    return pa.record_batch(
        {name: rows[name].take(starts) for name in keys} | value_lists
    )


def _row_values(batch: pa.RecordBatch) -> Iterator[tuple]:
    rows_per_slice = 1 + len(batch) * SLICE_BYTES // (1 + batch.nbytes)
    for start in range(0, len(batch), rows_per_slice):
        yield from zip(*map(_python_values, batch.slice(start, rows_per_slice).columns))


def _python_values(column: pa.Array) -> list:
    """Convert an array like `to_pylist`, avoiding per-value Arrow scalars where possible."""
    data_type = column.type
    if column.null_count:
        return column.to_pylist()
    if pa.types.is_integer(data_type) or data_type in _VARIABLE_WIDTH_TYPES:
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_list(data_type):
        values = _python_values(column.flatten())
        offsets = column.offsets.to_numpy()
        return [
            values[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    if pa.types.is_struct(data_type) and (names := [field.name for field in data_type]):
        return [
            dict(zip(names, row)) for row in zip(*map(_python_values, column.flatten()))
        ]
    return column.to_pylist()
