"""Session setup, shared scratch storage and helpers that run Spark jobs eagerly."""

from __future__ import annotations

import math
import operator
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerrank.files import HadoopPath

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that adds a shuffle later in the plan.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site costs a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One full run generates far more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Delete this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Maximum rows per group in a single task, and the config key that overrides it.
MAX_GROUP_ROWS = 250_000
MAX_GROUP_ROWS_SETTING = "spark.peerrank.maxGroupRows"
# Number of narrow rows that a task can sort or aggregate without spilling.
ROWS_PER_TASK = 500_000

# Spark's default minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 << 20
# Parsing this much compressed text takes longer than starting a task.
_MIN_BYTES_PER_TASK = 32 << 10
# A daily price takes about 3 bytes on disk, but 30 times that in a task's sort buffer.
_DENSE_SPLIT_BYTES = 8 << 20
_DENSE_FILES_PER_SPLIT = 32

_SCRATCH_ROOTS: dict[str, str] = {}
_SCRATCH_LOCK = threading.Lock()
_SPLIT_REF_COUNTS: Counter[SparkSession] = Counter()
_SPLIT_RESETS: dict[SparkSession, ExitStack] = {}
_SPLIT_LOCK = threading.Lock()


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; spark-submit normally sets `master`."""
    builder = SparkSession.builder.appName("peerrank").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so highly compressed files sort without spilling.

    Contexts may overlap, including across threads. The last to exit restores the session settings.
    """
    with _SPLIT_LOCK:
        if not _SPLIT_REF_COUNTS[spark]:
            max_bytes = (
                spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            )
            split_bytes = min(max_bytes, _DENSE_SPLIT_BYTES)
            settings = {
                "spark.sql.files.maxPartitionBytes": str(split_bytes),
                "spark.sql.files.openCostInBytes": str(
                    split_bytes // _DENSE_FILES_PER_SPLIT
                ),
            }
            _SPLIT_RESETS[spark] = ExitStack()
            _SPLIT_RESETS[spark].enter_context(configured(spark, settings))
        _SPLIT_REF_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _SPLIT_LOCK:
            _SPLIT_REF_COUNTS[spark] -= 1
            if not _SPLIT_REF_COUNTS[spark]:
                del _SPLIT_REF_COUNTS[spark]
                _SPLIT_RESETS.pop(spark).close()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which operators split a group across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS)))


def num_partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, or more if `n_rows` narrow rows need it."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(n_rows / ROWS_PER_TASK))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (`spark.checkpoint.dir`).

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="peerrank-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    with _SCRATCH_LOCK:
        shared_dir = get_shared_dir(spark)
        if shared_dir not in _SCRATCH_ROOTS:
            root = f"{shared_dir}/peerrank-{uuid.uuid4().hex}"
            HadoopPath(spark, root).create_temporary_folder()
            _SCRATCH_ROOTS[shared_dir] = root
    return f"{_SCRATCH_ROOTS[shared_dir]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, label: str = "table", compression: str | None = None
) -> DataFrame:
    """Write `df` to shared scratch storage as Parquet and read it back.

    Unlike a cached DataFrame, the result survives executor loss, has no lineage to re-plan,
    supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(spark, label)
    writer = df.write.option("compression", compression) if compression else df.write
    writer.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def staged(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so long-running streams do not accumulate files.

    The rows are read back through `spark`, which detaches them from the micro-batch session.
    """
    staging_dir = new_scratch_dir(spark, "batch")
    with HadoopPath(spark, staging_dir).new_folder():
        df.write.parquet(f"{staging_dir}/rows", compression="zstd")
        yield spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, truncating lineage but keeping partitions and order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input so that expensive parsing can use the available cores.

    Larger inputs already have enough splits and are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    n_partitions = min(parallelism, input_bytes // _MIN_BYTES_PER_TASK)
    n_splits = 1 + input_bytes // _SMALLEST_SPLIT_BYTES
    return (
        df.repartition(n_partitions, *unique_key)
        if n_partitions >= 2 * n_splits
        else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ValueError if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    On failure, pending jobs are cancelled and the error is raised once running jobs finish.
    """
    thread_targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return list(pool.map(operator.call, thread_targets))


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return small_table(spark, [], schema)


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize the module's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(module)
