"""Versioned Parquet tables under one root directory, with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete. Here every write
goes to a new directory, and a small numbered commit file, written last, lists the directories that
make up the table:

    <root>/<table>/commit-00000002.json
    <root>/<table>/00000002-<id>/part-....parquet

Readers use the latest commit, so they see a complete snapshot and never a partial write. Nothing
is ever deleted; `live_folders` tells a retention job what to keep. Each table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerrank.files import HadoopPath
from peerrank.functions.sql import with_columns
from peerrank.runtime import collect_bounded, empty_table

MAX_PARTITIONS = 1_000_000

_PARTITION_COLUMN = "table_partition"
_UNPARTITIONED_LABEL = ""


class MissingTableError(LookupError):
    """Raised when a required table has no committed version."""


@dataclass(frozen=True)
class _Commit:
    """A table snapshot listing each partition's directories, relative to the table root."""

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)

    def followed_by(self, folders: dict[str, list[str]]) -> _Commit:
        return _Commit(self.version + 1, self.schema, self.partition_by, folders)


class TableStore:
    """Versioned storage for tables, models and reports under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def version(self, name: str) -> int:
        """Return the table's latest committed version, or 0 if it does not exist."""
        return self._latest(name).version

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.version(name) > 0

    def live_folders(self, name: str) -> list[str]:
        """Return the directories in the table's current snapshot. All others are obsolete."""
        commit = self._require(name)
        return self._paths(name, commit, commit.folders)

    def partitions(self, name: str) -> list[str]:
        """Return the table's sorted partition labels."""
        return sorted(self._require(name).folders)

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame.

        If `like` is given, prune the scan to the partitions that its rows map to.
        """
        commit = self._require(name)
        labels = (
            commit.folders
            if like is None
            else _collect_partition_labels(like, commit.partition_by)
        )
        return self._scan(name, commit, labels)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot.

        `partition_by` is a SQL expression over the table's key that yields a short, path-safe
        label. It is saved in the commit, so later appends and merges use the same partitioning.
        `audit` validates the written rows before the commit; if it raises, the previous version
        stays current. Set `arranged` to skip the shuffle if each task already holds few partitions.
        """
        version = self.version(name) + 1
        folders = self._write(name, version, rows, partition_by, arranged)
        commit = _Commit(version, rows.schema.jsonValue(), partition_by, folders)
        if audit is not None:
            audit(self._scan(name, commit, folders))
        return self._commit(name, commit)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` without rewriting any files and return the table, creating it if needed."""
        current = self._latest(name)
        if not current.version:
            return self.replace(name, rows)
        rows = rows.to(self._scan(name, current, []).schema)
        folders = dict(current.folders)
        for label, new_folders in self._write(
            name, current.version + 1, rows, current.partition_by
        ).items():
            folders[label] = folders.get(label, []) + new_folders
        return self._commit(name, current.followed_by(folders))

    def merge(
        self,
        name: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_by: str,
        touched: DataFrame | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Rewrite only the partitions affected by `updates_df` and return the table.

        Their new content is `merge_fn(existing rows of those partitions, updates_df)`. If rows may
        also be deleted, pass the keys of all affected rows as `touched`. `partition_by` applies
        only when creating the table. See `replace` for `arranged`.
        """
        current = self._latest(name)
        if not current.version:
            initial_df = merge_fn(updates_df.limit(0), updates_df)
            return self.replace(name, initial_df, partition_by, arranged=arranged)
        labels = _collect_partition_labels(
            updates_df if touched is None else touched, current.partition_by
        )
        if not labels:
            return self._scan(name, current, current.folders)
        merged_df = merge_fn(self._scan(name, current, labels), updates_df)
        folders = {
            label: paths
            for label, paths in current.folders.items()
            if label not in labels
        }
        folders |= self._write(
            name, current.version + 1, merged_df, current.partition_by, arranged
        )
        return self._commit(name, current.followed_by(folders))

    def replace_keys(
        self, name: str, rows: DataFrame, keys_df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Delete existing rows that match `keys_df`, insert `rows` and return the table."""

        def delete_and_insert(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            return updates_df.unionByName(
                existing_df.join(keys_df, keys_df.columns, "left_anti")
            )

        return self.merge(name, rows, delete_and_insert, partition_by, touched=keys_df)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a model or report to a new path with `write_fn`, commit it and return the path."""
        version = self.version(name) + 1
        folder = _new_version_dir(version)
        write_fn(f"{self.root}/{name}/{folder}")
        self._record(name, _Commit(version, folders={_UNPARTITIONED_LABEL: [folder]}))
        return f"{self.root}/{name}/{folder}"

    def location(self, name: str) -> str:
        """Return the path to the current version of a published model or report."""
        return self.live_folders(name)[0]

    def write_text(self, name: str, text: str) -> str:
        """Publish a small text file, such as `backtest_report.txt`, and return its path."""
        folder = self.publish(
            name,
            lambda path: HadoopPath(self.spark, f"{path}/{name}").create_text(text),
        )
        return f"{folder}/{name}"

    def read_text(self, name: str) -> str:
        """Read the current version of a file published by `write_text`."""
        return HadoopPath(self.spark, f"{self.location(name)}/{name}").read_text()

    def _latest(self, name: str) -> _Commit:
        commit_path = HadoopPath(
            self.spark, f"{self.root}/{name}/commit-*.json"
        ).last_match()
        if commit_path is None:
            return _Commit()
        return _Commit(**json.loads(HadoopPath(self.spark, commit_path).read_text()))

    def _require(self, name: str) -> _Commit:
        commit = self._latest(name)
        if not commit.version:
            raise MissingTableError(f"no finished table '{name}' under {self.root}")
        return commit

    def _record(self, name: str, commit: _Commit) -> None:
        path = f"{self.root}/{name}/commit-{commit.version:08d}.json"
        HadoopPath(self.spark, path).create_text(json.dumps(asdict(commit)))

    def _commit(self, name: str, commit: _Commit) -> DataFrame:
        self._record(name, commit)
        return self._scan(name, commit, commit.folders)

    def _paths(self, name: str, commit: _Commit, labels: Iterable[str]) -> list[str]:
        return [
            f"{self.root}/{name}/{folder}"
            for label in sorted(labels)
            for folder in commit.folders.get(label, [])
        ]

    def _scan(self, name: str, commit: _Commit, labels: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).toNullable()
        paths = self._paths(name, commit, labels)
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _write(
        self,
        name: str,
        version: int,
        rows: DataFrame,
        partition_by: str | None,
        arranged: bool = False,
    ) -> dict[str, list[str]]:
        folder = _new_version_dir(version)
        path = f"{self.root}/{name}/{folder}"
        if partition_by is None:
            rows.write.option("compression", "zstd").parquet(path)
            return {_UNPARTITIONED_LABEL: [folder]}
        output_df = with_columns(rows, **{_PARTITION_COLUMN: f"string({partition_by})"})
        if not arranged:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.option("compression", "zstd").partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        prefix = f"{_PARTITION_COLUMN}="
        return {
            child.removeprefix(prefix): [f"{folder}/{child}"]
            for child in HadoopPath(self.spark, path).child_names()
            if child.startswith(prefix)
        }


def hash_bucket_expr(spark: SparkSession, column: str, per_core: float = 0.25) -> str:
    """Build a hash bucket expression sized to the parallelism of the cluster creating the table."""
    n_buckets = max(2, int(per_core * spark.sparkContext.defaultParallelism))
    return f"pmod(xxhash64({column}), {n_buckets})"


def _collect_partition_labels(rows: DataFrame, partition_by: str | None) -> set[str]:
    if partition_by is None:
        return {_UNPARTITIONED_LABEL}
    labels_df = rows.selectExpr(f"string({partition_by})").distinct()
    return {
        label
        for (label,) in collect_bounded(labels_df, MAX_PARTITIONS, "table partitions")
    }


def _new_version_dir(version: int) -> str:
    return f"{version:08d}-{uuid.uuid4().hex[:12]}"
