import os
from datetime import date
from pathlib import Path

import pytest

from peerrank import runtime
from peerrank.files import HadoopPath
from peerrank.sources.store import MissingTableError
from tests.helpers import collect_sorted_rows

KEY_VALUE_SCHEMA = "key int, value string"


def inject_task_failure(df):
    return df.selectExpr("key", "IF(key > 0, raise_error('task lost'), value) AS value")


def list_files(folder):
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def test_missing_table_error_includes_table_name(store):
    assert not store.has("prices")
    with pytest.raises(MissingTableError, match="'prices'"):
        store.read("prices")


def test_replace_preserves_previous_snapshot_and_files(store, table):
    original_df = store.replace("t", table([(1, "old")], KEY_VALUE_SCHEMA))
    files_before = list_files(store.root)
    store.replace("t", table([(2, "new")], KEY_VALUE_SCHEMA))
    assert (collect_sorted_rows(original_df), collect_sorted_rows(store.read("t"))) == (
        [(1, "old")],
        [(2, "new")],
    )
    assert files_before < list_files(store.root)


def test_append_matches_columns_by_name(store, table):
    store.append("t", table([(1, "a")], KEY_VALUE_SCHEMA))
    store.append("t", table([("b", 2)], "value string, key int"))
    assert collect_sorted_rows(store.read("t")) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("layout", [None, "key % 2"])
def test_empty_table_preserves_schema(store, table, layout):
    store.replace("t", table([], KEY_VALUE_SCHEMA), layout)
    assert (store.read("t").dtypes, store.read("t").count()) == (
        table([], KEY_VALUE_SCHEMA).dtypes,
        0,
    )
    assert collect_sorted_rows(
        store.append("t", table([(1, "a")], KEY_VALUE_SCHEMA))
    ) == [(1, "a")]


def test_failed_write_is_not_committed(store, table):
    df = table([(0, "a"), (1, "b")], KEY_VALUE_SCHEMA).repartition(2)
    with pytest.raises(Exception, match="task lost"):
        store.replace("t", inject_task_failure(df))
    assert not store.has("t")
    store.replace("t", df, "key")
    with pytest.raises(Exception, match="task lost"):
        store.merge(
            "t",
            df,
            lambda stored_df, updates_df: inject_task_failure(updates_df),
            "key",
        )
    assert collect_sorted_rows(store.read("t")) == collect_sorted_rows(df)


def test_failed_audit_keeps_previous_version(store, table):
    def failing_audit(written_df):
        raise ValueError(f"saw {written_df.count()} rows")

    store.replace("t", table([(1, "good")], KEY_VALUE_SCHEMA))
    with pytest.raises(ValueError, match="saw 0 rows"):
        store.replace("t", table([], KEY_VALUE_SCHEMA), audit=failing_audit)
    assert collect_sorted_rows(store.read("t")) == [(1, "good")]


def test_replace_keys_rewrites_only_affected_partitions(store, table):
    store.replace(
        "t",
        table([(1, "a"), (4, "b"), (2, "c"), (3, "d")], KEY_VALUE_SCHEMA),
        "key % 3",
    )
    partitions_before = set(store.live_folders("t"))
    keys_df = table([(1,), (2,)], "key int")
    merged_df = store.replace_keys(
        "t", table([(1, "A")], KEY_VALUE_SCHEMA), keys_df, "another layout is ignored"
    )
    assert collect_sorted_rows(merged_df) == [(1, "A"), (3, "d"), (4, "b")]
    assert [
        folder[-1] for folder in partitions_before & set(store.live_folders("t"))
    ] == ["0"]
    assert collect_sorted_rows(store.read("t", like=keys_df)) == [(1, "A"), (4, "b")]


def test_empty_merge_creates_no_new_version(store, table):
    store.replace("t", table([(1, "a")], KEY_VALUE_SCHEMA), "key")
    store.replace_keys("t", table([], KEY_VALUE_SCHEMA), table([], "key int"), "key")
    assert store.version("t") == 1


def test_read_text_returns_latest_version(store):
    store.write_text("note.txt", "first")
    path = store.write_text("note.txt", "zweite Fassung ✓")
    assert (
        store.read_text("note.txt")
        == Path(path).read_text("utf-8")
        == "zweite Fassung ✓"
    )


def test_existing_paths_are_not_overwritten(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        HadoopPath(spark, str(tmp_path / "mine.txt")).create_text("other")
    with pytest.raises(FileExistsError), HadoopPath(spark, str(tmp_path)).new_folder():
        pass
    assert (tmp_path / "mine.txt").read_text() == "keep"


def test_materialize_uses_shared_dir_and_staged_files_are_deleted(spark):
    shared_dir = runtime.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in runtime.materialize(spark.range(3)).inputFiles()
    )
    with runtime.staged(spark.range(3), spark) as staged_df:
        files = [path.removeprefix("file://") for path in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(map(os.path.exists, files))
    assert not any(map(os.path.exists, files))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(3).count, spark.range(2).count
    ) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 2 codes"):
        runtime.collect_bounded(spark.range(3), 2, "codes")
