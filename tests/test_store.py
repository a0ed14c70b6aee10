"""Tests for TableStore atomic commits, snapshot isolation, compaction and retention."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from cabinpulse.sources.partitions import upsert
from cabinpulse.sources.store import TableStore
from tests.helpers import SimulatedCrash, assert_rows, make_df, stop


def pairs(spark, *rows):
    return make_df(spark, rows, "key string, value int")


def list_data_folders(store, table):
    return sorted(Path(store.root.uri, table).iterdir())


def test_crash_during_commit_leaves_tables_unchanged(spark, store):
    with store.commit() as commit:
        commit.append("a", pairs(spark, ("x", 1)))
        commit.notes["step"] = 1
    with pytest.raises(SimulatedCrash), store.commit() as commit:
        commit.replace("a", pairs(spark, ("y", 2)))
        commit.append("b", pairs(spark, ("y", 2)))
        commit.notes["step"] = 2
        stop()

    snapshot = store.snapshot()
    assert_rows(snapshot.read("a"), [("x", 1)])
    assert (snapshot.get("b"), snapshot.notes) == (None, {"step": 1})
    with store.commit() as commit:
        commit.append("a", pairs(spark, ("z", 3)))
    assert_rows(store.read("a"), [("x", 1), ("z", 3)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    with store.commit() as commit:
        commit.replace("a", pairs(spark, ("x", 1)))
    snapshot_df = store.read("a")
    with store.commit() as commit:
        commit.replace("a", pairs(spark, ("y", 2)))
    assert_rows(snapshot_df, [("x", 1)])
    assert_rows(store.read("a"), [("y", 2)])


def test_upserts_rewrite_only_affected_partitions_and_appends_are_compacted(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path), merge_after=3, retention_seconds=0)
    expected, untouched_partition_files = {}, set()
    for value, keys in enumerate(
        [["a", None, "z"], ["b"], [None], ["c", "a"], [], ["b"], [""]]
    ):
        expected |= dict.fromkeys(keys, value)
        with store.commit() as commit:
            partition_expr = when(col("key") == "z", "last").otherwise("others")
            upsert(
                commit,
                "keyed",
                pairs(spark, *[(key, value) for key in keys]),
                ["key"],
                partition_expr,
            )
            commit.append("log", pairs(spark, ("same", value)))
        assert_rows(store.read("keyed"), expected.items())
        untouched_partition_files.update(
            store.snapshot().read("keyed", ["last"]).inputFiles()
        )
    assert_rows(store.read("log"), [("same", value) for value in range(7)])
    assert len(untouched_partition_files) == 1
    assert len(list_data_folders(store, "keyed")) <= 3
    assert len(list_data_folders(store, "log")) <= 3


def test_retention_deletes_only_folders_from_current_run(spark, tmp_path):
    def run_commits(*values):
        store = TableStore(spark, str(tmp_path), retention_seconds=0)
        for value in values:
            with store.commit() as commit:
                commit.replace("a", pairs(spark, ("x", value)))
        return list_data_folders(store, "a")

    [first_run_folder] = run_commits(1, 2)
    remaining_folders = run_commits(3, 4, 5)
    assert len(remaining_folders) == 2
    assert first_run_folder in remaining_folders


def test_second_commit_fails_on_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.append("a", pairs(spark, ("slow", 1)))
        with TableStore(spark, store.root.uri).commit() as fast_commit:
            fast_commit.append("a", pairs(spark, ("fast", 1)))
    assert_rows(store.read("a"), [("fast", 1)])


def test_schema_mismatch_and_missing_table_raise_errors(spark, store):
    with store.commit() as commit:
        commit.append("a", pairs(spark, ("x", 1)))
    with pytest.raises(
        ValueError, match="struct<key:string,value:int>"
    ), store.commit() as commit:
        commit.append("a", spark.range(1))
    with pytest.raises(LookupError, match="no table 'b'"):
        store.read("b")
