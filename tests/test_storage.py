"""Tests for table storage: atomic commits, idempotent replays, expectations, versioning, compaction and scratch data."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from smeltlake import catalog
from smeltlake.maintenance.compaction import compact, find_fragmented_partitions
from smeltlake.operators.expectations import ExpectationError, Rule
from smeltlake.session import create_small_df
from smeltlake.storage.lake import Dataset, Lake, ProtectedTableError
from smeltlake.storage.merge import overwrite_date_partitions, read_matching_rows
from smeltlake.storage.scratch import scratch_scope, get_checkpoint_folder, stash
from smeltlake.storage.table import COMPACT, Batch, Table
from smeltlake.streaming import runner
from tests.support import assert_same_rows, list_data_files

ITEMS = Dataset(
    "silver", "items", "Rows for the tests.", partition_by="day", keys=("id",)
)
ITEM_LOG = Dataset(
    "bronze",
    "item_log",
    "Appended rows for the tests.",
    partition_by="day",
    append_only=True,
)


@pytest.fixture
def items(spark):
    return lambda *rows: create_small_df(spark, rows, "id int, day int")


def upsert(table: Table, updates_df) -> None:
    table.update(read_matching_rows(table, updates_df, table.keys), updates_df)


def test_batch_replay_is_idempotent(lake, items):
    table = lake.table(ITEMS)
    for batch_id in (0, 1, 1, 0):
        table.append(items((batch_id, 1)), Batch("loader", batch_id))
    table.append(items((9, 1)), Batch("another loader", 0))
    assert_same_rows(table.read(), [(0, 1), (1, 1), (9, 1)])


def test_replace_drops_stale_partitions_and_keeps_old_version_readable(lake, items):
    lake.replace(ITEMS, items((1, 1), (2, None)))
    lake.replace(ITEMS, items((3, 3)))
    assert_same_rows(lake.read(ITEMS), [(3, 3)])
    assert_same_rows(lake.read(ITEMS, version=1), [(1, 1), (2, None)])


def test_failed_write_leaves_table_unchanged(lake, items):
    lake.replace(ITEMS, items((1, 1)))
    failing_df = lake.spark.range(100).selectExpr(
        "int(if(id = 99, raise_error('stop'), id)) AS id", "int(id % 2) AS day"
    )
    with pytest.raises(PySparkException):
        lake.table(ITEMS).replace(failing_df, keep_layout=True)
    assert_same_rows(lake.read(ITEMS), [(1, 1)])


def test_update_rewrites_no_files_and_change_feed_survives_compaction(lake, items):
    table = lake.table(ITEMS)
    table.append(items(*((item_id, item_id % 3) for item_id in range(600))))
    files_before = list_data_files(table)
    upsert(table, items((300, 7), (301, 1), (None, None)))
    upsert(table, items((300, 0), (None, 2)))
    assert files_before < list_data_files(table)

    for _ in range(2):
        assert_same_rows(
            table.read(),
            [*((item_id, item_id % 3) for item_id in range(600)), (None, 2)],
        )
        expected_changes = [
            (2, 300, "update_preimage", 0),
            (2, 300, "update_postimage", 7),
            (2, None, "insert", None),
        ]
        assert_same_rows(lake.change_feed(ITEMS, first=2, last=2), expected_changes)
        compact(table)
    assert (
        table.read_entries().count() == 601
        and lake.change_feed(ITEMS, first=4).count() == 0
    )


def test_change_feed_cannot_span_overwrite(lake, items):
    lake.replace(ITEMS, items((1, 1), (2, 2)))
    overwrite_date_partitions(lake.table(ITEMS), [1, 3], items((3, 3)))
    assert_same_rows(lake.read(ITEMS), [(2, 2), (3, 3)])
    with pytest.raises(LookupError, match="no change feed"):
        lake.change_feed(ITEMS)


def test_columns_can_be_added_but_not_dropped_or_retyped(lake, items):
    table = lake.table(ITEMS)
    table.append(items((1, 1)))
    table.append(items((2, 1)).withColumn("note", lit("new")))
    assert_same_rows(table.read(), [(1, 1, None), (2, 1, "new")])
    for incompatible_df in (items((3, 1)), items((3, 1)).withColumn("note", lit(3))):
        with pytest.raises(ValueError, match="note"):
            table.append(incompatible_df)


def test_rules_warn_drop_and_fail(lake, items):
    table = lake.table(ITEMS)
    input_df = items((1, 1), (-1, 1), (None, 1), (2, 9))
    table.append(
        input_df, rules=[Rule("positive", "id > 0"), Rule("early", "day < 5", "warn")]
    )
    assert table.commit().counts == {
        "rows_read": 4,
        "rows_dropped": 2,
        "positive": 2,
        "early": 1,
    }
    with pytest.raises(ExpectationError, match="early"):
        table.append(input_df, rules=[Rule("early", "day < 5", "fail")])
    assert_same_rows(table.read(), [(1, 1), (2, 9)])


def test_protected_table_rejects_replace_and_reset(lake, items):
    with pytest.raises(ProtectedTableError):
        lake.replace(catalog.RAW_EVENTS, items())
    with pytest.raises(ProtectedTableError):
        lake.reset(catalog.RAW_EVENTS)


def test_reopened_lake_discovers_tables_and_metadata(lake, items):
    lake.replace(ITEMS, items((1, 1)))
    lake.table(catalog.SILVER_EVENTS).append(
        items((1, 1)).toDF("event_id", "event_date")
    )
    assert Lake(lake.spark, lake.root).datasets() == {
        "items": ITEMS,
        "silver_events": catalog.SILVER_EVENTS,
    }


def test_version_expiry_deletes_own_files_and_only_lists_files_from_other_runs(
    lake, items
):
    lake.replace(ITEMS, items((1, 1)))
    reopened_table = Lake(lake.spark, lake.root).table(ITEMS)
    reopened_table.replace(items((2, 2)))
    reopened_table.replace(items((3, 3)))
    unreferenced_paths = reopened_table.forget_earlier_versions()
    assert [
        partition.name
        for path in unreferenced_paths
        for partition in Path(path).glob("day=*")
    ] == ["day=1"]
    assert sorted(path.parent.name for path in Path(lake.root).rglob("part-*")) == [
        "day=1",
        "day=3",
    ]
    with pytest.raises(LookupError):
        reopened_table.read(version=1)


def test_compaction_preserves_rows_and_emits_no_duplicates_downstream(lake, items):
    source = lake.table(ITEM_LOG)
    sink = lake.table(ITEMS)
    source.append(items((1, 1), (2, 2)))
    runner.start_table_stream(source, sink, sink.append).awaitTermination()
    source.append(items((1, 1)))
    source.append(items((3, 1)))
    untouched_files = {path for path in list_data_files(source) if "day=2" in path}

    compact(source)
    version = source.commit().version
    compact(source)
    assert source.commit().version == version
    assert len(list_data_files(source)) == 2 and untouched_files <= list_data_files(
        source
    )

    runner.start_table_stream(source, sink, sink.append).awaitTermination()
    for dataset in (ITEM_LOG, ITEMS):
        assert_same_rows(lake.read(dataset), [(1, 1), (1, 1), (2, 2), (3, 1)])


def rewrite_with_concurrent_job(table: Table, concurrent_job, monkeypatch) -> None:
    original_write = DataFrameWriter.parquet

    def write_then_run_job(*args, **kwargs) -> None:
        monkeypatch.undo()
        original_write(*args, **kwargs)
        concurrent_job()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_run_job)
    table.rewrite(COMPACT, ["1"], lambda df: df)


def test_rewrite_preserves_concurrent_update_and_fails_on_concurrent_rewrite(
    lake, items, monkeypatch
):
    table = lake.table(ITEMS)
    other_writer = Lake(lake.spark, lake.root).table(ITEMS)
    table.append(items((1, 1)))
    rewrite_with_concurrent_job(
        table, lambda: upsert(other_writer, items((1, 5), (2, 1))), monkeypatch
    )
    with pytest.raises(FileNotFoundError):
        rewrite_with_concurrent_job(table, lambda: compact(other_writer), monkeypatch)
    assert_same_rows(table.read(), [(1, 5), (2, 1)])


def test_compaction_plans_per_partition_and_splits_large_partition_into_multiple_files(
    lake,
):
    table = lake.table(ITEM_LOG)
    input_df = lake.spark.range(0, 20_000, 1, 20).selectExpr(
        "hash(id) AS id", "if(id < 10, NULL, 1) AS day"
    )
    table.append(input_df, keep_layout=True)
    target_bytes = (
        sum(Path(path).stat().st_size for path in list_data_files(table)) // 3
    )
    assert find_fragmented_partitions(table, target_bytes) == {"1": 3}
    compact(table, target_bytes)
    assert len(list_data_files(table)) == 4
    assert_same_rows(table.read(), input_df)


def test_scratch_data_uses_checkpoint_folder_and_is_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(urlparse(stash(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_folder(spark)).path
        )
    assert not file.exists()
