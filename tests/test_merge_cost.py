"""Tests that merging a small batch reads and writes only a small part of a large table."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from smeltlake.catalog import SILVER_EVENTS, SILVER_ORDERS
from smeltlake.history.order_copy import ORDERS_COPY, apply_changes
from smeltlake.silver.events import merge_events, get_event_dedup_state
from smeltlake.silver.orders import merge_changes
from smeltlake.sources.feeds import LANDING_EVENTS
from smeltlake.storage import merge
from smeltlake.storage.lake import Lake
from smeltlake.storage.scratch import stash
from smeltlake.storage.table import Batch
from tests.support import list_data_files

FILES, ROWS_PER_FILE = 80, 250
STORED_ROW_COUNT = FILES * ROWS_PER_FILE

# As in a real batch, most changes affect recent keys and a few are late updates to older keys.
CHANGED_KEYS = [
    *range(STORED_ROW_COUNT - 450, STORED_ROW_COUNT, 10),
    7,
    3000,
    8000,
    8001,
    15_000,
]

MERGES = {
    "type 1": (apply_changes, lambda lake: lake.table(ORDERS_COPY)),
    "type 2": (merge_changes, lambda lake: lake.table(SILVER_ORDERS)),
    "seen ids": (
        merge_events,
        lambda lake: get_event_dedup_state(lake, SILVER_EVENTS).table,
    ),
}


def records(keys_df: DataFrame, turn: int) -> DataFrame:
    """Build rows usable as order changes or events. A higher `turn` gives a later update time but an earlier ingest time."""
    return keys_df.selectExpr(
        "format_string('k%08d', id) AS order_id",
        "order_id AS event_id",
        *(
            f"'view' AS {column}"
            for column in (
                *LANDING_EVENTS.field_names[1:],
                "product_id",
                "unit_price",
                "status",
            )
        ),
        "'UPDATE' AS operation",
        "id AS arrival_no",
        "1L AS quantity",
        "timestamp_seconds(0) AS created_at",
        f"timestamp_seconds({turn}) AS updated_at",
        f"timestamp_seconds(-{turn}) AS ingest_timestamp",
        "DATE'1970-01-01' AS ingest_date",
    )


def count_scanned_rows(df: DataFrame, directory: str) -> int:
    """Execute `df` and return the total rows output by its Parquet scans of files under `directory`."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan parquet" in leaf.nodeName()
    )
    matching_scans = (
        scan for scan in scans if f"{directory}/" in str(scan.relation().location())
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


@pytest.mark.parametrize("name", MERGES)
def test_small_merge_has_bounded_read_and_write_amplification(
    spark: SparkSession, tmp_path, monkeypatch, name
):
    session, (merge_batch, get_table) = spark.newSession(), MERGES[name]
    session.conf.set("spark.sql.files.maxRecordsPerFile", ROWS_PER_FILE)
    session.conf.set("spark.sql.adaptive.enabled", False)
    lake = Lake(session, str(tmp_path))
    merge_batch(
        lake, records(session.range(STORED_ROW_COUNT), turn=1), Batch("test", 1)
    )
    table, scanned_row_counts = get_table(lake), []
    initial_files = list_data_files(table)
    assert len(initial_files) >= FILES

    def stash_with_metrics(df: DataFrame) -> DataFrame:
        scanned_row_counts.append(count_scanned_rows(df, table.folder.path))
        return stash(df)

    monkeypatch.setattr(merge, "stash", stash_with_metrics)
    merge_batch(
        lake,
        records(
            session.range(STORED_ROW_COUNT).filter(f"id IN {tuple(CHANGED_KEYS)}"),
            turn=2,
        ),
        Batch("test", 2),
    )
    assert 50 <= sum(scanned_row_counts) <= 8 * ROWS_PER_FILE
    assert (
        initial_files < list_data_files(table)
        and table.read_entries([table.commit().written]).count() <= 3 * 50
    )
    assert table.read().count() == STORED_ROW_COUNT + 50 * (name == "type 2")
