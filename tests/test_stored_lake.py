"""Tests that jobs on a persisted lake match the SQL specifications at each intermediate state."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from smeltlake import catalog
from smeltlake.bronze.ingest import LANDING_FOLDER_BY_DATASET, load_archive
from smeltlake.dates import DELIVERY_CUTOFFS, QUARTER_CLOSE, RUN_DATE
from smeltlake.plans.full_refresh import full_refresh
from smeltlake.plans.model_monitoring import model_monitoring_run
from smeltlake.plans.quality_control import run_quality_control
from smeltlake.plans.rollback import BRONZE_SOURCE_BY_DATASET, roll_back_delivery
from smeltlake.plans.silver_zone import run_silver
from smeltlake.quality.gates import get_held_rows_dataset
from smeltlake.silver.change_feeds import silver_change_feed_run
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from tests import odd_feeds
from tests.support import assert_same_rows, assert_same_table, records, run_spec
from tests.test_streaming import CrashingFolder

SPEC_BY_DATASET = {
    catalog.SILVER_EVENTS: "silver_events",
    catalog.SILVER_ORDERS: "silver_orders_scd2",
    catalog.SILVER_CUSTOMERS: "silver_customers",
}


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def write_modified_archive(
    folder: Path, column: str, transform: Callable[[dict], dict | bool]
) -> str:
    """Write the edge-case feeds, transforming the rows of those containing `column`. A falsy result drops the row."""
    tables = {
        name: pa.Table.from_pylist(
            list(filter(None, map(transform, table.to_pylist()))), table.schema
        )
        for name, table in odd_feeds.tables().items()
        if column in table.column_names
    }
    return odd_feeds.write_archive(folder, odd_feeds.tables() | tables)


def silver_rows(data_dir: str, dataset: Dataset) -> dict[tuple, dict]:
    spec_rows = records(run_spec(data_dir, SPEC_BY_DATASET[dataset]))
    labelled_rows = (
        row | {"dataset": dataset.name, "record_key": row[dataset.keys[0]]}
        for row in spec_rows
    )
    return {(row["record_key"], row.get("start_at")): row for row in labelled_rows}


def test_change_feed_matches_diff_between_consecutive_snapshots(
    strained, odd_dir, tmp_path
):
    changes_df = silver_change_feed_run(strained, odd_dir)
    expected = []
    partial_dirs = [
        write_modified_archive(
            tmp_path / str(cutoff),
            "landed_at",
            lambda row: row["landed_at"] < midnight(cutoff) and row,
        )
        for cutoff in DELIVERY_CUTOFFS
    ]
    for dataset in (catalog.SILVER_EVENTS, catalog.SILVER_ORDERS):
        snapshots = [
            {},
            *(silver_rows(data_dir, dataset) for data_dir in (*partial_dirs, odd_dir)),
        ]
        for commit_no, (old, new) in enumerate(zip(snapshots, snapshots[1:]), 1):
            for snapshot, other, unmatched_type, image_type in (
                (old, new, "delete", "preimage"),
                (new, old, "insert", "postimage"),
            ):
                for key in (key for key in snapshot if snapshot[key] != other.get(key)):
                    change_type = (
                        f"update_{image_type}" if key in other else unmatched_type
                    )
                    row = snapshot[key] | {
                        "commit_no": commit_no,
                        "change_type": change_type,
                    }
                    expected.append(tuple(map(row.get, changes_df.columns)))
    assert {row[4] for row in expected} >= {"insert", "update_preimage"}
    assert_same_rows(changes_df, expected)


def test_rollback_removes_delivery_from_silver_and_gold_and_survives_full_refresh(
    strained, odd_dir, tmp_path
):
    day = date(2024, 6, 1)
    lake = Lake(strained, str(tmp_path / "lake"))
    filtered_dir = write_modified_archive(
        tmp_path / "rest",
        "landed_at",
        lambda row: row["landed_at"].date() != day and row,
    )
    load_archive(
        lake, Archive(strained, odd_dir), list(BRONZE_SOURCE_BY_DATASET.values())
    )
    run_silver(lake, list(BRONZE_SOURCE_BY_DATASET))

    repairs_df = roll_back_delivery(lake, day, RUN_DATE)
    expected = []
    for old, new in (
        (silver_rows(odd_dir, dataset), silver_rows(filtered_dir, dataset))
        for dataset in BRONZE_SOURCE_BY_DATASET
    ):
        for key, row in (old | new).items():
            action = (
                "inserted" if key not in old else "updated" if key in new else "removed"
            )
            if old.get(key) != new.get(key):
                expected.append(
                    tuple(
                        map((row | {"repair_action": action}).get, repairs_df.columns)
                    )
                )
    assert {row[3] for row in expected} == {"inserted", "updated", "removed"}
    assert_same_rows(repairs_df, expected)
    assert roll_back_delivery(lake, day, RUN_DATE).count() == 0
    profiles_df = lake.read(catalog.GOLD_CUSTOMER_360).drop(
        "updated_at", "processed_timestamp"
    )
    assert_same_table(profiles_df, run_spec(filtered_dir, "gold_customer_360"))

    expected_counts = [
        (dataset.name, True, *[len(silver_rows(filtered_dir, dataset))] * 2)
        for dataset in BRONZE_SOURCE_BY_DATASET
    ]
    assert_same_rows(
        full_refresh(lake, list(BRONZE_SOURCE_BY_DATASET)), expected_counts
    )
    assert all(
        lake.table(source).commit().version == 1
        for source in BRONZE_SOURCE_BY_DATASET.values()
    )


def land_source_files(lake: Lake, data_dir: str, file_name: str) -> None:
    """Write each file-based feed in an archive as one landing file. Records keep their original `source_file`."""
    for folder in LANDING_FOLDER_BY_DATASET.values():
        table, path = pq.read_table(f"{data_dir}/{folder.feed.name}.parquet"), Path(
            folder.locate(lake, None), file_name
        )
        if folder.file_format == "parquet":
            pq.write_table(table, path)
        elif folder.file_format == "json":
            path.write_text(
                "\n".join(json.dumps(row, default=str) for row in table.to_pylist())
            )
        else:
            escaped_rows = (
                [value and str(value).replace('"', '""') for value in row.values()]
                for row in table.to_pylist()
            )
            lines = (
                ",".join("" if value is None else f'"{value}"' for value in row)
                for row in escaped_rows
            )
            path.write_text(
                "\n".join([",".join(table.column_names), *lines]), newline=""
            )


def expected_guard_state(data_dir: str) -> list[tuple]:
    daily_stats, file_results = (
        records(run_spec(data_dir, name))
        for name in ("quality_alerts", "expectation_fail_gate")
    )
    expected = []
    for dataset in LANDING_FOLDER_BY_DATASET:
        dataset_stats = [row for row in daily_stats if row["dataset"] == dataset.name]
        dropped_count = sum(row["dropped_rows"] for row in dataset_stats)
        valid_count = committed_count = (
            sum(row["row_count"] for row in dataset_stats) - dropped_count
        )
        failed_files = [
            file
            for file in file_results
            if file["outcome"] == "failed" and dataset == catalog.RAW_CDC_ORDERS
        ]
        if failed_files:
            committed_count = sum(file["rows_committed"] for file in file_results)
        alert_dates = [row["ingest_date"] for row in dataset_stats if row["is_alert"]]
        counts = (
            committed_count,
            dropped_count,
            valid_count - committed_count,
            len(failed_files),
            len(alert_dates),
        )
        expected.append((dataset.name, *counts, max(alert_dates, default=None)))
    return expected


def test_quality_control_routes_each_row_exactly_once_despite_crash(
    lake, odd_dir, tmp_path
):
    first_dir, second_dir = (
        write_modified_archive(
            tmp_path / digits,
            "source_file",
            lambda row: row["source_file"][-1] in digits and row,
        )
        for digits in ("02468", "13579")
    )
    land_source_files(lake, first_dir, "first")
    assert_same_rows(run_quality_control(lake), expected_guard_state(first_dir))

    land_source_files(lake, second_dir, "second")
    held_table = lake.table(get_held_rows_dataset(catalog.RAW_CDC_ORDERS))
    held_table.folder = CrashingFolder(lake.spark, held_table.folder.path)
    with pytest.raises(StreamingQueryException):
        run_quality_control(lake)
    for _ in range(2):
        assert_same_rows(
            run_quality_control(Lake(lake.spark, lake.root)),
            expected_guard_state(odd_dir),
        )


def test_monitoring_checks_use_data_as_of_run_date(strained, odd_dir, tmp_path):
    findings_df = model_monitoring_run(strained, odd_dir)
    drift_rows = records(run_spec(odd_dir, "feature_drift_psi"))
    expected = [
        (RUN_DATE, "feature_drift", row["feature"], row["psi"], row["drifted"])
        for row in drift_rows
    ]
    for run_date, last_month in (
        (QUARTER_CLOSE, date(2024, 9, 1)),
        (RUN_DATE, date(2024, 12, 1)),
    ):

        def mask_future_data(row: dict) -> dict | bool:
            is_label_mature = row["scored_at"] <= midnight(run_date) - timedelta(
                days=90
            )
            return row["scored_at"] < midnight(run_date) and row | {
                "churned": row["churned"] if is_label_mature else None
            }

        as_of_dir = write_modified_archive(
            tmp_path / str(run_date), "scored_at", mask_future_data
        )
        for row in records(run_spec(as_of_dir, "score_drift_ks")):
            if row["score_month"] == last_month:
                metric = row["ks_distance"]
                expected.append(
                    (
                        run_date,
                        "score_drift",
                        row["model_version"],
                        metric,
                        (metric or 0) > 0.1,
                    )
                )
        for row in records(run_spec(as_of_dir, "served_model_metrics")):
            metric = row["roc_auc"]
            expected.append(
                (
                    run_date,
                    "accuracy",
                    row["model_version"],
                    metric,
                    metric is not None and metric <= 0.8,
                )
            )
        for row in records(run_spec(as_of_dir, "served_model_ab_test")):
            if row["verdict"] != "control":
                expected.append(
                    (
                        run_date,
                        "ab_test",
                        row["model_version"],
                        row["z_score"],
                        row["verdict"] == "worse",
                    )
                )

    is_quarter_close_drift = (
        f"check_name = 'feature_drift' AND run_date = '{QUARTER_CLOSE}'"
    )
    assert findings_df.filter(is_quarter_close_drift).count() == len(drift_rows)
    assert_same_rows(findings_df.filter(f"NOT ({is_quarter_close_drift})"), expected)
