"""Ingest file feeds with data quality checks: quarantine invalid rows, hold failed files, and refresh alerts.

This is an alternative to the standard file ingestion jobs and shares their checkpoints, so neither
reloads a file that the other has processed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze import rows as bronze
from smeltlake.bronze.ingest import start_landing_job
from smeltlake.catalog import RAW_CDC_ORDERS, RAW_CUSTOMERS, RAW_EVENTS
from smeltlake.quality import gates
from smeltlake.quality.rule_log import (
    ALERTS,
    DAILY_COUNTS_SCHEMA,
    compute_daily_counts,
    compute_drop_rates,
)
from smeltlake.session import map_in_parallel, create_small_df, union_all
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

Action = Literal["quarantine", "fail"]

# A missing CDC record corrupts its order's history, so one invalid record fails the whole file.
DEFAULT_ACTIONS = {
    RAW_EVENTS: "quarantine",
    RAW_CDC_ORDERS: "fail",
    RAW_CUSTOMERS: "quarantine",
}

REPORT_SCHEMA = (
    "dataset string, committed_rows bigint, quarantined_rows bigint, held_rows bigint, failed_files bigint,"
    " alert_days bigint, last_alert_date date"
)


def get_arrivals_dataset(dataset: Dataset) -> Dataset:
    """Return the daily counts dataset, which provides alert baselines without rescanning earlier records."""
    return Dataset(
        "quality",
        f"{dataset.name}_arrivals",
        f"Daily arrived and dropped rows of {dataset.name}.",
    )


def run_quality_control(
    lake: Lake,
    actions: Mapping[Dataset, Action] = DEFAULT_ACTIONS,
    landing_root: str | None = None,
) -> DataFrame:
    """Ingest each dataset's new files, refresh the alerts, and return a cumulative status report.

    Rows that violate a rule are always quarantined. With the `fail` action, the other rows in the same
    file are held instead of committed. Held rows don't count as dropped.
    """
    if unknown_actions := set(actions.values()) - {"quarantine", "fail"}:
        raise ValueError(f"unknown rule actions: {sorted(unknown_actions)}")

    def start_ingest(dataset: Dataset) -> StreamingQuery:
        side_output_getters = (
            gates.get_quarantine_dataset,
            gates.get_held_rows_dataset,
            gates.get_failed_files_dataset,
            get_arrivals_dataset,
        )
        process_batch = partial(_apply_quality_gate, lake, dataset, actions[dataset])
        return start_landing_job(
            lake,
            dataset,
            process_batch,
            landing_root,
            [getter(dataset) for getter in side_output_getters],
        )

    runner.await_queries(map(start_ingest, actions))
    daily_counts = (
        lake.read(log)
        for log in map(get_arrivals_dataset, bronze.FILE_DATASETS)
        if lake.table(log).exists()
    )
    lake.replace(
        ALERTS,
        compute_drop_rates(
            union_all(
                [create_small_df(lake.spark, [], DAILY_COUNTS_SCHEMA), *daily_counts]
            )
        ).filter("is_alert"),
    )
    return _build_status_report(lake, actions)


def _apply_quality_gate(
    lake: Lake, dataset: Dataset, action: Action, records: DataFrame, batch: Batch
) -> None:
    """Log the batch's daily counts and route its records according to `action`.

    Records are written without repartitioning, since they are already cached and each file has one ingest date.
    """
    lake.table(get_arrivals_dataset(dataset)).append(
        compute_daily_counts({dataset: bronze.stamp(records, dataset)}), batch
    )
    if action == "fail":
        gates.quarantine(lake, dataset, records, batch)
        gates.load_valid_files(lake, records, batch, dataset, keep_layout=True)
    else:
        gates.load_with_quarantine(lake, dataset, records, batch, keep_layout=True)


def _build_status_report(lake: Lake, datasets: Collection[Dataset]) -> DataFrame:
    def summarize_dataset(dataset: Dataset) -> tuple:
        tables = (
            dataset,
            gates.get_quarantine_dataset(dataset),
            gates.get_held_rows_dataset(dataset),
            gates.get_failed_files_dataset(dataset),
        )
        alert_stats = (
            lake.read(ALERTS)
            .filter(col("dataset") == dataset.name)
            .agg(count("*"), F.max("ingest_date"))
        )
        return dataset.name, *map(lake.count, tables), *alert_stats.first()

    return create_small_df(
        lake.spark,
        map_in_parallel(lake.spark, summarize_dataset, datasets),
        REPORT_SCHEMA,
    )
