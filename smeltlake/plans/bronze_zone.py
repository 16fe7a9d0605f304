"""Run all four bronze ingestion jobs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from smeltlake import catalog
from smeltlake.bronze.ingest import (
    LANDING_FOLDER_BY_DATASET,
    start_bus_ingest,
    start_file_ingest,
)
from smeltlake.operators.expectations import ROWS_DROPPED, ROWS_READ
from smeltlake.session import map_in_parallel, create_small_df
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.streaming import runner

REPORT_SCHEMA = "dataset string, rows_read bigint, rows_dropped bigint, rows_appended bigint, total_rows bigint"


def start_bronze(
    lake: Lake,
    stream_name: str,
    landing_root: str | None = None,
    trigger_interval: str | None = None,
) -> Iterator[StreamingQuery]:
    """Start the four ingests. The message stream is first, so a missing name fails before any write."""
    yield start_bus_ingest(lake, stream_name, trigger_interval)
    for dataset in LANDING_FOLDER_BY_DATASET:
        yield start_file_ingest(lake, dataset, landing_root, trigger_interval)


def run_bronze(
    lake: Lake,
    stream_name: str,
    landing_root: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally ingest new data and return this run's row counts for each table.

    Args:
        trigger_interval: An interval such as `30 seconds`. If set, the streams run until stopped.
    """
    versions_before = {
        dataset: lake.table(dataset).commit().version for dataset in catalog.BRONZE
    }
    runner.await_queries(
        start_bronze(lake, stream_name, landing_root, trigger_interval)
    )

    def summarize_ingest(dataset: Dataset) -> tuple:
        commits = (
            lake.table(dataset)
            .history()
            .filter(col("version") > versions_before[dataset])
        )
        sum_exprs = (
            zeroifnull(F.sum(col("counts")[name])) for name in (ROWS_READ, ROWS_DROPPED)
        )
        rows_read, rows_dropped = commits.agg(*sum_exprs).first()
        return (
            dataset.name,
            rows_read,
            rows_dropped,
            rows_read - rows_dropped,
            lake.count(dataset),
        )

    return create_small_df(
        lake.spark,
        map_in_parallel(lake.spark, summarize_ingest, catalog.BRONZE),
        REPORT_SCHEMA,
    )
