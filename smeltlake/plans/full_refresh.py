"""Rebuild bronze and silver tables from their sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from smeltlake import catalog
from smeltlake.bronze.ingest import start_bus_ingest, start_file_ingest
from smeltlake.plans.all_zones import FEED_LINEAGES
from smeltlake.plans.silver_zone import run_silver
from smeltlake.session import map_in_parallel, create_small_df
from smeltlake.silver.events import get_event_dedup_state
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.streaming import runner

REPORT_SCHEMA = (
    "dataset string, was_reset boolean, rows_before bigint, rows_after bigint"
)


def full_refresh(
    lake: Lake,
    datasets: Sequence[Dataset],
    landing_root: str | None = None,
    stream_name: str | None = None,
) -> DataFrame:
    """Reset the datasets, reload bronze, rebuild silver, and return the row counts before and after.

    Protected tables are neither reset nor reloaded. Resetting a bronze table always rebuilds its
    downstream silver table, which would otherwise process the reloaded rows as new data.
    """
    if not set(datasets) <= {*catalog.BRONZE, *catalog.SILVER}:
        raise ValueError(
            "only bronze and silver tables have a full refresh; every run replaces the gold tables"
        )
    if catalog.RAW_BUS_RECORDS in datasets and not stream_name:
        raise ValueError(
            "the name of the message stream is required to reload its table"
        )
    downstream = [
        lineage.silver
        for lineage in FEED_LINEAGES
        if lineage.bronze in datasets and not lineage.bronze.protected
    ]
    datasets = list(dict.fromkeys([*datasets, *downstream]))
    rows_before = map_in_parallel(lake.spark, lake.count, datasets)

    bronze_datasets = [
        dataset
        for dataset in datasets
        if dataset in catalog.BRONZE and not dataset.protected
    ]
    silver_datasets = [dataset for dataset in datasets if dataset in catalog.SILVER]
    if catalog.SILVER_EVENTS in silver_datasets:
        get_event_dedup_state(lake, catalog.SILVER_EVENTS).table.reset()
    for dataset in (*silver_datasets, *bronze_datasets):
        lake.reset(dataset)

    runner.await_queries(
        (
            start_bus_ingest(lake, stream_name)
            if dataset == catalog.RAW_BUS_RECORDS
            else start_file_ingest(lake, dataset, landing_root)
        )
        for dataset in bronze_datasets
    )
    run_silver(lake, silver_datasets)

    counts = zip(
        datasets,
        rows_before,
        map_in_parallel(lake.spark, lake.count, datasets),
        strict=True,
    )
    report_rows = [
        (dataset.name, not dataset.protected, before, after)
        for dataset, before, after in counts
    ]
    return create_small_df(lake.spark, report_rows, REPORT_SCHEMA)
