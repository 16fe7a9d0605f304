"""Refresh the four silver tables from the persisted bronze tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from smeltlake import catalog
from smeltlake.bronze.ingest import load_archive
from smeltlake.bronze.rows import FILE_DATASETS
from smeltlake.dates import QUARTER_CLOSE, STREAM_MIDWEEK
from smeltlake.plans.runs import numbered_runs
from smeltlake.session import map_in_parallel, create_small_df
from smeltlake.silver.customers import refresh_customers
from smeltlake.silver.events import start_silver_events
from smeltlake.silver.messages import start_silver_stream_events
from smeltlake.silver.orders import start_silver_orders
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake

REPORT_SCHEMA = (
    "dataset string, total_rows bigint, current_rows bigint, distinct_customers bigint"
)

STREAM_STARTERS = {
    catalog.SILVER_EVENTS: start_silver_events,
    catalog.SILVER_ORDERS: start_silver_orders,
    catalog.SILVER_STREAM_EVENTS: start_silver_stream_events,
}


def run_silver(lake: Lake, datasets: Sequence[Dataset] = catalog.SILVER) -> None:
    """Refresh silver tables in parallel: events, orders and messages incrementally, and customers in full."""

    def refresh_dataset(dataset: Dataset) -> None:
        if dataset == catalog.SILVER_CUSTOMERS:
            refresh_customers(lake)
        else:
            STREAM_STARTERS[dataset](lake).awaitTermination()

    map_in_parallel(lake.spark, refresh_dataset, datasets)


def summarize_silver_tables(lake: Lake) -> DataFrame:
    """Count the total rows, current rows and distinct customers in each silver table."""

    def summarize_dataset(dataset: Dataset) -> tuple:
        if not lake.table(dataset).exists():
            return dataset.name, 0, 0, 0
        is_current = (
            col("end_at").isNull() if dataset == catalog.SILVER_ORDERS else lit(True)
        )
        customer_column = (
            "user_id" if dataset == catalog.SILVER_STREAM_EVENTS else "customer_id"
        )
        counts = lake.read(dataset).agg(
            count("*"), count_if(is_current), count_distinct(customer_column)
        )
        return dataset.name, *counts.first()

    return create_small_df(
        lake.spark,
        map_in_parallel(lake.spark, summarize_dataset, catalog.SILVER),
        REPORT_SCHEMA,
    )


def silver_zone_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver after each of two archive loads and again with no new data, and summarize each run."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    summaries = []
    for filter_archive in (archive.before, archive.since, None):
        if filter_archive:
            load_archive(lake, filter_archive(QUARTER_CLOSE), FILE_DATASETS)
            load_archive(
                lake, filter_archive(STREAM_MIDWEEK), [catalog.RAW_BUS_RECORDS]
            )
        run_silver(lake)
        summaries.append(summarize_silver_tables(lake))
    return numbered_runs(summaries)
