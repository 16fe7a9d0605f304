"""Change data feeds of silver events and the order history, for consumers that process commits incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smeltlake.bronze.ingest import load_archive
from smeltlake.catalog import RAW_CDC_ORDERS, RAW_EVENTS, SILVER_EVENTS, SILVER_ORDERS
from smeltlake.dates import DELIVERY_CUTOFFS
from smeltlake.plans.silver_zone import run_silver
from smeltlake.session import union_all
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake

CHANGE_FEED_DATASETS = (SILVER_EVENTS, SILVER_ORDERS)
EVENT_VALUE_COLUMNS = (
    "event_type",
    "event_timestamp",
    "event_value",
    "session_duration_seconds",
    "session_id",
    "page_url",
)
ORDER_VALUE_COLUMNS = (
    "product_id",
    "quantity",
    "unit_price",
    "status",
    "created_at",
    "end_at",
)


def read_change_feeds(lake: Lake) -> DataFrame:
    """Read both change feeds into a common schema, filling missing columns with nulls."""

    def read_feed(dataset: Dataset) -> DataFrame:
        renames = {dataset.keys[0]: "record_key", "commit_version": "commit_no"}
        return (
            lake.change_feed(dataset)
            .withColumnsRenamed(renames)
            .withColumn("dataset", lit(dataset.name))
        )

    key_columns = ("dataset", "commit_no", "record_key", "start_at", "change_type")
    return union_all(map(read_feed, CHANGE_FEED_DATASETS)).select(
        *key_columns,
        "customer_id",
        *EVENT_VALUE_COLUMNS,
        "ingest_date",
        *ORDER_VALUE_COLUMNS,
    )


def silver_change_feed_run(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Load the archive incrementally through bronze into silver, and return the changes from each commit."""
    lake = Lake.scratch(spark)
    for start, end in pairwise([None, *cutoffs, None]):
        load_archive(
            lake, Archive(spark, data_dir, start, end), [RAW_EVENTS, RAW_CDC_ORDERS]
        )
        run_silver(lake, CHANGE_FEED_DATASETS)
    return read_change_feeds(lake)
