"""Convert feed records to bronze rows. Records get ingest metadata and are validated, but never cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, make_valid_utf8

from smeltlake import catalog
from smeltlake.functions import utc
from smeltlake.operators.expectations import filter_accepted
from smeltlake.sources import feeds
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset

FEED_BY_DATASET = {
    catalog.RAW_EVENTS: feeds.LANDING_EVENTS,
    catalog.RAW_BUS_RECORDS: feeds.BUS_RECORDS,
    catalog.RAW_CDC_ORDERS: feeds.CDC_ORDERS,
    catalog.RAW_CUSTOMERS: feeds.CRM_CUSTOMERS,
}
FILE_DATASETS = (catalog.RAW_EVENTS, catalog.RAW_CDC_ORDERS, catalog.RAW_CUSTOMERS)

# Ingest metadata columns, as opposed to source data columns.
INGEST_COLUMNS = ("arrival_no", "source_file", "ingest_timestamp", "ingest_date")

# Sort keys that put the rows of a file feed in arrival order.
ARRIVAL_ORDER = ("ingest_timestamp", "arrival_no")


def stamp(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Project batch or streaming feed records to their bronze schema, adding ingest metadata.

    The ingest date is the arrival date rather than the run date, so a reload produces the same partitions.
    """
    if dataset == catalog.RAW_BUS_RECORDS:
        return records.select(
            "partition_key",
            "sequence_number",
            "arrival_timestamp",
            make_valid_utf8(col("data").cast("string")).alias("data"),
            current_timestamp().alias("ingest_timestamp"),
            utc.day("arrival_timestamp").alias("ingest_date"),
        )
    return records.select(
        expr("* EXCEPT (landed_at, source_file)"),
        col("landed_at").alias("ingest_timestamp"),
        utc.day("landed_at").alias("ingest_date"),
        "source_file",
    )


def filter_valid_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ingest metadata and return the records that pass the bronze table's quality rules."""
    return filter_accepted(stamp(records, dataset), dataset.rules)


def read_archived_records(archive: Archive, dataset: Dataset) -> DataFrame:
    """Read all archived records for a bronze table, with ingest metadata but without validation."""
    return stamp(archive.read(FEED_BY_DATASET[dataset]), dataset)


def accepted(archive: Archive, dataset: Dataset) -> DataFrame:
    """Return the valid rows a bronze table would contain after loading the archive, without writing them."""
    return filter_valid_records(archive.read(FEED_BY_DATASET[dataset]), dataset)


def read_valid_stream(archive: Archive, dataset: Dataset) -> DataFrame:
    """Return the same rows as `accepted`, as a streaming DataFrame."""
    return filter_valid_records(archive.stream(FEED_BY_DATASET[dataset]), dataset)
