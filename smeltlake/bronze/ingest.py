"""Incremental ingest into the four bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smeltlake import catalog
from smeltlake.bronze import rows as bronze
from smeltlake.session import map_in_parallel
from smeltlake.sources import feeds, landing
from smeltlake.sources.archive import Archive
from smeltlake.sources.bus import read_bus
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.scratch import cached
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

LANDING_FOLDER_BY_DATASET = {
    catalog.RAW_EVENTS: landing.EVENTS,
    catalog.RAW_CDC_ORDERS: landing.ORDERS,
    catalog.RAW_CUSTOMERS: landing.CUSTOMERS,
}


def append_records(
    lake: Lake, dataset: Dataset, records: DataFrame, batch: Batch
) -> None:
    """Append a batch of feed records to their bronze table, recording quality rule counts in the commit.

    All records in a file have the same ingest date, so the write keeps the input partitioning and avoids a shuffle.
    """
    lake.table(dataset).append(
        bronze.stamp(records, dataset), batch, dataset.rules, keep_layout=True
    )


def start_ingest(
    lake: Lake, dataset: Dataset, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of feed records to their bronze table."""
    return runner.start(
        records, lake.table(dataset), partial(append_records, lake, dataset), every
    )


def get_bad_records_dataset(dataset: Dataset) -> Dataset:
    """Return the quarantine dataset that stores a feed's corrupt lines and malformed records as raw text for repair."""
    return Dataset(
        "bronze",
        f"{dataset.name}_damaged",
        f"The damaged records that were sent for {dataset.name}.",
    )


def start_landing_job(
    lake: Lake,
    dataset: Dataset,
    job: runner.BatchJob,
    landing_root: str | None = None,
    side_datasets: Sequence[Dataset] = (),
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream a bronze table's new landing files, quarantining bad record text before running `job` on each batch."""
    folder = LANDING_FOLDER_BY_DATASET[dataset]
    bad_records_table = lake.table(get_bad_records_dataset(dataset))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        records = landing.batch_records(lake, folder, batch_df)
        if landing.DAMAGED not in records.columns:
            job(records, batch)
            return
        with cached(records):
            bad_records = records.dropna(subset=landing.DAMAGED)
            if bad_records.count():
                bad_records_table.append(
                    bad_records.select(
                        *dict(feeds.LANDING_COLUMNS), "customer_id", landing.DAMAGED
                    ),
                    batch,
                )
            job(records.drop(landing.DAMAGED), batch)

    stream = landing.read_landing(lake, folder, landing_root, files_per_batch)
    return runner.start(
        stream,
        lake.table(dataset),
        process_batch,
        every,
        side_tables=[bad_records_table, *map(lake.table, side_datasets)],
    )


def start_file_ingest(
    lake: Lake,
    dataset: Dataset,
    landing_root: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest new files from the event, order CDC or customer landing folder."""
    return start_landing_job(
        lake, dataset, partial(append_records, lake, dataset), landing_root, every=every
    )


def start_bus_ingest(
    lake: Lake, stream_name: str, every: str | None = None
) -> StreamingQuery:
    """Ingest the message stream, from its oldest record or from where the last run stopped."""
    return start_ingest(
        lake, catalog.RAW_BUS_RECORDS, read_bus(lake.spark, stream_name), every
    )


def load_archive(
    lake: Lake, archive: Archive, datasets: Sequence[Dataset] = catalog.BRONZE
) -> Lake:
    """Seed bronze tables from the feed archive, with one commit per table."""

    def load_dataset(dataset: Dataset) -> None:
        lake.table(dataset).append(
            bronze.read_archived_records(archive, dataset), rules=dataset.rules
        )

    map_in_parallel(lake.spark, load_dataset, datasets)
    return lake


def bronze_bus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived message stream, and return the bronze table without the time of the run."""
    lake = Lake.scratch(spark)
    start_bus_ingest(
        lake, Archive(spark, data_dir).stream_path(feeds.BUS_RECORDS)
    ).awaitTermination()
    return lake.read(catalog.RAW_BUS_RECORDS).drop("ingest_timestamp")
