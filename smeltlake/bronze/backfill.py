"""Rate-limited backfill of event files, with a ledger of the files loaded by each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from smeltlake.bronze import rows as bronze
from smeltlake.bronze.ingest import start_landing_job
from smeltlake.catalog import RAW_EVENTS
from smeltlake.operators.expectations import is_accepted
from smeltlake.session import create_small_df
from smeltlake.sources import feeds
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.table import Batch

LEDGER_SCHEMA = "source_file string, batch_no int, rows_read bigint, rows_kept bigint"
FILE_LEDGER = Dataset(
    "bronze", "raw_events_ledger", "The event files that each backfill batch loaded."
)


def backfill_event_files(
    lake: Lake,
    landing_root: str | None = None,
    files_per_batch: int = feeds.FILES_PER_BATCH,
) -> DataFrame:
    """Load pending event files in micro-batches and return the ledger, with one row per file.

    The backfill shares its checkpoint with the regular ingest, so neither reloads files the other has processed.
    """
    events_table = lake.table(RAW_EVENTS)
    ledger_table = lake.table(FILE_LEDGER)

    def load_batch(records: DataFrame, batch: Batch) -> None:
        events_table.append(bronze.stamp(records, RAW_EVENTS), batch, RAW_EVENTS.rules)
        file_stats = records.groupBy(
            "source_file", lit(batch.number + 1).alias("batch_no")
        ).agg(
            count("*").alias("rows_read"),
            count_if(is_accepted(RAW_EVENTS.rules)).alias("rows_kept"),
        )
        ledger_table.append(file_stats, batch)

    start_landing_job(
        lake, RAW_EVENTS, load_batch, landing_root, [FILE_LEDGER], None, files_per_batch
    ).awaitTermination()
    entries = (
        ledger_table.read()
        if ledger_table.exists()
        else create_small_df(lake.spark, [], LEDGER_SCHEMA)
    )
    batch_count = lit(entries.agg(F.max("batch_no")).first()[0]).cast("int")
    return entries.select(
        "source_file",
        "batch_no",
        batch_count.alias("batch_count"),
        "rows_read",
        "rows_kept",
    )
