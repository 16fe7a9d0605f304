"""Silver events: the first occurrence of each web event, typed and validated.

Rules are applied after deduplication, so a valid duplicate doesn't replace an invalid first occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze import rows as bronze
from smeltlake.bronze.ingest import load_archive
from smeltlake.bronze.withdrawals import exclude_withdrawn
from smeltlake.catalog import RAW_EVENTS, SILVER_EVENTS
from smeltlake.functions import casts, utc
from smeltlake.operators.dedup import first_per_key
from smeltlake.operators.expectations import filter_accepted
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import LANDING_EVENTS
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import DedupChanges, DedupState, read_matching_rows
from smeltlake.storage.table import Batch, Table
from smeltlake.streaming import runner

TEXT_READERS = {
    "event_timestamp": casts.parse_timestamp,
    "event_value": casts.parse_double,
    "session_duration_seconds": casts.parse_integer,
}


def cast_events(raw: DataFrame) -> DataFrame:
    """Cast bronze events to the silver schema. Unparseable values become null and the row is kept."""
    typed = raw.withColumns({name: parse(name) for name, parse in TEXT_READERS.items()})
    return typed.select(
        *LANDING_EVENTS.field_names,
        "ingest_date",
        utc.day("event_timestamp").alias("event_date"),
        utc.hour("event_timestamp").alias("event_hour"),
        utc.is_weekend(utc.day("event_timestamp")).alias("is_weekend"),
    )


def deduplicate_events(raw: DataFrame) -> DataFrame:
    """Return the earliest-arriving record for each event ID, typed but not yet validated."""
    return cast_events(first_per_key(raw, ["event_id"], bronze.ARRIVAL_ORDER))


def clean_events(raw: DataFrame) -> DataFrame:
    """Deduplicate, cast and validate a complete set of bronze events."""
    return filter_accepted(deduplicate_events(raw), SILVER_EVENTS.rules)


def read_archived_events(archive: Archive) -> DataFrame:
    """Build silver events from an archive without writing any tables."""
    return clean_events(bronze.accepted(archive, RAW_EVENTS))


def get_event_dedup_state(
    lake: Lake, dataset: Dataset, extra_columns: Sequence[str] = ()
) -> DedupState:
    """Return a dataset's deduplication state: the event IDs seen, with selected columns of each first occurrence.

    A streaming `dropDuplicates` keeps whichever duplicate a task processes first. This state keeps the
    record that landed first, even when files are read out of order.
    """
    comment = f"The event ids that have reached {dataset.name}."
    state_dataset = Dataset(
        dataset.zone, f"{dataset.name}_seen_events", comment, keys=("event_id",)
    )
    return DedupState(
        lake.table(state_dataset),
        bronze.ARRIVAL_ORDER,
        ("event_id", *bronze.ARRIVAL_ORDER, *extra_columns),
    )


def write_events(table: Table, changes: DedupChanges, batch: Batch) -> None:
    """Append a batch's first occurrences, enforcing the silver rules, and delete any rows they supersede."""
    superseded = (
        None
        if changes.lost is None
        else read_matching_rows(table, changes.lost, ["event_id"])
    )
    table.update(superseded, cast_events(changes.gained), batch, SILVER_EVENTS.rules)


def merge_events(lake: Lake, raw: DataFrame, batch: Batch) -> None:
    """Deduplicate a batch of bronze events against those already seen, and merge it into the silver table."""
    events = exclude_withdrawn(lake, raw).select(
        *LANDING_EVENTS.field_names, "ingest_date", *bronze.ARRIVAL_ORDER
    )
    with get_event_dedup_state(lake, SILVER_EVENTS).advance(
        events, batch, few_repeats=True
    ) as changes:
        write_events(lake.table(SILVER_EVENTS), changes, batch)


def start_silver_events(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Stream new bronze events into the silver table."""
    source = lake.table(RAW_EVENTS)
    target = lake.table(SILVER_EVENTS)
    state_table = get_event_dedup_state(lake, SILVER_EVENTS).table
    return runner.start_table_stream(
        source, target, partial(merge_events, lake), every, side_tables=[state_table]
    )


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived events into bronze, stream them into silver, and return that table."""
    lake = load_archive(Lake.scratch(spark), Archive(spark, data_dir), [RAW_EVENTS])
    start_silver_events(lake).awaitTermination()
    return lake.read(SILVER_EVENTS)
