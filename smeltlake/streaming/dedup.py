"""Alternative deduplication strategies for the event stream: keep the latest record, or bound state with a watermark."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import RAW_EVENTS, VALID_EVENT_TYPE
from smeltlake.functions import casts
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import LANDING_EVENTS
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import fold
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

DEDUP_WINDOW = "48 hours"
OUTPUT_COLUMNS = (
    "arrival_no",
    "event_id",
    "landed_at",
    "event_type",
    "event_timestamp",
    "customer_id",
)

LATEST_EVENTS = Dataset(
    "silver",
    "latest_events",
    "The copy of each event with the latest client time. Invalid winners stay hidden, to keep older copies out.",
    keys=("event_id",),
    visible=VALID_EVENT_TYPE.condition,
)
RECENTLY_UNIQUE_EVENTS = Dataset(
    "silver", "recently_unique_events", "Events without the copies that soon followed."
)


def deduplicate_keep_latest(copies: DataFrame) -> DataFrame:
    """Return the latest record and total `copy_count` per event ID. The result can be merged with later batches."""
    payload = struct(
        *(name for name in copies.columns if name not in ("event_id", "copy_count"))
    )
    latest = copies.groupBy("event_id").agg(
        max_by(payload, struct("event_timestamp", "arrival_no")).alias("winner"),
        F.sum("copy_count").alias("copy_count"),
    )
    return latest.select("event_id", "winner.*", "copy_count")


def start_latest_events(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of bronze events so that corrections replace the stored records."""
    table = lake.table(LATEST_EVENTS)

    def process_batch(copies: DataFrame, batch: Batch) -> None:
        fold(table, copies, deduplicate_keep_latest, batch)

    events = raw.select(
        "event_id",
        "arrival_no",
        "event_type",
        casts.parse_timestamp("event_timestamp").alias("event_timestamp"),
        casts.parse_double("event_value").alias("event_value"),
        "customer_id",
        "session_id",
        lit(1).alias("copy_count"),
    )
    return runner.start(events, table, process_batch, every)


def start_bounded_dedup(
    lake: Lake, raw: DataFrame, horizon: str = DEDUP_WINDOW, every: str | None = None
) -> StreamingQuery:
    """Append bronze events whose ID was not emitted within `horizon`, evicting older IDs from state.

    The watermark uses ingestion time rather than client event time, so old events are not dropped
    as late. Batches must arrive in ingestion order, with a tolerance of `horizon`.
    """
    events = raw.withColumnRenamed("ingest_timestamp", "landed_at").select(
        *OUTPUT_COLUMNS
    )
    deduplicated = (
        _deduplicate_map_side(events)
        .withWatermark("landed_at", horizon)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    return runner.start_stateful(
        deduplicated, lake.table(RECENTLY_UNIQUE_EVENTS), every=every
    )


def _deduplicate_map_side(copies: DataFrame) -> DataFrame:
    """Drop duplicate event IDs within each Arrow batch, before the shuffle.

    Spark's streaming deduplication has no map-side step, so all rows of a hot key would go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["event_id"]), value_set=batch["event_id"])
            )

    return copies.mapInArrow(deduplicate_batches, copies.schema)


def events_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived events into a table of the latest record per event, and return it."""
    lake = Lake.scratch(spark)
    start_latest_events(
        lake, bronze.read_valid_stream(Archive(spark, data_dir), RAW_EVENTS)
    ).awaitTermination()
    return lake.read(LATEST_EVENTS)


def events_dedup_bounded_state(
    spark: SparkSession, data_dir: str, days_per_batch: int = 7
) -> DataFrame:
    """Replay the archived events in ingestion order with a 48-hour deduplication window, and return the output."""
    lake = Lake.scratch(spark)
    records = Archive(spark, data_dir).replay(
        LANDING_EVENTS, OUTPUT_COLUMNS, days_per_batch
    )
    start_bounded_dedup(
        lake, bronze.filter_valid_records(records, RAW_EVENTS)
    ).awaitTermination()
    return lake.read(RECENTLY_UNIQUE_EVENTS)
