"""Silver stream events: the JSON payloads of the message stream, with their delivery latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_subtract, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze import rows as bronze
from smeltlake.bronze.ingest import load_archive
from smeltlake.catalog import RAW_BUS_RECORDS, SILVER_STREAM_EVENTS
from smeltlake.functions import json_text, utc
from smeltlake.functions.reuse import with_pushdown_barrier
from smeltlake.operators.expectations import filter_accepted
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Lake
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

# The ts field is the client timestamp in epoch milliseconds.
PAYLOAD_SCHEMA = (
    "user_id string, action string, properties map<string,string>, ts bigint"
)


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Parse batch or streaming bronze messages into the silver schema. Malformed payloads produce nulls.

    Latency uses the arrival time truncated to whole seconds. Duplicate property keys keep the last
    value. A number with a fraction or exponent is formatted as a double, so 1.50 becomes `1.5`.
    """
    payload = with_pushdown_barrier(
        json_text.parse_strict_struct("data", PAYLOAD_SCHEMA)
    )
    return raw.withColumn("payload", payload).select(
        "partition_key",
        "sequence_number",
        "arrival_timestamp",
        "payload.user_id",
        "payload.action",
        json_text.deduplicate_map_keys(col("payload.properties")).alias("properties"),
        col("payload.ts").alias("client_timestamp_ms"),
        utc.day("arrival_timestamp").alias("event_date"),
        try_subtract(unix_seconds("arrival_timestamp") * 1000, col("payload.ts")).alias(
            "latency_ms"
        ),
    )


def clean_messages(raw: DataFrame) -> DataFrame:
    """Parse batch or streaming bronze messages, and return the valid events."""
    return filter_accepted(parse_payloads(raw), SILVER_STREAM_EVENTS.rules)


def read_archived_messages(archive: Archive) -> DataFrame:
    """Build silver stream events from an archive without writing any tables."""
    return clean_messages(bronze.accepted(archive, RAW_BUS_RECORDS))


def stream_archived_messages(archive: Archive) -> DataFrame:
    """Return an archive's silver stream events as a streaming DataFrame."""
    return clean_messages(bronze.read_valid_stream(archive, RAW_BUS_RECORDS))


def start_silver_stream_events(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Stream new bronze messages into the silver table."""
    table = lake.table(SILVER_STREAM_EVENTS)

    def append_batch(raw: DataFrame, batch: Batch) -> None:
        table.append(parse_payloads(raw), batch, SILVER_STREAM_EVENTS.rules)

    return runner.start_table_stream(
        lake.table(RAW_BUS_RECORDS), table, append_batch, every
    )


def silver_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived messages into bronze, stream them into silver, and return that table."""
    lake = load_archive(
        Lake.scratch(spark), Archive(spark, data_dir), [RAW_BUS_RECORDS]
    )
    start_silver_stream_events(lake).awaitTermination()
    return lake.read(SILVER_STREAM_EVENTS)
