"""Sessionize real-time events with a 30-minute inactivity gap.

`session_window` would need a watermark, which drops late rows. Instead, the sessions table holds
the state, so an arbitrarily late row can still extend a session or merge two sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from smeltlake.functions import utc
from smeltlake.silver.messages import stream_archived_messages
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import fold, unseen_rows
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

IDLE_MINUTES = 30
RECORD_KEY = ("sequence_number", "partition_key")

USER_SESSIONS = Dataset(
    "gold",
    "user_sessions",
    "One row per session of a user, open sessions included.",
    keys=("session_end", "user_id"),
)
SEEN_RECORDS = Dataset(
    "gold",
    "user_sessions_records",
    "The stream records that the sessions have counted.",
    keys=RECORD_KEY,
)


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per user and 30-minute bucket, which is too short to contain a session gap.

    This limits even the most active user to 48 rows per day when the partial sessions are merged.
    """
    partial_sessions = events.groupBy(
        "user_id", utc.slot("arrival_timestamp", IDLE_MINUTES).alias("slot")
    ).agg(
        F.min("arrival_timestamp").alias("session_start"),
        F.max("arrival_timestamp").alias("session_end"),
        count("*").alias("event_count"),
        count_if(col("action") == "purchase").alias("purchase_count"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each user's partial or full sessions that overlap or are at most `IDLE_MINUTES` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = pieces.withColumn(
        "after_gap", ~_is_within_session_gap(previous_max_end, col("session_start"))
    )
    numbered = flagged.withColumn("session_no", count_if("after_gap").over(user_window))
    sessions = numbered.groupBy("user_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("purchase_count").alias("purchase_count"),
    )
    return sessions.drop("session_no")


def start_user_sessions(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of real-time events into the sessions table. Duplicate records are counted once."""
    sessions = lake.table(USER_SESSIONS)
    seen_records = lake.table(SEEN_RECORDS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with unseen_rows(seen_records, batch_df) as new_records:
            fold(
                sessions,
                build_partial_sessions(new_records),
                merge_sessions,
                batch,
                _find_mergeable_sessions,
            )
            seen_records.append(new_records.select(*RECORD_KEY), batch)

    records = events.select(*RECORD_KEY, "user_id", "action", "arrival_timestamp")
    return runner.start(
        records, sessions, process_batch, every, side_tables=[seen_records]
    )


def _is_within_session_gap(end: Column, next_start: Column) -> Column:
    return utc.micros_between(end, next_start) <= IDLE_MINUTES * utc.MICROS_PER_MINUTE


def _find_mergeable_sessions(stored: DataFrame, pieces: DataFrame) -> DataFrame:
    """Find sessions the batch may merge with. The table is sorted by `session_end`, so the scan skips older ones."""
    cutoff_micros = pieces.agg(
        unix_micros(F.min("session_start")) - IDLE_MINUTES * utc.MICROS_PER_MINUTE
    ).first()[0]
    recent_sessions = stored.filter(
        col("session_end") >= timestamp_micros(lit(cutoff_micros))
    )
    user_ranges = pieces.groupBy("user_id").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    is_mergeable = _is_within_session_gap(
        col("session_end"), col("first")
    ) & _is_within_session_gap(col("last"), col("session_start"))
    return recent_sessions.join(user_ranges, "user_id").filter(is_mergeable)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived messages into the sessions table, and return it."""
    lake = Lake.scratch(spark)
    start_user_sessions(
        lake, stream_archived_messages(Archive(spark, data_dir))
    ).awaitTermination()
    return lake.read(USER_SESSIONS)
