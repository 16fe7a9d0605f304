"""Traffic and delivery latency of the message stream in sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, window
from pyspark.sql.streaming import StreamingQuery

from smeltlake.silver.messages import stream_archived_messages
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import fold
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"
SLOW_THRESHOLD_MS = 5000

WINDOW_KEYS = ("window_start", "window_end", "action")
SUM_COLUMNS = (
    "event_count",
    "slow_count",
    "negative_count",
    "timed_count",
    "total_latency_ms",
)

LATENCY_WINDOWS = Dataset(
    "gold",
    "latency_windows",
    "Traffic and latency per action and sliding hour.",
    keys=WINDOW_KEYS,
    hidden=("timed_count", "total_latency_ms"),
)


def latency_windows(events: DataFrame) -> DataFrame:
    """Aggregate event counts and latency metrics by sliding window and action."""
    latency = col("latency_ms")
    event_metrics = events.withColumn(
        "window", window("arrival_timestamp", WINDOW_DURATION, SLIDE_DURATION)
    ).withColumns(
        {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
            "event_count": lit(1),
            "slow_count": when(latency > SLOW_THRESHOLD_MS, 1).otherwise(0),
            "negative_count": when(latency < 0, 1).otherwise(0),
            "timed_count": latency.isNotNull().cast("int"),
            "total_latency_ms": latency.cast("decimal(28,0)"),
            "min_latency_ms": latency,
            "max_latency_ms": latency,
        }
    )
    return combine_windows(event_metrics)


def combine_windows(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates for the same window and action."""
    return parts.groupBy(*WINDOW_KEYS).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        F.min("min_latency_ms").alias("min_latency_ms"),
        try_divide(
            F.sum("total_latency_ms").cast("double"), F.sum("timed_count")
        ).alias("avg_latency_ms"),
        F.max("max_latency_ms").alias("max_latency_ms"),
    )


def start_latency_windows(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the stored window aggregates. The query is stateless and never drops late rows."""
    table = lake.table(LATENCY_WINDOWS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        fold(table, latency_windows(batch_df), combine_windows, batch)

    return runner.start(
        events.select("arrival_timestamp", "action", "latency_ms"),
        table,
        process_batch,
        every,
    )


def stream_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived messages into the table of latency windows, and return it."""
    lake = Lake.scratch(spark)
    start_latency_windows(
        lake, stream_archived_messages(Archive(spark, data_dir))
    ).awaitTermination()
    return lake.read(LATENCY_WINDOWS)
