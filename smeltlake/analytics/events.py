"""Reports on web events and real-time events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_distinct, count_if

from smeltlake.catalog import SILVER_EVENTS
from smeltlake.dates import SALE_END, SALE_START
from smeltlake.functions import money, utc
from smeltlake.operators.order_stats import approximate_quantiles
from smeltlake.silver.events import read_archived_events
from smeltlake.silver.messages import read_archived_messages
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Lake

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def daily_sessions(events: DataFrame) -> DataFrame:
    """Aggregate session counts, conversions, errors and average duration by session start date."""
    sessions = (
        events.dropna(subset=["session_id", "event_timestamp"])
        .groupBy("session_id")
        .agg(
            utc.day(F.min("event_timestamp")).alias("session_date"),
            count("*").alias("events"),
            bool_or(col("event_type") == "purchase").alias("has_purchase"),
            bool_or(col("event_type") == "error").alias("has_error"),
            F.max("session_duration_seconds").alias("seconds"),
        )
    )
    return sessions.groupBy("session_date").agg(
        utc.is_weekend("session_date").alias("is_weekend"),
        count("*").alias("session_count"),
        F.sum("events").alias("event_count"),
        count_if("has_purchase").alias("purchase_sessions"),
        count_if("has_error").alias("error_sessions"),
        (count_if("has_purchase") / count("*")).alias("conversion_rate"),
        avg("seconds").alias("avg_session_seconds"),
    )


def aggregate_hourly_activity(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate event counts, distinct customers and total value by hour and event type.

    On the stored table, partition pruning limits the scan to the given date range.
    """
    return (
        events.filter(col("event_date").between(first_day, last_day))
        .groupBy("event_date", "event_hour", "event_type", "is_weekend")
        .agg(
            count("*").alias("event_count"),
            count_distinct("customer_id").alias("unique_customers"),
            money.total(money.from_double(col("event_value"))).alias("total_value"),
        )
    )


def latency_percentiles(stream_events: DataFrame) -> DataFrame:
    """Estimate median and tail delivery latency per day and action using mergeable sketches."""
    return (
        stream_events.dropna(subset="latency_ms")
        .groupBy("event_date", "action")
        .agg(
            count("*").alias("event_count"),
            *approximate_quantiles("latency_ms", LATENCY_QUANTILES),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )


def session_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session metrics and purchase conversion rates from the archived events."""
    return daily_sessions(read_archived_events(Archive(spark, data_dir)))


def partition_pruned_scan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = SALE_START,
    last_day: date = SALE_END,
) -> DataFrame:
    """Write archived events to the date-partitioned silver table and report hourly activity.

    The date range defaults to the two-week sale.
    """
    silver_events = Lake.scratch(spark).publish(
        SILVER_EVENTS, read_archived_events(Archive(spark, data_dir))
    )
    return aggregate_hourly_activity(silver_events, first_day, last_day)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latency percentiles of the archived message stream."""
    return latency_percentiles(read_archived_messages(Archive(spark, data_dir)))
