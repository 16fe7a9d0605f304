"""Feed health checks that row-level rules cannot cover: missing deliveries and causes of invalid payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    is_valid_utf8,
    lead,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    when,
)

from smeltlake.functions import json_text, utc
from smeltlake.functions.reuse import with_pushdown_barrier
from smeltlake.session import union_all
from smeltlake.silver.messages import PAYLOAD_SCHEMA
from smeltlake.sources import feeds
from smeltlake.sources.archive import Archive

MONITORED_FEEDS = (
    feeds.LANDING_EVENTS,
    feeds.BUS_RECORDS,
    feeds.CDC_ORDERS,
    feeds.CRM_CUSTOMERS,
    feeds.EVENT_JSON_LINES,
)

# A day's volume is anomalous if it differs from the trailing average by more than this factor.
VOLUME_FACTOR = 2
BASELINE_DAYS = 7


def compute_daily_volumes(records_by_feed: Mapping[feeds.Feed, DataFrame]) -> DataFrame:
    """Count rows for every day in each feed's date range, and label the day `silent`, `low`, `high` or `normal`."""
    arrivals = union_all(
        df.select(lit(feed.name).alias("feed"), utc.day(feed.clock).alias("day"))
        for feed, df in records_by_feed.items()
    )
    next_day = lead("day").over(Window.partitionBy("feed").orderBy("day"))
    active_days = (
        arrivals.groupBy("feed", "day")
        .count()
        .withColumn("quiet_until", date_sub(next_day, 1))
    )
    date_spine = active_days.withColumn(
        "arrival_date", explode(sequence("day", coalesce("quiet_until", "day")))
    )
    filled_count = when(col("arrival_date") == col("day"), col("count")).otherwise(0)

    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("arrival_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    volume_status = (
        when(row_count == 0, "silent")
        .when(row_count * VOLUME_FACTOR < baseline, "low")
        .when(row_count > baseline * VOLUME_FACTOR, "high")
        .otherwise("normal")
    )
    daily_counts = date_spine.select(
        "feed", "arrival_date", filled_count.alias("row_count")
    )
    return daily_counts.withColumn(
        "usual_rows", avg(row_count).over(baseline_window)
    ).withColumn("volume", volume_status)


def summarize_payload_errors(bus_records: DataFrame) -> DataFrame:
    """Return the row count, duplicate count and maximum payload size per day and payload kind."""
    text = col("data").cast("string")
    payload = json_text.parse_strict_struct(make_valid_utf8(text), PAYLOAD_SCHEMA)
    payload_kind = (
        when(
            col("payload.user_id").isNotNull() & col("payload.action").isNotNull(),
            "usable",
        )
        .when(col("payload").isNotNull(), "incomplete")
        .when(text.isNull(), "missing")
        .when(octet_length("data") == 0, "empty")
        .when(~is_valid_utf8(text), "not_utf8")
        .otherwise("not_an_object")
    )
    return (
        bus_records.withColumn("payload", with_pushdown_barrier(payload))
        .groupBy(
            utc.day("arrival_timestamp").alias("arrival_date"),
            payload_kind.alias("payload_kind"),
        )
        .agg(
            count("*").alias("row_count"),
            (count("*") - count_distinct("partition_key", "sequence_number")).alias(
                "reread_rows"
            ),
            F.max(octet_length("data")).alias("largest_bytes"),
        )
    )


def feed_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume of the archived feeds, flagging days with zero, low or high volume."""
    archive = Archive(spark, data_dir)
    return compute_daily_volumes({feed: archive.read(feed) for feed in MONITORED_FEEDS})


def bus_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize why archived messages pass or fail silver validation."""
    return summarize_payload_errors(Archive(spark, data_dir).read(feeds.BUS_RECORDS))
