"""Enrich real-time events with the customer's country, segment and churn flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from smeltlake.catalog import GOLD_CUSTOMER_360
from smeltlake.gold.customers import build_profiles_from_archive
from smeltlake.operators.skew import join_dimension
from smeltlake.silver.messages import stream_archived_messages
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.scratch import cached
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

EVENT_COLUMNS = (
    "partition_key",
    "sequence_number",
    "arrival_timestamp",
    "user_id",
    "action",
)
PROFILE_COLUMNS = ("country", "customer_segment", "is_churned")

ENRICHED_EVENTS = Dataset(
    "gold", "enriched_stream_events", "Real-time events with their customer's profile."
)


def enrich_events(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each event to its customer profile and flag win-backs (purchases by churned customers)."""
    profile_lookup = profiles.select(
        col("customer_id").alias("user_id"),
        lit(True).alias("is_known"),
        *PROFILE_COLUMNS,
    )
    is_win_back = col("is_churned") & (col("action") == "purchase")
    return (
        join_dimension(events, profile_lookup, ["user_id"])
        .select(
            *EVENT_COLUMNS,
            "is_known",
            *PROFILE_COLUMNS,
            is_win_back.alias("is_win_back"),
        )
        .fillna(False, ["is_known", "is_win_back"])
    )


def start_enrichment(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Enrich each micro-batch of real-time events with the latest published profiles and append it."""
    table = lake.table(ENRICHED_EVENTS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            table.append(enrich_events(batch_df, lake.read(GOLD_CUSTOMER_360)), batch)

    return runner.start(events.select(*EVENT_COLUMNS), table, process_batch, every)


def stream_segment_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's profiles, enrich its message stream with them, and return the events."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    lake.publish(GOLD_CUSTOMER_360, build_profiles_from_archive(archive))
    start_enrichment(lake, stream_archived_messages(archive)).awaitTermination()
    return lake.read(ENRICHED_EVENTS)
