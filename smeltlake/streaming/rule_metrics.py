"""Stream silver events and log data quality warning and drop counts per ingest date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import (
    POSITIVE_VALUE,
    RAW_EVENTS,
    SILVER_EVENTS,
    VALID_EVENT_TYPE,
)
from smeltlake.functions import casts
from smeltlake.silver.events import get_event_dedup_state, write_events
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

MONITORED_EVENTS = Dataset(
    "silver",
    "monitored_events",
    "Silver events written by the monitored stream.",
    SILVER_EVENTS.partition_by,
    SILVER_EVENTS.keys,
)
EVENT_RULE_LOG = Dataset(
    "quality",
    "event_rule_log",
    "What each batch added to the rule counts of each ingest day.",
)


def compute_daily_rule_counts(signed_events: DataFrame) -> DataFrame:
    """Count rule outcomes of deduplicated events per ingest date, weighted by `sign` to retract superseded rows."""
    is_written = VALID_EVENT_TYPE.passes
    has_warning = ~POSITIVE_VALUE.passes
    conditions = {
        "checked_rows": lit(True),
        "dropped_rows": ~is_written,
        "written_rows": is_written,
        "warned_rows": has_warning,
        "warned_written_rows": has_warning & is_written,
    }
    by_date = signed_events.withColumn(
        "event_value", casts.parse_double("event_value")
    ).groupBy("ingest_date")
    return by_date.agg(
        *(
            F.sum(col("sign") * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        )
    )


def start_monitored_events(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write valid events from a bronze stream, including those with warnings, and log each batch's rule counts."""
    events = lake.table(MONITORED_EVENTS)
    rule_log = lake.table(EVENT_RULE_LOG)
    dedup_state = get_event_dedup_state(
        lake, MONITORED_EVENTS, ["ingest_date", "event_type", "event_value"]
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with dedup_state.advance(batch_df, batch) as dedup_changes:
            write_events(events, dedup_changes, batch)
            rule_log.append(
                compute_daily_rule_counts(dedup_changes.signed()).withColumn(
                    "batch_no", lit(batch.number)
                ),
                batch,
            )

    return runner.start(
        raw, events, process_batch, every, side_tables=[rule_log, dedup_state.table]
    )


def read_logged_rule_counts(lake: Lake) -> DataFrame:
    """Return the rule counts per ingest date, summed over all logged batches."""
    rule_log = lake.read(EVENT_RULE_LOG)
    sums = (
        F.sum(name).alias(name) for name in rule_log.columns if name.endswith("_rows")
    )
    return rule_log.groupBy("ingest_date").agg(*sums).filter(col("checked_rows") > 0)


def stream_warn_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived events through the silver quality rules, and return the counts per ingest date."""
    lake = Lake.scratch(spark)
    start_monitored_events(
        lake, bronze.read_valid_stream(Archive(spark, data_dir), RAW_EVENTS)
    ).awaitTermination()
    return read_logged_rule_counts(lake)
