"""Activity totals for customer profiles, updated incrementally from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullifzero
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import RAW_EVENTS, VALID_EVENT_TYPE
from smeltlake.functions import casts
from smeltlake.operators.skew import join_stored_dimension
from smeltlake.silver.events import get_event_dedup_state
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import (
    DedupChanges,
    prefilter_by_first_key,
    read_matching_rows,
)
from smeltlake.storage.scratch import cached, stash
from smeltlake.storage.table import Batch, Table
from smeltlake.streaming import runner

CUSTOMER_KEYS = ["customer_id"]
SESSION_KEYS = ["customer_id", "session_id"]
STATE_COLUMNS = (*SESSION_KEYS, "event_type", "event_timestamp")

LIVE_ACTIVITY = Dataset(
    "gold",
    "live_customer_activity",
    "Events, sessions and purchases per customer.",
    keys=tuple(CUSTOMER_KEYS),
)
SEEN_SESSIONS = Dataset(
    "gold",
    "live_customer_activity_sessions",
    "The sessions that the totals have counted.",
    keys=tuple(SESSION_KEYS),
)


def start_live_activity(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates bronze events, keeping the first, and updates each customer's totals."""
    state = get_event_dedup_state(lake, LIVE_ACTIVITY, STATE_COLUMNS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with state.advance(batch_df, batch) as changes:
            _add_events(lake, *_events_to_count(changes, state.table), batch)

    state_tables = [state.table, lake.table(SEEN_SESSIONS)]
    return runner.start(
        raw.select(*state.columns),
        lake.table(LIVE_ACTIVITY),
        process_batch,
        every,
        side_tables=state_tables,
    )


def _events_to_count(
    changes: DedupChanges, state_table: Table
) -> tuple[DataFrame, DataFrame | None]:
    """Return the events to aggregate and the customers whose totals must be recomputed.

    A max timestamp cannot be retracted incrementally, so when an earlier duplicate supersedes an
    event, that customer's totals are recomputed from the events in the deduplication state.
    """
    if changes.lost is None:
        return changes.gained, None
    recompute_df = stash(changes.lost.select(*CUSTOMER_KEYS).distinct())
    remaining_df = join_stored_dimension(
        state_table.read(), recompute_df, CUSTOMER_KEYS, "semi"
    ).join(changes.lost, "event_id", "anti")
    return changes.gained.unionByName(remaining_df), recompute_df


def _add_events(
    lake: Lake, events_df: DataFrame, recompute_df: DataFrame | None, batch: Batch
) -> None:
    totals_table = lake.table(LIVE_ACTIVITY)
    sessions_table = lake.table(SEEN_SESSIONS)

    def exclude_recomputed(df: DataFrame) -> DataFrame:
        return (
            df
            if recompute_df is None
            else join_stored_dimension(df, recompute_df, CUSTOMER_KEYS, "anti")
        )

    sessions_df = _aggregate_by_session(events_df).withColumn(
        "is_new", col("session_id").isNotNull()
    )
    if sessions_table.exists():
        counted_df = exclude_recomputed(
            prefilter_by_first_key(sessions_table.read(), events_df, SESSION_KEYS)
        )
        sessions_df = sessions_df.join(
            counted_df.withColumn("counted", lit(True)), SESSION_KEYS, "left"
        )
        sessions_df = sessions_df.withColumn(
            "is_new", col("is_new") & col("counted").isNull()
        )

    with cached(sessions_df):
        delta_df = _aggregate_by_customer(
            sessions_df.withColumn("total_sessions", col("is_new").cast("bigint"))
        )
        old_df = read_matching_rows(totals_table, delta_df, CUSTOMER_KEYS)
        if recompute_df is not None:
            old_df = old_df.unionByName(
                read_matching_rows(totals_table, recompute_df, CUSTOMER_KEYS)
            ).distinct()
        new_df = (
            delta_df
            if old_df is None
            else _aggregate_by_customer(
                delta_df.unionByName(exclude_recomputed(old_df)[delta_df.columns])
            )
        )
        totals_table.update(old_df, new_df, batch)
        old_sessions_df = (
            None
            if recompute_df is None
            else read_matching_rows(sessions_table, recompute_df, CUSTOMER_KEYS)
        )
        sessions_table.update(
            old_sessions_df, sessions_df.filter("is_new").select(*SESSION_KEYS), batch
        )


def _aggregate_by_session(events_df: DataFrame) -> DataFrame:
    return (
        events_df.filter(VALID_EVENT_TYPE.condition)
        .dropna(subset=CUSTOMER_KEYS)
        .groupBy(*SESSION_KEYS)
        .agg(
            count("*").alias("total_events"),
            nullifzero(count_if(col("event_type") == "purchase")).alias(
                "purchase_events"
            ),
            F.max(casts.parse_timestamp("event_timestamp")).alias("last_active_date"),
        )
    )


def _aggregate_by_customer(partial_totals_df: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("total_events", "total_sessions", "purchase_events")
    )
    return partial_totals_df.groupBy(*CUSTOMER_KEYS).agg(
        *sums, F.max("last_active_date").alias("last_active_date")
    )


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived events into the live activity table and return its contents."""
    lake = Lake.scratch(spark)
    start_live_activity(
        lake, bronze.read_valid_stream(Archive(spark, data_dir), RAW_EVENTS)
    ).awaitTermination()
    return lake.read(LIVE_ACTIVITY)
