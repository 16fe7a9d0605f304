"""Tests that streaming results match batch results regardless of batch boundaries, input order and restarts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from smeltlake import catalog
from smeltlake.bronze import json_lines
from smeltlake.bronze import rows as bronze
from smeltlake.bronze.ingest import start_ingest
from smeltlake.gold.customers import build_profiles_from_archive
from smeltlake.history import order_copy
from smeltlake.silver.events import start_silver_events
from smeltlake.silver.messages import (
    stream_archived_messages,
    start_silver_stream_events,
)
from smeltlake.silver.orders import start_silver_orders
from smeltlake.sources import feeds
from smeltlake.sources.archive import Archive
from smeltlake.storage.files import Folder
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.table import Table
from smeltlake.streaming import (
    activity,
    dedup,
    enrichment,
    latency,
    purchase_match,
    revenue,
    rule_metrics,
    sessions,
)
from tests import odd_feeds
from tests.support import assert_same_table, list_data_files, records, rows, run_spec

NUM_BATCHES = 3
CRASH_MESSAGE = "the process was stopped"


class CrashingFolder(Folder):
    def create_json(self, name: str, content: dict) -> None:
        super().create_json(name, content)
        raise RuntimeError(CRASH_MESSAGE)


class CrashingLake(Lake):
    """Injects a failure right after each commit, so restarts exercise every state a crash can leave behind."""

    def table(self, dataset: Dataset) -> Table:
        table = super().table(dataset)
        table.folder = CrashingFolder(self.spark, table.folder.path)
        return table


def restart_until_done(start_query: Callable[[], StreamingQuery]) -> int:
    """Run a streaming query to completion, restarting after injected crashes, and return the crash count."""
    for crash_count in range(6):
        try:
            start_query().awaitTermination()
            return crash_count
        except StreamingQueryException as error:
            if CRASH_MESSAGE not in str(error):
                raise
    raise AssertionError("a replayed batch is committed again and again")


def events(archive: Archive):
    return bronze.read_valid_stream(archive, catalog.RAW_EVENTS)


def changes(archive: Archive):
    return bronze.read_valid_stream(archive, catalog.RAW_CDC_ORDERS)


def make_raw_source(feed: feeds.Feed):
    return lambda archive: archive.stream(feed)


def chain_bronze_to_silver(
    dataset: Dataset, start_silver: Callable[[Lake], StreamingQuery]
) -> tuple:
    def start_pipeline(lake: Lake, stream_df) -> StreamingQuery:
        start_ingest(lake, dataset, stream_df).awaitTermination()
        return start_silver(lake)

    return start_pipeline, [make_raw_source(bronze.FEED_BY_DATASET[dataset])]


# Spec name -> (job start function, input stream readers, output dataset or result reader).
STREAMS = {
    "stream_customer_activity": (
        activity.start_live_activity,
        [events],
        activity.LIVE_ACTIVITY,
    ),
    "stream_purchase_order_match": (
        purchase_match.start_purchase_match,
        [events, changes],
        purchase_match.PURCHASE_MATCHES,
    ),
    "silver_events": (
        *chain_bronze_to_silver(catalog.RAW_EVENTS, start_silver_events),
        catalog.SILVER_EVENTS,
    ),
    "silver_orders_scd2": (
        *chain_bronze_to_silver(catalog.RAW_CDC_ORDERS, start_silver_orders),
        catalog.SILVER_ORDERS,
    ),
    "silver_stream_events": (
        *chain_bronze_to_silver(catalog.RAW_BUS_RECORDS, start_silver_stream_events),
        catalog.SILVER_STREAM_EVENTS,
    ),
    "stream_daily_revenue": (
        revenue.start_live_revenue,
        [changes],
        revenue.LIVE_REVENUE,
    ),
    "stream_warn_metrics": (
        rule_metrics.start_monitored_events,
        [events],
        rule_metrics.read_logged_rule_counts,
    ),
    "stream_latency_windows": (
        latency.start_latency_windows,
        [stream_archived_messages],
        latency.LATENCY_WINDOWS,
    ),
    "stream_user_sessions": (
        sessions.start_user_sessions,
        [stream_archived_messages],
        sessions.USER_SESSIONS,
    ),
    "stream_segment_enrichment": (
        enrichment.start_enrichment,
        [stream_archived_messages],
        enrichment.ENRICHED_EVENTS,
    ),
    "events_dedup_latest": (dedup.start_latest_events, [events], dedup.LATEST_EVENTS),
    "orders_scd1_merge": (
        order_copy.start_orders_copy,
        [make_raw_source(feeds.CDC_ORDERS)],
        order_copy.ORDERS_COPY,
    ),
    "json_rescue_ingest": (
        json_lines.start_rescue_ingest,
        [make_raw_source(feeds.EVENT_JSON_LINES)],
        json_lines.RESCUED_EVENTS,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_spec_despite_out_of_order_batches_and_crashes(
    spark, odd_dir, tmp_path, concurrently, name
):
    def assert_matches_spec(name: str) -> None:
        start_job, sources, output = STREAMS[name]
        lake = Lake(spark, str(tmp_path / name / "lake"))
        archive = Archive(spark, str(tmp_path / name / "feeds"))
        if start_job is enrichment.start_enrichment:
            lake.replace(
                catalog.GOLD_CUSTOMER_360,
                build_profiles_from_archive(Archive(spark, odd_dir)),
            )

        def run_batch(batch_id: int, target_lake: Lake) -> int:
            odd_feeds.write_archive(
                tmp_path / name / "feeds",
                odd_feeds.share(batch_id, NUM_BATCHES),
                batch_id,
            )
            return restart_until_done(
                lambda: start_job(target_lake, *(read(archive) for read in sources))
            )

        run_batch(0, lake)
        assert run_batch(1, CrashingLake(spark, lake.root)) > 0
        run_batch(2, lake)
        actual_df = lake.read(output) if isinstance(output, Dataset) else output(lake)
        assert_same_table(actual_df, run_spec(odd_dir, name))

    concurrently(assert_matches_spec)


def test_long_running_stream_compacts_tables(lake, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("smeltlake.streaming.runner.BATCHES_PER_COMPACTION", 2)
    for batch_id in range(2):
        archive = Archive(
            lake.spark,
            odd_feeds.write_archive(tmp_path, odd_feeds.share(batch_id, 2), batch_id),
        )
        sessions.start_user_sessions(
            lake, stream_archived_messages(archive)
        ).awaitTermination()
    assert [
        len(list_data_files(lake.table(dataset)))
        for dataset in (sessions.USER_SESSIONS, sessions.SEEN_RECORDS)
    ] == [1, 1]
    assert_same_table(
        lake.read(sessions.USER_SESSIONS), run_spec(odd_dir, "stream_user_sessions")
    )


def test_bounded_dedup_emits_every_id_unmodified_without_duplicates_within_window(
    spark, odd_dir
):
    input_events = {
        event["arrival_no"]: event for event in records(run_spec(odd_dir, "raw_events"))
    }
    emitted = dedup.events_dedup_bounded_state(spark, odd_dir).withColumnRenamed(
        "landed_at", "ingest_timestamp"
    )
    emitted = records(emitted)
    assert {event["event_id"] for event in emitted} == {
        event["event_id"] for event in input_events.values()
    }
    arrivals = sorted(
        (event["event_id"], event["ingest_timestamp"]) for event in emitted
    )
    gaps = [
        next_ts - prev_ts
        for (prev_id, prev_ts), (next_id, next_ts) in pairwise(arrivals)
        if prev_id == next_id
    ]
    assert min(gaps) >= timedelta(hours=48)
    assert all(
        event.items() <= input_events[event["arrival_no"]].items() for event in emitted
    )


def test_bounded_dedup_state_size_depends_on_window_not_input_size(lake, tmp_path):
    schema = odd_feeds.tables()["landing_events"].schema
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    hourly_events = [
        {
            "arrival_no": hour,
            "event_id": str(hour),
            "event_timestamp": "",
            "landed_at": start + timedelta(hours=hour),
        }
        for hour in range(14 * 24)
    ]
    data_dir = odd_feeds.write_archive(
        tmp_path, {"landing_events": pa.Table.from_pylist(hourly_events[::-1], schema)}
    )
    replay_df = Archive(lake.spark, data_dir).replay(
        feeds.LANDING_EVENTS, dedup.OUTPUT_COLUMNS, days_per_batch=2
    )
    query = dedup.start_bounded_dedup(
        lake, bronze.filter_valid_records(replay_df, catalog.RAW_EVENTS)
    )
    query.awaitTermination()
    # State covers the 48h dedup window, the 48h watermark delay and one 2-day batch,
    # because the watermark only advances between batches.
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        <= 48 + 48 + 2 * 24
    )
    assert lake.count(dedup.RECENTLY_UNIQUE_EVENTS) == len(hourly_events)


def test_bounded_dedup_state_survives_crashes_and_expires_after_window(lake, tmp_path):
    schema = odd_feeds.tables()["landing_events"].schema
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    archive = Archive(lake.spark, str(tmp_path))
    crashing_lake = CrashingLake(lake.spark, lake.root)
    for batch_id, (event_id, hours) in enumerate(
        [("a", 0), ("a", 47), ("b", 200), ("a", 201)]
    ):
        event = {
            "arrival_no": batch_id,
            "event_id": event_id,
            "event_timestamp": "1970-01-01",
        }
        batch = pa.Table.from_pylist(
            [event | {"landed_at": start + timedelta(hours=hours)}], schema
        )
        odd_feeds.write_archive(tmp_path, {"landing_events": batch}, batch_id)
        restart_until_done(
            lambda: dedup.start_bounded_dedup(crashing_lake, events(archive))
        )
    assert rows(lake.read(dedup.RECENTLY_UNIQUE_EVENTS).select("arrival_no")) == [
        (0,),
        (2,),
        (3,),
    ]
