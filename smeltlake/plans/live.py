"""Start the streaming side tables of a lake by name, fed from its landing folders and its message stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze import rows as bronze
from smeltlake.bronze.csv_exports import start_branch_ingest
from smeltlake.bronze.json_lines import start_rescue_ingest
from smeltlake.catalog import RAW_BUS_RECORDS, RAW_CDC_ORDERS, RAW_EVENTS
from smeltlake.history.order_copy import start_orders_copy
from smeltlake.silver.messages import clean_messages
from smeltlake.sources import landing
from smeltlake.sources.bus import read_bus
from smeltlake.storage.lake import Lake
from smeltlake.streaming import runner
from smeltlake.streaming.activity import start_live_activity
from smeltlake.streaming.dedup import start_bounded_dedup, start_latest_events
from smeltlake.streaming.enrichment import start_enrichment
from smeltlake.streaming.latency import start_latency_windows
from smeltlake.streaming.purchase_match import start_purchase_match
from smeltlake.streaming.revenue import start_live_revenue
from smeltlake.streaming.rule_metrics import start_monitored_events
from smeltlake.streaming.sessions import start_user_sessions


@dataclass(frozen=True)
class StreamInputs:
    """Streaming sources available to live jobs."""

    lake: Lake
    stream_name: str | None = None
    landing_root: str | None = None

    def events(self) -> DataFrame:
        """Read web events that pass the bronze validation rules."""
        return bronze.filter_valid_records(
            landing.read_landing(self.lake, landing.EVENTS, self.landing_root),
            RAW_EVENTS,
        )

    def change_records(self) -> DataFrame:
        """Read all order CDC records, including truncates."""
        return landing.read_landing(self.lake, landing.ORDERS, self.landing_root)

    def changes(self) -> DataFrame:
        """Read order CDC records that pass the bronze validation rules."""
        return bronze.filter_valid_records(self.change_records(), RAW_CDC_ORDERS)

    def messages(self) -> DataFrame:
        """Read and parse real-time events from the message bus."""
        return clean_messages(
            bronze.filter_valid_records(
                read_bus(self.lake.spark, self.stream_name), RAW_BUS_RECORDS
            )
        )

    def partner_lines(self) -> DataFrame:
        """Read raw lines from the partner event files."""
        return landing.read_partner_lines(self.lake, self.landing_root)

    def branch_files(self) -> DataFrame:
        """Read the raw branch office export files."""
        return landing.read_branch_files(self.lake, self.landing_root)


# Maps each job name to its start function and input stream readers.
LIVE_JOBS: dict[
    str,
    tuple[Callable[..., StreamingQuery], Sequence[Callable[[StreamInputs], DataFrame]]],
] = {
    "revenue": (start_live_revenue, [StreamInputs.changes]),
    "orders-copy": (start_orders_copy, [StreamInputs.change_records]),
    "activity": (start_live_activity, [StreamInputs.events]),
    "latest-events": (start_latest_events, [StreamInputs.events]),
    "recent-events": (start_bounded_dedup, [StreamInputs.events]),
    "rule-metrics": (start_monitored_events, [StreamInputs.events]),
    "purchase-match": (
        start_purchase_match,
        [StreamInputs.events, StreamInputs.changes],
    ),
    "latency": (start_latency_windows, [StreamInputs.messages]),
    "sessions": (start_user_sessions, [StreamInputs.messages]),
    "enrichment": (start_enrichment, [StreamInputs.messages]),
    "partner-events": (start_rescue_ingest, [StreamInputs.partner_lines]),
    "branch-customers": (start_branch_ingest, [StreamInputs.branch_files]),
}


def run_live(
    inputs: StreamInputs, job_names: Sequence[str], trigger_interval: str | None = None
) -> None:
    """Run live jobs concurrently until available data is processed or, with `trigger_interval`, until stopped."""

    def start_query(job_name: str) -> StreamingQuery:
        start_job, readers = LIVE_JOBS[job_name]
        return start_job(
            inputs.lake, *(reader(inputs) for reader in readers), every=trigger_interval
        )

    runner.await_queries(map(start_query, job_names))
