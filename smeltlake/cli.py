"""Command-line interface with one subcommand per scheduled or manually triggered job."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from smeltlake import catalog
from smeltlake.bronze.backfill import backfill_event_files
from smeltlake.bronze.field_report import field_report
from smeltlake.bronze.ingest import load_archive
from smeltlake.bronze.withdrawals import exclude_withdrawn
from smeltlake.features.backfill import backfill_features
from smeltlake.gold.star_schema import publish_star_schema
from smeltlake.governance.analyst_view import (
    ANALYST_CUSTOMERS,
    publish_for_analysts,
    build_strictly_masked_customers,
)
from smeltlake.governance.erasure import erase_customers
from smeltlake.governance.identity import IDENTITY_MAP, resolve_identities
from smeltlake.history.customers import build_customer_versions
from smeltlake.maintenance.compaction import compact
from smeltlake.ml import churn
from smeltlake.ml.monitoring import CONTROL_VERSION
from smeltlake.ml.request_log import log_requests
from smeltlake.ml.scoring import publish_scores
from smeltlake.ml.store import load_model
from smeltlake.operators.change_feed import change_feed
from smeltlake.plans.all_zones import run_all_zones
from smeltlake.plans.bronze_zone import run_bronze
from smeltlake.plans.full_refresh import full_refresh
from smeltlake.plans.gold_zone import compute_control_totals, run_gold
from smeltlake.plans.live import LIVE_JOBS, StreamInputs, run_live
from smeltlake.plans.model_cycle import run_cycle, start_serving
from smeltlake.plans.model_monitoring import monitor_models
from smeltlake.plans.quality_control import DEFAULT_ACTIONS, run_quality_control
from smeltlake.plans.reports import REPORTS, publish_report
from smeltlake.plans.rollback import roll_back_delivery
from smeltlake.plans.silver_zone import run_silver, summarize_silver_tables
from smeltlake.quality.profiles import write_quality_report
from smeltlake.quality.rule_log import read_committed_rule_counts
from smeltlake.session import build_session, create_small_df
from smeltlake.silver.orders import read_current_orders
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import SERVED_SCORES
from smeltlake.storage.lake import Lake

Handler = Callable[..., DataFrame | None]

FILE_TABLES = [dataset.name for dataset in DEFAULT_ACTIONS]
ARGUMENTS = {
    "--stream": {"help": "kafka://SERVERS/TOPIC, or a folder of Parquet records"},
    "--landing": {"help": "the folder in which files arrive (default: ROOT/landing)"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '30 seconds'"
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD (default: today in UTC)",
    },
    "--leak-free": {
        "action": "store_true",
        "help": "the model without the feature that defines the label",
    },
    "--version": {
        "type": int,
        "help": "the model version (default: the newest in Staging)",
    },
    "--baseline": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the feature date to measure drift from",
    },
    "--control": {
        "default": CONTROL_VERSION,
        "help": "the model version that challengers must beat",
    },
    "--fail": {
        "nargs": "*",
        "choices": FILE_TABLES,
        "help": "the tables whose files fail whole (default: orders)",
    },
    "--first": {"type": int, "default": 1, "help": "the first commit"},
    "--last": {"type": int, "help": "the last commit (default: the latest)"},
    "--keys": {
        "nargs": "+",
        "required": True,
        "help": "the columns that identify a row",
    },
    "--since": {
        "type": int,
        "required": True,
        "help": "the table version to compare with",
    },
    "archive": {"help": "a folder with one FEED.parquet per feed"},
    "day": {"type": date.fromisoformat},
    "jobs": {"nargs": "+", "choices": LIVE_JOBS},
    "log": {"help": "Parquet files of scoring requests"},
    "report": {"choices": REPORTS},
    "requests": {"help": "Parquet files with a customer_id column"},
    "run_dates": {"nargs": "+", "type": date.fromisoformat},
    "statement": {},
    "table": {},
    "tables": {"nargs": "+"},
    "zone": {"choices": catalog.ZONES},
}
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler that takes the lake and the given `ARGUMENTS`. Its result is printed."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, arguments
        return handler

    return register


@command("run", "--stream", "--landing", "--run-date")
def _run(
    lake: Lake, stream: str, landing: str | None, run_date: date | None
) -> DataFrame:
    """Run bronze, silver and gold, and reconcile their row counts."""
    return run_all_zones(lake, stream, run_date or _today(), landing)


@command("bronze", "--stream", "--landing", "--every")
def _bronze(
    lake: Lake, stream: str, landing: str | None, every: str | None
) -> DataFrame:
    """Ingest new files and messages."""
    return run_bronze(lake, stream, landing, every)


@command("guard", "--fail", "--landing")
def _guard(lake: Lake, fail: list[str] | None, landing: str | None) -> DataFrame:
    """Ingest new files, quarantining or failing on invalid data, and refresh the alerts."""
    actions = {
        dataset: "fail" if dataset.name in (fail or []) else "quarantine"
        for dataset in DEFAULT_ACTIONS
    }
    return run_quality_control(
        lake, DEFAULT_ACTIONS if fail is None else actions, landing
    )


@command("fields", "table")
def _fields(lake: Lake, table: str) -> DataFrame:
    """Show which fields producers populate in a bronze table, including rescued fields."""
    return field_report(lake, lake.dataset(table))


@command("silver")
def _silver(lake: Lake) -> DataFrame:
    """Update the silver tables."""
    run_silver(lake)
    return summarize_silver_tables(lake)


@command("gold", "--run-date")
def _gold(lake: Lake, run_date: date | None) -> DataFrame:
    """Rebuild the gold tables."""
    run_gold(lake, run_date or _today())
    return compute_control_totals(lake)


@command("live", "jobs", "--stream", "--landing", "--every")
def _live(
    lake: Lake,
    jobs: list[str],
    stream: str | None,
    landing: str | None,
    every: str | None,
) -> None:
    """Run the streaming jobs that maintain auxiliary tables."""
    run_live(StreamInputs(lake, stream, landing), jobs, every)


@command("report", "report", "--run-date")
def _report(lake: Lake, report: str, run_date: date | None) -> DataFrame:
    """Publish an analysis or audit report on the stored tables."""
    return publish_report(lake, report, run_date or _today())


@command("star-schema")
def _star_schema(lake: Lake) -> DataFrame:
    """Publish the order fact table and its dimensions."""
    return publish_star_schema(
        lake,
        read_current_orders(lake),
        build_customer_versions(_read_customer_records(lake)),
    )


@command("analyst-view")
def _analyst_view(lake: Lake) -> DataFrame:
    """Publish customer data for analysts with strict PII masking."""
    return publish_for_analysts(
        lake,
        ANALYST_CUSTOMERS,
        build_strictly_masked_customers(_read_customer_records(lake)),
    )


@command("identities")
def _identities(lake: Lake) -> DataFrame:
    """Publish the identity map linking customer IDs that belong to the same person."""
    return lake.publish(IDENTITY_MAP, resolve_identities(_read_customer_records(lake)))


@command("load-archive", "archive")
def _load_archive(lake: Lake, archive: str) -> None:
    """Seed the bronze tables from a feed archive."""
    load_archive(lake, Archive(lake.spark, archive))


@command("backfill-events", "--landing")
def _backfill_events(lake: Lake, landing: str | None) -> DataFrame:
    """Backfill pending event files and track them in a ledger."""
    return backfill_event_files(lake, landing)


@command("backfill-features", "run_dates")
def _backfill_features(lake: Lake, run_dates: list[date]) -> None:
    """Backfill the feature table as of past run dates."""
    backfill_features(lake, run_dates)


@command("full-refresh", "tables", "--stream", "--landing")
def _full_refresh(
    lake: Lake, tables: list[str], stream: str | None, landing: str | None
) -> DataFrame:
    """Rebuild bronze and silver tables from their sources."""
    return full_refresh(lake, [lake.dataset(name) for name in tables], landing, stream)


@command("withdraw", "day", "--run-date")
def _withdraw(lake: Lake, day: date, run_date: date | None) -> DataFrame:
    """Roll back one day's file delivery from silver and gold."""
    return roll_back_delivery(lake, day, run_date or _today())


@command("train", "--leak-free")
def _train(lake: Lake, leak_free: bool) -> DataFrame:
    """Train, evaluate and save the churn model."""
    return churn.train_and_register(
        lake, churn.LEAK_FREE_CONFIG if leak_free else churn.STANDARD
    ).summary()


@command("score", "--leak-free", "--version")
def _score(lake: Lake, leak_free: bool, version: int | None) -> DataFrame:
    """Score every customer with a saved churn model."""
    return publish_scores(
        lake,
        load_model(
            lake,
            (churn.LEAK_FREE_CONFIG if leak_free else churn.STANDARD).name,
            version,
        ),
    )


@command("model-cycle", "--run-date")
def _model_cycle(lake: Lake, run_date: date | None) -> DataFrame:
    """Publish features for a run date, train a model, and promote it if it passes validation."""
    return run_cycle(lake, run_date or _today(), churn.STANDARD)


@command("log-requests", "log")
def _log_requests(lake: Lake, log: str) -> None:
    """Add scoring requests to the request log."""
    log_requests(lake, lake.spark.read.schema(SERVED_SCORES.ddl).parquet(log))


@command("serve", "--every")
def _serve(lake: Lake, every: str | None) -> None:
    """Score newly logged requests with the model version that was active at request time."""
    start_serving(lake, every).awaitTermination()


@command("monitor", "--baseline", "--control", "--run-date")
def _monitor(
    lake: Lake, baseline: date, control: str, run_date: date | None
) -> DataFrame:
    """Monitor the models for drift, accuracy and underperforming challengers."""
    return monitor_models(lake, run_date or _today(), baseline, control)


@command("quality-report", "zone", "--run-date")
def _quality_report(lake: Lake, zone: str, run_date: date | None) -> DataFrame:
    """Profile every column of a zone."""
    return write_quality_report(lake, zone, run_date or _today())


@command("rule-counts")
def _rule_counts(lake: Lake) -> DataFrame:
    """Show passed and failed row counts for every load, newest first."""
    return read_committed_rule_counts(lake).orderBy("committed_at", ascending=False)


@command("erase", "requests")
def _erase(lake: Lake, requests: str) -> DataFrame:
    """Erase customers from all tables."""
    return erase_customers(lake, lake.spark.read.parquet(requests))


@command("compact", "table")
def _compact(lake: Lake, table: str) -> None:
    """Compact a table's small files."""
    compact(lake.table(lake.dataset(table)))


@command("expire", "table")
def _expire(lake: Lake, table: str) -> None:
    """Expire a table's old versions and print the directories that are safe to delete."""
    for path in lake.table(lake.dataset(table)).forget_earlier_versions():
        print(path)


@command("tables")
def _tables(lake: Lake) -> DataFrame:
    """List the stored tables."""
    rows = [
        (d.zone, d.name, lake.table(d).commit().version, d.comment)
        for d in lake.datasets().values()
    ]
    return create_small_df(
        lake.spark, rows, "zone string, name string, version int, comment string"
    )


@command("changes", "table", "--since", "--keys")
def _changes(lake: Lake, table: str, since: int, keys: list[str]) -> DataFrame:
    """Show the rows that were inserted, updated and deleted since a version."""
    return change_feed(
        lake.read(lake.dataset(table), since), lake.read(lake.dataset(table)), keys
    )


@command("feed", "table", "--first", "--last")
def _feed(lake: Lake, table: str, first: int, last: int | None) -> DataFrame:
    """Show the per-commit change feed of an incrementally updated table."""
    return lake.change_feed(lake.dataset(table), first, last)


@command("sql", "statement")
def _sql(lake: Lake, statement: str) -> DataFrame:
    """Query the stored tables by name."""
    return lake.sql(statement)


def _read_customer_records(lake: Lake) -> DataFrame:
    return exclude_withdrawn(lake, lake.read(catalog.RAW_CUSTOMERS))


def _today() -> date:
    return datetime.now(timezone.utc).date()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        "smeltlake", description="Run a job of the lakehouse."
    )
    parser.add_argument("--root", required=True, help="the storage root of the lake")
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    handler = arguments.pop("handler")
    root = arguments.pop("root")
    max_rows = arguments.pop("show")
    result_df = handler(Lake(build_session(), root), **arguments)
    if result_df is not None:
        result_df.show(max_rows, truncate=False)
