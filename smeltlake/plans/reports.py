"""Publish analytics and audit reports by name as tables in the `reports` zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from smeltlake import catalog
from smeltlake.analytics import customers, events, orders
from smeltlake.gold.products import aggregate_monthly_sales, top_products
from smeltlake.ml.training_set import class_balance
from smeltlake.quality import audits
from smeltlake.quality.profiles import MONITORED_COLUMNS, silver_profile
from smeltlake.silver.orders import read_current_orders
from smeltlake.storage.lake import Dataset, Lake

ORDER_BOOK_DAYS = 366


@dataclass(frozen=True)
class Report:
    """A report's description and the function that computes it from a lake and a run date."""

    comment: str
    compute: Callable[[Lake, date], DataFrame]


REPORTS = {
    "segment_summary": Report(
        "Customers, revenue and churn per country and value segment.",
        lambda lake, _: customers.segment_summary(lake.read(catalog.GOLD_CUSTOMER_360)),
    ),
    "cohort_retention": Report(
        "How many buyers of each monthly cohort order again.",
        lambda lake, _: customers.cohort_retention(read_current_orders(lake)),
    ),
    "top_products": Report(
        "Each month's ten best products.",
        lambda lake, _: top_products(
            aggregate_monthly_sales(read_current_orders(lake))
        ),
    ),
    "order_book": Report(
        "Orders and revenue per status at the start of each day of the past year.",
        lambda lake, run_date: orders.order_book(
            lake.read(catalog.SILVER_ORDERS),
            run_date - timedelta(ORDER_BOOK_DAYS),
            run_date,
        ),
    ),
    "status_transitions": Report(
        "How orders move between statuses, and how long they stay.",
        lambda lake, _: orders.summarize_transitions(
            orders.compute_status_transitions(lake.read(catalog.SILVER_ORDERS))
        ),
    ),
    "trailing_buyers": Report(
        "Estimated distinct buyers over 1, 7 and 30 days.",
        lambda lake, _: orders.trailing_buyers(read_current_orders(lake)),
    ),
    "daily_sessions": Report(
        "Sessions, conversions and errors per day.",
        lambda lake, _: events.daily_sessions(lake.read(catalog.SILVER_EVENTS)),
    ),
    "latency_percentiles": Report(
        "Median and tail delivery latency per day and action.",
        lambda lake, _: events.latency_percentiles(
            lake.read(catalog.SILVER_STREAM_EVENTS)
        ),
    ),
    "class_balance": Report(
        "The balance of the churn label.",
        lambda lake, _: class_balance(lake.read(catalog.GOLD_ML_CUSTOMER_FEATURES)),
    ),
    "silver_profile": Report(
        "Null counts and estimated distinct counts of the silver columns.",
        lambda lake, _: silver_profile(*map(lake.read, MONITORED_COLUMNS)),
    ),
    "cast_failures": Report(
        "The bronze values that become null when they are read as times and numbers.",
        lambda lake, _: audits.cast_failures(
            {dataset: lake.read(dataset) for dataset in audits.TEXT_PARSERS_BY_DATASET}
        ),
    ),
    "irregular_orders": Report(
        "The orders whose change log is irregular.",
        lambda lake, _: audits.irregular_orders(lake.read(catalog.RAW_CDC_ORDERS)),
    ),
    "resent_events": Report(
        "The events that landed more than once.",
        lambda lake, _: audits.resent_events(lake.read(catalog.RAW_EVENTS)),
    ),
    "landing_delays": Report(
        "How late events and order changes land.",
        lambda lake, _: audits.landing_delays(
            lake.read(catalog.RAW_EVENTS), lake.read(catalog.RAW_CDC_ORDERS)
        ),
    ),
}


def publish_report(lake: Lake, name: str, run_date: date) -> DataFrame:
    """Compute the named report, overwrite its table, and return the published rows."""
    report = REPORTS[name]
    return lake.publish(
        Dataset("reports", name, report.comment, stamp="updated_at"),
        report.compute(lake, run_date),
    )
