"""Backfill the feature table for past run dates, using only data ingested before each date.

The feeds are read once for all dates. Each row is tagged with the index of the first run that
includes it, rows are aggregated by customer and run, and the totals are carried forward to later
runs. Each window partition holds at most one row per run date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    nullifzero,
    sequence,
    struct,
    try_divide,
    when,
)

from smeltlake.bronze import rows as bronze
from smeltlake.bronze.withdrawals import exclude_withdrawn
from smeltlake.catalog import RAW_CDC_ORDERS, RAW_CUSTOMERS, RAW_EVENTS
from smeltlake.dates import MONTHLY_RUN_DATES
from smeltlake.functions import money
from smeltlake.gold.customers import add_segment_and_churn, feature_columns
from smeltlake.operators.dedup import last_per_key
from smeltlake.silver.customers import build_attribute_columns
from smeltlake.silver.events import clean_events
from smeltlake.silver.orders import ORDER_CHANGE_LOG, with_revenue
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import overwrite_date_partitions

SOURCES = (RAW_CUSTOMERS, RAW_CDC_ORDERS, RAW_EVENTS)

FEATURE_HISTORY = Dataset(
    "gold",
    "customer_feature_history",
    "The feature table of past run dates.",
    "feature_date",
)


def build_feature_history(
    raw_customers: DataFrame,
    raw_changes: DataFrame,
    raw_events: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Build one feature row per run date and customer known as of that date, from the bronze tables."""
    run_dates = sorted(set(run_dates))
    first_run = coalesce(
        *(when(col("ingest_date") < day, run) for run, day in enumerate(run_dates))
    )

    def filter_and_assign_run(df: DataFrame) -> DataFrame:
        return df.filter(col("ingest_date") < run_dates[-1]).withColumn(
            "run", first_run
        )

    last_run = len(run_dates) - 1
    join_keys = ["customer_id", "run"]
    events = clean_events(filter_and_assign_run(raw_events)).withColumn(
        "run", first_run
    )
    totals = (
        _customers_by_run(filter_and_assign_run(raw_customers), last_run)
        .join(
            _orders_by_run(filter_and_assign_run(raw_changes), last_run),
            join_keys,
            "left",
        )
        .join(_activity_by_run(events, last_run), join_keys, "left")
        .withColumn("feature_date", lit(run_dates)[col("run")])
    )
    run_date = col("feature_date")
    return add_segment_and_churn(totals, run_date).select(
        "feature_date", *feature_columns(run_date)
    )


def _add_validity_end(df: DataFrame, key: str, last_run: int) -> DataFrame:
    next_run = lead("run", default=last_run + 1).over(
        Window.partitionBy(key).orderBy("run")
    )
    return df.withColumn("until_run", next_run - 1)


def _explode_runs(df: DataFrame) -> DataFrame:
    return df.withColumn("run", explode(sequence("run", "until_run"))).drop("until_run")


def _customers_by_run(raw: DataFrame, last_run: int) -> DataFrame:
    latest = last_per_key(raw, ["customer_id", "run"], bronze.ARRIVAL_ORDER).select(
        "customer_id", "run", *build_attribute_columns()
    )
    return _explode_runs(_add_validity_end(latest, "customer_id", last_run))


def _orders_by_run(changes: DataFrame, last_run: int) -> DataFrame:
    """Aggregate orders by customer and run.

    A change takes effect in its run only if it is later in CDC sequence than all previously
    ingested changes to that order, and stays in effect until superseded.
    """
    sort_key = struct(*map(expr, ORDER_CHANGE_LOG.order))
    latest = last_per_key(
        ORDER_CHANGE_LOG.sequenced(changes), ["order_id", "run"], ORDER_CHANGE_LOG.order
    )
    is_effective = sort_key == F.max(sort_key).over(
        Window.partitionBy("order_id").orderBy("run")
    )
    versions = _add_validity_end(
        latest.withColumn("leads", is_effective).filter("leads"), "order_id", last_run
    )
    interval_totals = (
        with_revenue(versions.filter(~ORDER_CHANGE_LOG.is_delete))
        .groupBy("customer_id", "run", "until_run")
        .agg(
            count("*").alias("orders"),
            count_if(col("status") == "completed").alias("completed"),
            money.count(col("revenue")).alias("priced"),
            money.sum_amounts(col("revenue")).alias("amount"),
            F.max("created_at").alias("newest_order"),
        )
    )
    revenue = money.total(col("amount"))
    return (
        _explode_runs(interval_totals)
        .groupBy("customer_id", "run")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("completed").alias("completed_orders"),
            revenue.alias("total_revenue"),
            try_divide(revenue, F.sum("priced")).alias("avg_order_value"),
            F.max("newest_order").alias("last_order_date"),
        )
    )


def _activity_by_run(events: DataFrame, last_run: int) -> DataFrame:
    """Compute cumulative activity totals by customer and run.

    Deduplication keeps the first copy of an event, so it is the same in every run that includes it.
    Each session is counted once, in the first run in which it appears.
    """
    sessions = events.groupBy("customer_id", "session_id", "run").agg(
        count("*").alias("events"),
        count_if(col("event_type") == "purchase").alias("purchases"),
    )
    is_first_run = col("run") == F.min("run").over(
        Window.partitionBy("customer_id", "session_id")
    )
    increments = (
        sessions.withColumn("begins", is_first_run & col("session_id").isNotNull())
        .groupBy("customer_id", "run")
        .agg(
            count_if("begins").alias("sessions"),
            *(F.sum(name).alias(name) for name in ("events", "purchases")),
        )
    )
    return (
        _explode_runs(increments.withColumn("until_run", lit(last_run)))
        .groupBy("customer_id", "run")
        .agg(
            F.sum("events").alias("total_events"),
            F.sum("sessions").alias("total_sessions"),
            nullifzero(F.sum("purchases")).alias("purchase_events"),
        )
    )


def archived_feature_history(archive: Archive, run_dates: Sequence[date]) -> DataFrame:
    """Build the feature history from an archive without writing it."""
    return build_feature_history(
        *(bronze.accepted(archive, dataset) for dataset in SOURCES), run_dates
    )


def store_feature_history(
    lake: Lake, features: DataFrame, run_dates: Sequence[date]
) -> None:
    """Overwrite only the given date partitions of the feature history."""
    overwrite_date_partitions(lake.table(FEATURE_HISTORY), run_dates, features)


def backfill_features(lake: Lake, run_dates: Sequence[date]) -> None:
    """Backfill the feature history for the given dates from the stored bronze tables."""
    sources = (exclude_withdrawn(lake, lake.read(dataset)) for dataset in SOURCES)
    store_feature_history(lake, build_feature_history(*sources, run_dates), run_dates)


def feature_backfill_monthly(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MONTHLY_RUN_DATES
) -> DataFrame:
    """Backfill features from the archive (twelve month starts by default) and return the stored history."""
    lake = Lake.scratch(spark)
    store_feature_history(
        lake, archived_feature_history(Archive(spark, data_dir), run_dates), run_dates
    )
    return lake.read(FEATURE_HISTORY)
