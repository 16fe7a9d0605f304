"""Reports on orders and their history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import RAW_CDC_ORDERS
from smeltlake.dates import RUN_DATE, YEAR_START
from smeltlake.functions import utc
from smeltlake.gold import order_ledger
from smeltlake.operators import running
from smeltlake.operators.order_stats import with_median
from smeltlake.operators.profile import distinct_sketch
from smeltlake.operators.skew import HotKeys, find_hot_keys
from smeltlake.silver.orders import (
    read_archived_history,
    read_archived_orders,
    build_order_history,
)
from smeltlake.sources.archive import Archive
from smeltlake.storage.scratch import stash

TRAILING_DAYS = (1, 7, 30)


def order_book(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Build start-of-day snapshots of order counts, units and revenue by status for a date range.

    Each order version produces an opening and a closing ledger entry. Only these two entries are
    shuffled, regardless of how many days the version spans, and the running balances have one row per day.
    """
    start_day = utc.next_midnight_day("start_at")
    end_day = utc.next_midnight_day("end_at")
    boundaries = history.select(
        "status",
        "quantity",
        "unit_price",
        order_ledger.explode_version_boundaries(start_day, end_day, "day"),
    )
    boundaries = boundaries.filter(col("day") <= last_day).withColumn(
        "day", greatest("day", lit(first_day))
    )
    daily_deltas = order_ledger.aggregate_balances(
        order_ledger.build_entries(boundaries, ["status", "day"]), ["status", "day"]
    )

    balance_window = Window.partitionBy("status", "band").orderBy("day")
    balances = daily_deltas.select(
        "status",
        "band",
        "day",
        coalesce(date_sub(lead("day").over(balance_window), 1), lit(last_day)).alias(
            "unchanged_until"
        ),
        *(
            F.sum(name).over(balance_window).alias(name)
            for name in order_ledger.BALANCE_COLUMNS
        ),
    )
    snapshot_date = explode(sequence("day", "unchanged_until")).alias("snapshot_date")
    snapshots = balances.filter(col("orders") > 0).select(snapshot_date, "*")
    return order_ledger.summarize_balances(
        snapshots, ["snapshot_date", "status"], "revenue"
    ).drop("balances")


def compute_status_transitions(
    history: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per order status transition, with the `hours` spent in the previous status."""
    keys, order_by = ["order_id"], ["start_at"]
    versions = history.select("order_id", "status", "start_at", "end_at")
    hot_keys = find_hot_keys(versions, keys) if hot_keys is None else hot_keys

    previous_version = {
        "earlier": running.nearest(struct("status", "end_at"), running.PRECEDING)
    }
    versions = running.scan(versions, keys, order_by, previous_version, hot_keys)
    versions = versions.withColumn(
        "is_seamless", col("earlier.end_at").eqNullSafe(col("start_at"))
    )
    status_starts = versions.filter(
        ~(col("is_seamless") & col("earlier.status").eqNullSafe(col("status")))
    )

    previous_status = {
        "left": running.nearest(struct("status", "start_at"), running.PRECEDING)
    }
    status_starts = running.scan(
        status_starts.drop("earlier", "end_at"),
        keys,
        order_by,
        previous_status,
        hot_keys,
    )
    return status_starts.filter("is_seamless").select(
        "order_id",
        col("left.status").alias("from_status"),
        col("status").alias("to_status"),
        (utc.micros_between("left.start_at", "start_at") / utc.MICROS_PER_HOUR).alias(
            "hours"
        ),
    )


def summarize_transitions(transitions: DataFrame) -> DataFrame:
    """Aggregate transition counts, distinct orders and time in the previous status for each status pair."""
    group_cols = ["from_status", "to_status"]
    transitions = stash(transitions)
    summary = transitions.groupBy(*group_cols).agg(
        count("*").alias("transition_count"),
        count_distinct("order_id").alias("order_count"),
        avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )
    return with_median(summary, transitions, group_cols, "hours").select(
        *group_cols,
        "transition_count",
        "order_count",
        "avg_hours",
        col("median").alias("median_hours"),
        "max_hours",
    )


def trailing_buyers(
    orders: DataFrame, window_sizes: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct buyers in trailing windows ending on each order date by merging daily HLL sketches."""
    daily_orders = orders.dropna(subset="order_date").groupBy("order_date")
    daily_orders = daily_orders.agg(
        count("*").alias("orders"), distinct_sketch(col("customer_id")).alias("buyers")
    )
    age_days = col("age")
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(age_days < days, col("buyers")))).alias(
            f"customers_{days}d"
        )
        for days in window_sizes
    )
    return (
        daily_orders.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_sizes) - 1)))
        )
        .groupBy(date_add("order_date", age_days).alias("order_date"))
        .agg(F.max(when(age_days == 0, col("orders"))).alias("order_count"), *estimates)
        .dropna(subset="order_count")
    )


def order_book_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = YEAR_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Build daily order book snapshots from the archive, year to date by default."""
    return order_book(
        read_archived_history(Archive(spark, data_dir)), first_day, last_day
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions for the archived orders."""
    changes = bronze.accepted(Archive(spark, data_dir), RAW_CDC_ORDERS)
    return summarize_transitions(
        compute_status_transitions(
            build_order_history(changes), find_hot_keys(changes, ["order_id"])
        )
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing 7 and 30 days from the archived orders."""
    return trailing_buyers(read_archived_orders(Archive(spark, data_dir)))
