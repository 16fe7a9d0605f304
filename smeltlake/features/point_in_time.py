"""Point-in-time feature lookup for scoring requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from smeltlake.functions import money
from smeltlake.gold import order_ledger
from smeltlake.history.customers import build_versions_from_archive
from smeltlake.operators import running
from smeltlake.operators.as_of import as_of_join
from smeltlake.operators.skew import HotKeys, find_hot_keys
from smeltlake.session import run_in_parallel, union_all
from smeltlake.silver.events import read_archived_events
from smeltlake.silver.orders import read_archived_history, with_revenue
from smeltlake.sources import feeds
from smeltlake.sources.archive import Archive

REQUEST_COLUMNS = ("request_id", "customer_id", "scored_at", "churned")


def get_amount_bands(orders: DataFrame) -> list[int | None]:
    """Return the distinct magnitude bands of order revenue. Each band needs its own running total."""
    band, _ = money.to_band(col("revenue"))
    return [
        row[0] for row in with_revenue(orders).select(band).distinct().collect()
    ] or [None]


def compute_features_as_of_requests(
    requests: DataFrame,
    customer_versions: DataFrame,
    order_history: DataFrame,
    events: DataFrame,
    hot_keys: HotKeys | None = None,
    bands: Sequence[int | None] | None = None,
) -> DataFrame:
    """Return one row per request with the customer's attributes, valid orders and activity as of request time.

    Versions and events are unioned into one timeline of updates per customer. This prevents future
    data leakage and avoids a many-to-many join of requests and events for the kiosk account (a hot key).

    Args:
        bands: Result of `get_amount_bands` on the order history or, more cheaply, on its source change log.
    """
    band_by_col = {
        f"revenue_{index}": band
        for index, band in enumerate(bands or get_amount_bands(order_history))
    }
    revenue = sum(
        money.from_band(lit(band).cast("int"), zeroifnull(name))
        for name, band in band_by_col.items()
    )
    attributes = customer_versions.select(
        "customer_id",
        col("start_at").alias("scored_at"),
        struct("age", "country", "lifetime_value").alias("version"),
    )
    activity = events.select(
        "customer_id",
        col("event_timestamp").alias("scored_at"),
        F.hash("event_id").alias("row_id"),
        lit(1).alias("events"),
        col("event_timestamp").alias("last_active_at"),
    )

    measures = {
        "version": running.nearest,
        "last_active_at": running.greatest,
        **dict.fromkeys(("events", "orders", *band_by_col), running.total),
    }
    unique_requests = (
        requests.select(*REQUEST_COLUMNS)
        .distinct()
        .withColumn("row_id", F.hash("request_id"))
    )
    updates = union_all(
        [attributes, _compute_order_deltas(order_history, band_by_col), activity]
    )
    return as_of_join(
        unique_requests,
        updates,
        ["customer_id"],
        "scored_at",
        "row_id",
        measures,
        hot_keys,
    ).select(
        *REQUEST_COLUMNS,
        col("version.age").alias("customer_age"),
        col("version.country").alias("customer_country"),
        "version.lifetime_value",
        zeroifnull("orders").alias("total_orders"),
        revenue.alias("total_revenue"),
        zeroifnull("events").alias("total_events"),
        "last_active_at",
    )


def _compute_order_deltas(
    history: DataFrame, band_by_col: Mapping[str, int | None]
) -> DataFrame:
    """Emit deltas that add each order version to its customer's totals at `start_at` and retract it at `end_at`.

    The deltas cancel exactly in the running totals. Pre-aggregating here would hold one group per version in memory.
    """
    key_cols = ["order_id", "customer_id", "scored_at"]
    boundaries = order_ledger.explode_version_boundaries(
        col("start_at"), col("end_at"), "scored_at"
    )
    entries = order_ledger.build_entries(
        history.select("*", boundaries).dropna(subset=key_cols), key_cols
    )
    sums = (
        when(col("band").eqNullSafe(band), col("amount_sum")).alias(name)
        for name, band in band_by_col.items()
    )
    return entries.select(
        "customer_id", "scored_at", F.hash("order_id").alias("row_id"), "orders", *sums
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up point-in-time features for every request in the archive's scoring log."""
    archive = Archive(spark, data_dir)
    all_feeds = (
        feeds.SERVED_SCORES,
        feeds.CRM_CUSTOMERS,
        feeds.CDC_ORDERS,
        feeds.LANDING_EVENTS,
    )
    versions, history, hot_keys, bands = run_in_parallel(
        spark,
        lambda: build_versions_from_archive(archive),
        lambda: read_archived_history(archive),
        lambda: find_hot_keys(union_all(map(archive.read, all_feeds)), ["customer_id"]),
        lambda: get_amount_bands(archive.read(feeds.CDC_ORDERS)),
    )
    requests = archive.read(feeds.SERVED_SCORES)
    return compute_features_as_of_requests(
        requests, versions, history, read_archived_events(archive), hot_keys, bands
    )
