"""Match purchase events to new orders to find purchases with no corresponding order.

A stream-stream join would need watermarks, which drop late rows, and would pair every purchase
of the kiosk account (a hot key) with every order close to it in time. Instead, both sides are
stored, and each micro-batch recomputes only the matches it may affect, without a pairwise join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import RAW_CDC_ORDERS, RAW_EVENTS
from smeltlake.functions import casts, utc
from smeltlake.operators import running
from smeltlake.operators.ranges import build_range_filter
from smeltlake.operators.skew import find_hot_keys
from smeltlake.session import union_all
from smeltlake.silver.events import get_event_dedup_state
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import DedupChanges, read_matching_rows
from smeltlake.storage.scratch import cached, stash
from smeltlake.storage.table import Batch, Table
from smeltlake.streaming import runner

TOLERANCE_MINUTES = 10
TOLERANCE_MICROS = TOLERANCE_MINUTES * utc.MICROS_PER_MINUTE
PURCHASE_COLUMNS = ("event_id", "customer_id", "event_timestamp")
EVENT_COLUMNS = (*PURCHASE_COLUMNS, "event_type", *bronze.ARRIVAL_ORDER)
PLACEMENT_COLUMNS = ("order_id", "customer_id", "created_at")

PURCHASE_MATCHES = Dataset(
    "gold",
    "purchase_matches",
    "Each purchase event with the orders placed around it.",
    keys=("event_timestamp", "event_id"),
)
PLACEMENTS = Dataset(
    "gold",
    "purchase_matches_placements",
    "When each order was placed, and by whom.",
    keys=("created_at", "order_id", "customer_id"),
)


def match_purchases(purchases: DataFrame, placements: DataFrame) -> DataFrame:
    """For each purchase, count the customer's orders within the time tolerance and find the nearest one.

    Purchases and orders are unioned into one timeline per customer. A running total counts the orders whose
    tolerance interval contains a purchase, and the nearest order is the one immediately before or after it.
    """
    orders = placements.dropna().select(
        "customer_id", "order_id", unix_micros("created_at").alias("at")
    )
    candidates = orders.groupBy("customer_id", "at").agg(
        F.min("order_id").alias("order_id")
    )
    timeline = union_all(
        [
            purchases.withColumn("at", unix_micros("event_timestamp")),
            candidates.select(
                "customer_id", "at", struct("at", "order_id").alias("placement")
            ),
            _compute_order_count_deltas(orders),
        ]
    )
    measures = {
        "in_reach": running.total("change", running.THROUGH_CURRENT_ROW),
        "earlier": running.nearest("placement", running.THROUGH_CURRENT_ROW),
        "later": running.nearest("placement", running.FOLLOWING),
    }
    hot_keys = find_hot_keys(union_all([purchases, orders]), ["customer_id"])
    scanned = running.scan(
        timeline, ["customer_id"], ["at", "event_id"], measures, hot_keys
    ).dropna(subset="event_id")

    def build_distance_key(side: str) -> Column:
        distance = F.abs(col(side)["at"] - col("at"))
        return when(
            distance <= TOLERANCE_MICROS,
            struct(distance.alias("distance"), f"{side}.order_id"),
        )

    nearest_order_id = least(
        build_distance_key("earlier"), build_distance_key("later")
    )["order_id"].alias("order_id")
    return scanned.select(
        *PURCHASE_COLUMNS,
        zeroifnull("in_reach").alias("matching_orders"),
        nearest_order_id,
    )


def _compute_order_count_deltas(orders: DataFrame) -> DataFrame:
    """Return the change in the number of distinct orders within the tolerance at each interval boundary.

    An order inserted several times must count once, so its tolerance intervals are made disjoint.
    Intervals from the same time bucket always overlap and are merged first, bounding the window partition size.
    """
    intervals = orders.groupBy(
        "customer_id", "order_id", floor(col("at") / TOLERANCE_MICROS)
    ).agg(
        (F.min("at") - TOLERANCE_MICROS).alias("opens"),
        (F.max("at") + TOLERANCE_MICROS + 1).alias("closes"),
    )
    previous_end = lag("closes").over(
        Window.partitionBy("customer_id", "order_id").orderBy("opens")
    )
    disjoint = intervals.withColumn("opens", greatest("opens", previous_end))
    boundaries = stack(lit(2), "opens", lit(1), "closes", lit(-1)).alias("at", "step")
    return (
        disjoint.select("customer_id", boundaries)
        .groupBy("customer_id", "at")
        .agg(F.sum("step").alias("change"))
    )


def start_purchase_match(
    lake: Lake, events: DataFrame, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the match table from the bronze event and order CDC streams."""
    matches = lake.table(PURCHASE_MATCHES)
    placements = lake.table(PLACEMENTS)
    dedup_state = get_event_dedup_state(lake, PURCHASE_MATCHES)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_placements = batch_df.select(*PLACEMENT_COLUMNS).dropna().distinct()
        batch_events = batch_df.select(*EVENT_COLUMNS).dropna(subset="event_id")
        with cached(new_placements), dedup_state.advance(
            batch_events, batch
        ) as dedup_changes:
            placements.append(new_placements, batch)
            _recompute_matches(
                matches, dedup_changes, new_placements, placements.read(), batch
            )

    inserts = changes.filter(col("operation") == "INSERT").select(*PLACEMENT_COLUMNS)
    combined_stream = union_all([events.select(*EVENT_COLUMNS), inserts])
    return runner.start(
        combined_stream,
        matches,
        process_batch,
        every,
        side_tables=[placements, dedup_state.table],
    )


def _recompute_matches(
    matches: Table,
    dedup_changes: DedupChanges,
    new_placements: DataFrame,
    placements: DataFrame,
    batch: Batch,
) -> None:
    purchases = dedup_changes.gained.filter(col("event_type") == "purchase")
    purchases = purchases.withColumn(
        "event_timestamp", casts.parse_timestamp("event_timestamp")
    ).select(*PURCHASE_COLUMNS)
    stale = None
    if matches.exists():
        stale = affected = stash(
            _prefilter_by_time(
                matches.read_marked(), "event_timestamp", new_placements, "created_at"
            )
        )
        if dedup_changes.lost is not None:
            stale = affected.unionByName(
                read_matching_rows(matches, dedup_changes.lost, ["event_id"])
            )
            affected = affected.join(dedup_changes.lost, "event_id", "anti")
        purchases = purchases.unionByName(affected.select(*PURCHASE_COLUMNS))
        placements = stash(
            _prefilter_by_time(placements, "created_at", purchases, "event_timestamp")
        )
    matches.update(stale, match_purchases(purchases, placements), batch)


def _prefilter_by_time(
    df: DataFrame, time_column: str, other_df: DataFrame, other_time_column: str
) -> DataFrame:
    """Return a superset of the rows within the time tolerance of an `other_df` row for the same customer.

    Both tables are sorted by time, so the scan can skip data outside the batch's time ranges.
    """
    bucket = utc.slot(other_time_column, TOLERANCE_MINUTES)
    nearby_buckets = other_df.select(
        "customer_id", explode(sequence(bucket - 1, bucket + 1)).alias("slot")
    ).distinct()
    margin = lit(timedelta(minutes=TOLERANCE_MINUTES))
    range_filter = build_range_filter(
        other_df.select(col(other_time_column).alias(time_column)), time_column, margin
    )
    bucketed = df.filter(range_filter).withColumn(
        "slot", utc.slot(time_column, TOLERANCE_MINUTES)
    )
    return bucketed.join(nearby_buckets, ["customer_id", "slot"], "semi").drop("slot")


def stream_purchase_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived events and order changes into the match table, and return it."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    events = bronze.read_valid_stream(archive, RAW_EVENTS)
    changes = bronze.read_valid_stream(archive, RAW_CDC_ORDERS)
    start_purchase_match(lake, events, changes).awaitTermination()
    return lake.read(PURCHASE_MATCHES)
