"""Audits that expose data quality issues in the feeds and how the silver rules silently handle them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import (
    RAW_CDC_ORDERS,
    RAW_CUSTOMERS,
    RAW_EVENTS,
    VALID_EVENT_TYPE,
)
from smeltlake.functions import casts, money, utc
from smeltlake.operators import running
from smeltlake.operators.expectations import is_accepted
from smeltlake.operators.skew import join_stored_dimension
from smeltlake.session import create_small_df, union_all
from smeltlake.silver import customers, events
from smeltlake.silver.orders import ORDER_CHANGE_LOG, read_archived_orders, with_revenue
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import CRM_CUSTOMERS, LANDING_EVENTS
from smeltlake.storage.lake import Dataset
from smeltlake.storage.scratch import stash

TEXT_PARSERS_BY_DATASET = {
    RAW_EVENTS: events.TEXT_READERS,
    RAW_CDC_ORDERS: {"unit_price": casts.parse_double},
    RAW_CUSTOMERS: customers.TEXT_PARSERS,
}

# Landing delay buckets as (label, exclusive upper bound in hours).
DELAY_BUCKETS = (
    ("future", 0),
    ("under_12h", 12),
    ("under_2d", 48),
    ("under_7d", 7 * 24),
    ("under_30d", 30 * 24),
)


def cast_failures(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count cast failures for each parsed bronze string column and report the most frequent unparseable value."""

    def unpivot_cast_results(dataset: Dataset, df: DataFrame) -> DataFrame:
        cast_checks = [
            struct(
                lit(name).alias("column_name"),
                col(name).isNull().alias("is_null"),
                when(parser(name).isNull(), col(name)).alias("unreadable"),
            )
            for name, parser in TEXT_PARSERS_BY_DATASET[dataset].items()
        ]
        return df.select(
            lit(dataset.name).alias("dataset"), inline(array(*cast_checks))
        )

    cast_results = union_all(unpivot_cast_results(*item) for item in tables.items())
    count = col("count")
    is_null = col("is_null")
    cast_failed = col("unreadable").isNotNull()
    report = (
        cast_results.groupBy(*cast_results.columns)
        .count()
        .groupBy("dataset", "column_name")
        .agg(
            F.sum(when(is_null, count)).alias("null_count"),
            F.sum(when(~is_null & ~cast_failed, count)).alias("readable_count"),
            F.sum(when(cast_failed, count)).alias("unreadable_count"),
            min_by("unreadable", when(cast_failed, struct(-count, "unreadable"))).alias(
                "top_unreadable"
            ),
            F.max(when(cast_failed, count)).alias("top_unreadable_count"),
        )
    )
    audited_columns = [
        (dataset.name, name)
        for dataset in tables
        for name in TEXT_PARSERS_BY_DATASET[dataset]
    ]
    columns_df = create_small_df(
        cast_results.sparkSession, audited_columns, "dataset string, column_name string"
    )
    return columns_df.join(report, columns_df.columns, "left").fillna(0)


def find_orphan_keys(
    crm_records: DataFrame, orders: DataFrame, silver_events: DataFrame
) -> DataFrame:
    """Return customer IDs in current orders and silver events that have no profile, with the reason.

    Uses a single aggregation over all three inputs instead of joins, which would not match null keys.
    """
    customer_refs = union_all(
        [
            crm_records.select(
                "customer_id", is_accepted(RAW_CUSTOMERS.rules).alias("in_master")
            ),
            with_revenue(orders).select(
                "customer_id", lit(True).alias("is_order"), "revenue"
            ),
            silver_events.select("customer_id", lit(True).alias("is_event")),
        ]
    )
    customer_stats = customer_refs.groupBy("customer_id").agg(
        bool_or("in_master").alias("in_master"),
        F.count("is_order").alias("order_count"),
        money.total(col("revenue")).alias("revenue"),
        F.count("is_event").alias("event_count"),
    )
    reason = (
        when(col("customer_id").isNull(), "null_id")
        .when(~col("in_master"), "rejected")
        .otherwise("unknown")
    )
    orphans = customer_stats.filter(
        "in_master IS NOT TRUE AND order_count + event_count > 0"
    )
    return orphans.select(
        "customer_id", reason.alias("reason"), "order_count", "revenue", "event_count"
    )


def irregular_orders(changes: DataFrame) -> DataFrame:
    """Return orders with out-of-order, tied or null CDC timestamps, changes after a delete, or no insert."""
    updated_at = col("updated_at")
    deleted_at = when(ORDER_CHANGE_LOG.is_delete, updated_at)
    running_aggs = {
        "latest_before": running.greatest(updated_at, running.PRECEDING),
        "deleted_before": running.least(deleted_at, running.PRECEDING),
        "deleted_after": running.least(deleted_at, running.FOLLOWING),
    }
    change_log = changes.select("order_id", "arrival_no", "operation", "updated_at")
    is_change_after_delete = ~ORDER_CHANGE_LOG.is_delete & (
        updated_at > least("deleted_before", "deleted_after")
    )
    anomaly_counts = {
        "unsequenced_changes": count_if(updated_at.isNull()),
        "out_of_order_changes": count_if(updated_at < col("latest_before")),
        "tied_changes": F.count(updated_at) - count_distinct(updated_at),
        "changes_after_delete": count_if(is_change_after_delete),
    }
    return (
        running.scan(change_log, ["order_id"], ["arrival_no"], running_aggs)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("change_count"),
            *(count.alias(name) for name, count in anomaly_counts.items()),
            (~bool_or(col("operation") == "INSERT")).alias("missing_insert"),
        )
        .filter(col("missing_insert") | (greatest(*anomaly_counts) > 0))
    )


def resent_events(raw_events: DataFrame) -> DataFrame:
    """Return duplicate bronze event IDs, flagging those where keeping the first row drops a valid event.

    IDs are counted first so that only the few duplicate rows are compared field by field.
    """
    is_valid = VALID_EVENT_TYPE.passes
    payload = struct(
        *(name for name in LANDING_EVENTS.field_names if name != "event_id")
    )
    first_is_valid = min_by(is_valid, struct(*bronze.ARRIVAL_ORDER))
    duplicate_counts = (
        raw_events.groupBy("event_id")
        .agg(F.count("*").alias("copy_count"))
        .filter(col("copy_count") > 1)
    )
    duplicates = join_stored_dimension(
        raw_events, stash(duplicate_counts), ["event_id"], "inner"
    )
    return duplicates.groupBy("event_id", "copy_count").agg(
        count_distinct(payload).alias("variant_count"),
        count_distinct("source_file").alias("file_count"),
        F.min("ingest_timestamp").alias("first_landed_at"),
        F.max("ingest_timestamp").alias("last_landed_at"),
        (bool_or(is_valid) & ~first_is_valid).alias("valid_copy_lost"),
    )


def landing_delays(raw_events: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Compute the bucketed distribution of delays from event time to ingest time, per dataset and ingest month."""
    delays = union_all(
        df.select(
            lit(dataset.name).alias("dataset"),
            utc.month("ingest_timestamp").alias("ingest_month"),
            utc.micros_between(event_time, "ingest_timestamp").alias("delay"),
        )
        for dataset, df, event_time in (
            (RAW_EVENTS, raw_events, casts.parse_timestamp("event_timestamp")),
            (RAW_CDC_ORDERS, raw_changes, col("updated_at")),
        )
    )
    bucket = when(col("delay").isNull(), "unknown")
    for label, upper_bound_hours in DELAY_BUCKETS:
        bucket = bucket.when(
            col("delay") < upper_bound_hours * utc.MICROS_PER_HOUR, label
        )
    by_bucket = delays.groupBy(
        "dataset", "ingest_month", bucket.otherwise("older").alias("delay_band")
    )
    monthly_total = F.sum("row_count").over(
        Window.partitionBy("dataset", "ingest_month")
    )
    return by_bucket.agg(F.count("*").alias("row_count")).withColumn(
        "row_share", col("row_count") / monthly_total
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived bronze values that become null when cast to date/time or numeric types."""
    archive = Archive(spark, data_dir)
    return cast_failures(
        {
            dataset: bronze.accepted(archive, dataset)
            for dataset in TEXT_PARSERS_BY_DATASET
        }
    )


def orphan_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived orders, revenue and events with no matching customer profile."""
    archive = Archive(spark, data_dir)
    return find_orphan_keys(
        archive.read(CRM_CUSTOMERS),
        read_archived_orders(archive),
        events.read_archived_events(archive),
    )


def cdc_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived orders with CDC sequence anomalies."""
    return irregular_orders(bronze.accepted(Archive(spark, data_dir), RAW_CDC_ORDERS))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events in the archive."""
    return resent_events(bronze.accepted(Archive(spark, data_dir), RAW_EVENTS))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing delays for archived events and order CDC records."""
    archive = Archive(spark, data_dir)
    return landing_delays(
        bronze.accepted(archive, RAW_EVENTS), bronze.accepted(archive, RAW_CDC_ORDERS)
    )
