"""Track order changes caused by late-arriving data and truncates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, when

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import RAW_CDC_ORDERS, SILVER_ORDERS
from smeltlake.dates import QUARTER_CLOSE
from smeltlake.history.order_copy import IS_TRUNCATE
from smeltlake.operators import running, scd
from smeltlake.operators.change_feed import change_feed, diff_snapshots
from smeltlake.silver.orders import (
    ORDER_COLUMNS,
    ORDER_FIELDS,
    ORDER_CHANGE_LOG,
    read_archived_orders,
    merge_changes,
)
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import CDC_ORDERS
from smeltlake.storage.lake import Dataset, Lake

ORDER_CHANGES = Dataset(
    "silver", "orders_changes", "The changes between two states of the current orders."
)


def find_changed_versions(old_history: DataFrame, new_history: DataFrame) -> DataFrame:
    """Return the order versions that a merge inserted, updated or removed."""
    keys = ["order_id", "start_at"]
    compare_cols = [*keys, *ORDER_FIELDS, "end_at"]
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "removed")
        .otherwise("updated")
    )
    return diff_snapshots(
        old_history.select(*compare_cols), new_history.select(*compare_cols), keys
    ).select(
        *keys,
        action.alias("merge_action"),
        *(coalesce("new", "old")[name].alias(name) for name in ORDER_FIELDS),
        col("old.end_at").alias("old_end_at"),
        col("new.end_at").alias("new_end_at"),
    )


def build_history_with_truncates(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 order history from raw CDC records. A truncate closes every version open at that time."""
    changes = bronze.filter_valid_records(records, RAW_CDC_ORDERS).select(
        *ORDER_COLUMNS, "operation", "arrival_no"
    )
    next_delete = running.nearest(
        when(ORDER_CHANGE_LOG.is_delete, col("updated_at")), running.FOLLOWING
    )
    history = scd.build_history(changes, ORDER_CHANGE_LOG, deleted_at=next_delete)
    truncates = records.filter(IS_TRUNCATE).select(
        col("updated_at").alias("truncated_at")
    )
    versions = scd.with_next_truncate(
        history.filter(~ORDER_CHANGE_LOG.is_delete), truncates
    )

    original_end_at = col("end_at")
    end_at = least("end_at", "truncated_at")
    closed_by = (
        when(~end_at.eqNullSafe(original_end_at), "truncate")
        .when(original_end_at == col("deleted_at"), "delete")
        .when(original_end_at.isNotNull(), "change")
    )
    valid_versions = versions.filter(~col("truncated_at").eqNullSafe(col("start_at")))
    return valid_versions.select(
        "order_id",
        "start_at",
        end_at.alias("end_at"),
        closed_by.alias("closed_by"),
        *ORDER_FIELDS,
    )


def orders_scd2_late_merge(
    spark: SparkSession, data_dir: str, delivery_start: date = QUARTER_CLOSE
) -> DataFrame:
    """Load the history before `delivery_start`, merge all later arrivals and return the changed versions."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    merge_changes(lake, bronze.accepted(archive.before(delivery_start), RAW_CDC_ORDERS))
    merge_changes(lake, bronze.accepted(archive.since(delivery_start), RAW_CDC_ORDERS))
    return find_changed_versions(
        *lake.read_changed(SILVER_ORDERS, lake.table(SILVER_ORDERS).commit().version)
    )


def orders_scd2_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's order history with truncates applied and the reason each version was closed."""
    return build_history_with_truncates(Archive(spark, data_dir).read(CDC_ORDERS))


def orders_change_feed(
    spark: SparkSession, data_dir: str, since: date = QUARTER_CLOSE
) -> DataFrame:
    """Publish the change feed between the orders snapshot as of `since` and the current snapshot."""
    archive = Archive(spark, data_dir)
    old, new = (
        read_archived_orders(snapshot).select(*ORDER_COLUMNS)
        for snapshot in (archive.before(since), archive)
    )
    return Lake.scratch(spark).publish(
        ORDER_CHANGES, change_feed(old, new, ["order_id"])
    )
