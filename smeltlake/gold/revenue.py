"""Daily revenue and restatements caused by late-arriving changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from smeltlake.catalog import GOLD_DAILY_REVENUE
from smeltlake.dates import QUARTER_CLOSE
from smeltlake.functions import money
from smeltlake.silver.orders import read_archived_orders, with_revenue
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Lake


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate current orders by order date. Empty sums are null and empty counts are 0.

    Revenue and refunds are also stored as exact amounts in hidden columns of the published table.
    """
    revenue = col("revenue")
    is_completed = col("status") == "completed"
    is_refunded = col("status") == "refunded"
    return (
        with_revenue(orders)
        .groupBy("order_date")
        .agg(
            money.total(revenue).alias("total_revenue"),
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("unique_customers"),
            money.mean(revenue).alias("avg_order_value"),
            money.total(when(is_completed, revenue)).alias("completed_revenue"),
            money.total(when(is_refunded, revenue)).alias("refunded_revenue"),
            count_if(is_refunded).alias("refund_count"),
            (count_if(is_refunded) / count("*")).alias("refund_rate"),
            money.sum_amounts(revenue).alias("exact_revenue"),
            money.sum_amounts(when(is_refunded, revenue)).alias("exact_refunded"),
        )
    )


def find_restated_days(
    old: DataFrame, new: DataFrame, closed_before: date
) -> DataFrame:
    """Return closed days whose order count, revenue or refunds differ between two daily revenue snapshots."""

    def select_metrics(snapshot: DataFrame, prefix: str) -> DataFrame:
        return snapshot.filter(col("order_date") < closed_before).select(
            "order_date",
            col("total_orders").alias(f"{prefix}_orders"),
            col("exact_revenue").alias(f"{prefix}_revenue"),
            col("exact_refunded").alias(f"{prefix}_refunded"),
        )

    amount_cols = [
        f"{prefix}_{metric}"
        for metric in ("revenue", "refunded")
        for prefix in ("old", "new")
    ]
    joined = (
        select_metrics(old, "old")
        .join(select_metrics(new, "new"), "order_date", "full")
        .fillna(0)
    )
    joined = joined.withColumns(
        {name: money.zero_if_null(col(name)) for name in amount_cols}
    )
    return joined.filter(
        "old_orders <> new_orders OR old_revenue <> new_revenue OR old_refunded <> new_refunded"
    ).select(
        "order_date",
        "old_orders",
        "new_orders",
        *(money.to_double(col(name)).alias(name) for name in amount_cols),
        money.difference(col("new_revenue"), col("old_revenue")).alias(
            "revenue_change"
        ),
    )


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily revenue from the archive's current orders and return the table."""
    return Lake.scratch(spark).publish(
        GOLD_DAILY_REVENUE,
        daily_revenue(read_archived_orders(Archive(spark, data_dir))),
    )


def revenue_restatement(
    spark: SparkSession, data_dir: str, closed_before: date = QUARTER_CLOSE
) -> DataFrame:
    """Publish daily revenue as of the period close and as of now, then return the restated days."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    for snapshot in (archive.before(closed_before), archive):
        lake.replace(GOLD_DAILY_REVENUE, daily_revenue(read_archived_orders(snapshot)))
    revenue_table = lake.table(GOLD_DAILY_REVENUE)
    return find_restated_days(
        revenue_table.read(version=1), revenue_table.read(), closed_before
    )
