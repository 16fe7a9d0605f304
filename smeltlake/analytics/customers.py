"""Reports on customer segments, cohorts and churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    months_between,
    trunc,
    try_divide,
    when,
)

from smeltlake.dates import MONTHLY_RUN_DATES
from smeltlake.features.backfill import archived_feature_history
from smeltlake.functions import money
from smeltlake.gold.customers import build_profiles_from_archive
from smeltlake.operators.order_stats import with_median
from smeltlake.silver.orders import read_archived_orders, with_revenue
from smeltlake.sources.archive import Archive
from smeltlake.storage.scratch import stash

NEW_CUSTOMER = "New"


def segment_summary(profiles: DataFrame) -> DataFrame:
    """Aggregate customer counts, revenue and churn by country and value segment."""
    group_cols = ["country", "customer_segment"]
    profiles = stash(
        profiles.select(*group_cols, "total_orders", "total_revenue", "is_churned")
    )
    revenue = money.from_double(col("total_revenue"))
    summary = profiles.groupBy(*group_cols).agg(
        count("*").alias("customer_count"),
        count("total_orders").alias("buyer_count"),
        count_if("is_churned").alias("churned_count"),
        try_divide(count_if("is_churned"), count("is_churned")).alias("churn_rate"),
        money.total(revenue).alias("total_revenue"),
        money.total(when(col("is_churned"), revenue)).alias("churned_revenue"),
    )
    return with_median(
        summary, profiles, group_cols, "total_revenue"
    ).withColumnRenamed("median", "median_revenue")


def compute_segment_transitions(
    feature_history: DataFrame, first_date: date
) -> DataFrame:
    """Count segment transitions, newly churned customers and reactivations between consecutive run dates."""
    customer_window = Window.partitionBy("customer_id").orderBy("feature_date")
    transitions = feature_history.select(
        "feature_date",
        lag("customer_segment", default=NEW_CUSTOMER)
        .over(customer_window)
        .alias("from_segment"),
        col("customer_segment").alias("to_segment"),
        lag("is_churned").over(customer_window).alias("was_churned"),
        "is_churned",
    )
    return (
        transitions.filter(col("feature_date") > first_date)
        .groupBy("feature_date", "from_segment", "to_segment")
        .agg(
            count("*").alias("customer_count"),
            count_if(~col("was_churned") & col("is_churned")).alias("newly_churned"),
            count_if(col("was_churned") & ~col("is_churned")).alias("reactivated"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Orders are pre-aggregated to one row per customer and month, which bounds the partition size of both windows.
    """
    customer_months = (
        with_revenue(orders.dropna(subset=["customer_id", "order_date"]))
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(
            count("*").alias("orders"),
            money.sum_amounts(col("revenue")).alias("amount"),
        )
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_later = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohorts = customer_months.groupBy("cohort_month", months_later).agg(
        count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        money.total(col("amount")).alias("revenue"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention_rate": col("active_customers") / cohort_size,
        }
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention from the archived orders."""
    return cohort_retention(read_archived_orders(Archive(spark, data_dir)))


def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dashboard's segment summary from the archive."""
    return segment_summary(build_profiles_from_archive(Archive(spark, data_dir)))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month segment transitions from the archive."""
    return compute_segment_transitions(
        archived_feature_history(Archive(spark, data_dir), MONTHLY_RUN_DATES),
        MONTHLY_RUN_DATES[0],
    )
