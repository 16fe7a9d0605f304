"""Customer 360 profiles and the ML feature table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    nullifzero,
    try_divide,
    when,
)

from smeltlake.catalog import GOLD_CUSTOMER_360, GOLD_ML_CUSTOMER_FEATURES
from smeltlake.dates import RUN_DATE
from smeltlake.functions import money, utc
from smeltlake.silver.customers import read_archived_customers
from smeltlake.silver.events import read_archived_events
from smeltlake.silver.orders import read_archived_orders, with_revenue
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Lake

# Customer value segments as (name, minimum revenue), highest first.
SEGMENTS = (("VIP", 10000), ("High Value", 1000), ("Regular", 100))
LOWEST_SEGMENT = "Occasional"

# A customer has churned after more than this many days without an order.
CHURN_DAYS = 90

# Profile columns copied to the feature table unchanged.
COPIED_FEATURES = (
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "completed_orders",
    "total_events",
    "total_sessions",
    "purchase_events",
    "days_since_last_order",
    "is_churned",
)


def aggregate_order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate current orders by customer, regardless of status."""
    return (
        with_revenue(orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            money.total(col("revenue")).alias("total_revenue"),
            money.mean(col("revenue")).alias("avg_order_value"),
            F.max("created_at").alias("last_order_date"),
            F.min("created_at").alias("first_order_date"),
            count_if(col("status") == "completed").alias("completed_orders"),
        )
    )


def aggregate_activity_totals(events: DataFrame) -> DataFrame:
    """Aggregate silver events by customer. `purchase_events` is null, not 0, if there are no purchases."""
    return events.groupBy("customer_id").agg(
        count("*").alias("total_events"),
        count_distinct("session_id").alias("total_sessions"),
        nullifzero(count_if(col("event_type") == "purchase")).alias("purchase_events"),
        F.max("event_timestamp").alias("last_active_date"),
    )


def add_segment_and_churn(totals: DataFrame, run_date: Column) -> DataFrame:
    """Add the value segment and churn flag. The flag is null for customers with no dated order."""
    segment_cases = (
        when(col("total_revenue") >= min_revenue, name)
        for name, min_revenue in SEGMENTS
    )
    days_since_last_order = datediff(run_date, utc.day("last_order_date"))
    return totals.withColumns(
        {
            "customer_segment": coalesce(*segment_cases, lit(LOWEST_SEGMENT)),
            "days_since_last_order": days_since_last_order,
            "is_churned": days_since_last_order > CHURN_DAYS,
        }
    )


def customer_360(
    customers: DataFrame, orders: DataFrame, events: DataFrame, run_date: date
) -> DataFrame:
    """Build one profile per silver customer.

    Orders and events are pre-aggregated to one row per customer, so even a customer with a
    third of all events does not skew the joins.
    """
    with_orders = customers.join(aggregate_order_totals(orders), "customer_id", "left")
    return add_segment_and_churn(
        with_orders.join(aggregate_activity_totals(events), "customer_id", "left"),
        lit(run_date),
    )


def feature_columns(run_date: Column) -> list[Column | str]:
    """Return the column expressions that derive the feature table from customer profiles."""
    has_sessions = col("total_sessions") > 0
    conversion_rate = when(
        has_sessions, try_divide("purchase_events", "total_sessions")
    ).otherwise(0.0)
    return [
        "customer_id",
        *COPIED_FEATURES,
        col("age").alias("customer_age"),
        col("country").alias("customer_country"),
        "customer_segment",
        datediff(run_date, "signup_date").alias("account_age_days"),
        conversion_rate.alias("purchase_conversion_rate"),
    ]


def customer_features(profiles: DataFrame, run_date: date) -> DataFrame:
    """Build one row of ML features per customer profile."""
    return profiles.select(*feature_columns(lit(run_date)))


def build_profiles_from_archive(
    archive: Archive, run_date: date = RUN_DATE
) -> DataFrame:
    """Build customer profiles from an archive without writing any tables."""
    return customer_360(
        read_archived_customers(archive),
        read_archived_orders(archive),
        read_archived_events(archive),
        run_date,
    )


def build_features_from_archive(
    archive: Archive, run_date: date = RUN_DATE
) -> DataFrame:
    """Build customer features from an archive without writing any tables."""
    return customer_features(build_profiles_from_archive(archive, run_date), run_date)


def gold_customer_360(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish customer profiles from the archive and return the table."""
    return Lake.scratch(spark).publish(
        GOLD_CUSTOMER_360,
        build_profiles_from_archive(Archive(spark, data_dir), run_date),
    )


def gold_ml_customer_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish customer features from the archive and return the table."""
    features = build_features_from_archive(Archive(spark, data_dir), run_date)
    return Lake.scratch(spark).publish(GOLD_ML_CUSTOMER_FEATURES, features)
