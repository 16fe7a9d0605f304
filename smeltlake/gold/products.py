"""Monthly product performance and top products by revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    struct,
    trunc,
    try_divide,
    try_sum,
    when,
)

from smeltlake.catalog import GOLD_PRODUCT_PERFORMANCE
from smeltlake.functions import money
from smeltlake.operators.order_stats import with_rank
from smeltlake.silver.orders import read_archived_orders, with_revenue
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Lake
from smeltlake.storage.scratch import stash

TOP_N = 10


def aggregate_monthly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate current orders by product and month, keeping the exact `amount`. The average price is unweighted."""
    return (
        with_revenue(orders)
        .groupBy("product_id", trunc("order_date", "month").alias("analysis_month"))
        .agg(
            try_sum("quantity").alias("units_sold"),
            money.total(col("revenue")).alias("total_revenue"),
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("unique_buyers"),
            avg("price").alias("avg_selling_price"),
            money.sum_amounts(col("revenue")).alias("amount"),
        )
    )


def product_performance(orders: DataFrame) -> DataFrame:
    """Return monthly sales with each product's revenue rank. Ties share a rank and leave a gap."""
    return _rank_by_revenue(aggregate_monthly_sales(orders)).drop("amount")


def top_products(sales: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return each month's top products with their revenue share and previous month's rank."""
    valid_sales = sales.dropna(subset=["product_id", "analysis_month", "total_revenue"])
    ranked = stash(
        _rank_by_revenue(
            valid_sales.select(
                "analysis_month", "product_id", "total_revenue", "amount", "units_sold"
            )
        )
    )
    monthly_totals = ranked.groupBy("analysis_month").agg(
        money.total(col("amount")).alias("month_revenue")
    )
    previous_month = ranked.select(
        add_months("analysis_month", 1).alias("analysis_month"),
        "product_id",
        col("revenue_rank").alias("previous_rank"),
        col("total_revenue").alias("previous_revenue"),
    )
    top_ranked = ranked.filter(col("revenue_rank") <= places).join(
        monthly_totals, "analysis_month"
    )
    return top_ranked.join(
        previous_month, ["analysis_month", "product_id"], "left"
    ).select(
        "analysis_month",
        "product_id",
        "revenue_rank",
        "total_revenue",
        "units_sold",
        try_divide("total_revenue", "month_revenue").alias("revenue_share"),
        "previous_rank",
        "previous_revenue",
    )


def _rank_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank products by revenue within each month, breaking double-precision ties on the exact decimal total."""
    sort_key = when(
        col("total_revenue").isNotNull(), struct("total_revenue", "amount.exact")
    )
    ranked = with_rank(
        stash(sales.withColumn("standing", sort_key)),
        ["analysis_month"],
        "standing",
        "revenue_rank",
    )
    return ranked.drop("standing")


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly product performance from the archive's current orders and return the table."""
    performance = product_performance(read_archived_orders(Archive(spark, data_dir)))
    return Lake.scratch(spark).publish(GOLD_PRODUCT_PERFORMANCE, performance)


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by revenue."""
    return top_products(
        aggregate_monthly_sales(read_archived_orders(Archive(spark, data_dir)))
    )
