"""Refresh the four gold tables from the persisted silver tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from smeltlake import catalog
from smeltlake.bronze import rows as bronze
from smeltlake.dates import QUARTER_CLOSE, RUN_DATE
from smeltlake.functions import money
from smeltlake.gold.customers import customer_360, customer_features
from smeltlake.gold.products import product_performance
from smeltlake.gold.revenue import daily_revenue
from smeltlake.plans.runs import numbered_runs
from smeltlake.session import run_in_parallel, union_all
from smeltlake.silver.customers import read_archived_customers
from smeltlake.silver.events import merge_events
from smeltlake.silver.orders import merge_changes, read_current_orders
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.table import Batch


def run_gold(lake: Lake, run_date: date) -> None:
    """Overwrite each gold table, writing customer profiles before customer features.

    All tables are computed from the same version of the order history. A table whose refresh
    fails keeps its previous rows.
    """
    orders = read_current_orders(lake)
    run_in_parallel(
        lake.spark,
        lambda: lake.replace(catalog.GOLD_DAILY_REVENUE, daily_revenue(orders)),
        lambda: lake.replace(
            catalog.GOLD_PRODUCT_PERFORMANCE, product_performance(orders)
        ),
        lambda: refresh_customer_tables(lake, orders, run_date),
    )


def refresh_customer_tables(lake: Lake, orders: DataFrame, run_date: date) -> None:
    """Overwrite the customer profiles, then rebuild the features from the persisted profiles."""
    customers = lake.read(catalog.SILVER_CUSTOMERS)
    events = lake.read(catalog.SILVER_EVENTS)
    profiles = lake.publish(
        catalog.GOLD_CUSTOMER_360, customer_360(customers, orders, events, run_date)
    )
    lake.replace(
        catalog.GOLD_ML_CUSTOMER_FEATURES, customer_features(profiles, run_date)
    )


def compute_control_totals(lake: Lake) -> DataFrame:
    """Compute current gold control totals. The daily and product tables should reconcile, as should the customer tables."""

    def compute_totals(dataset: Dataset) -> DataFrame:
        df = lake.read(dataset)
        churned_count = (
            count_if("is_churned")
            if "is_churned" in df.columns
            else lit(None).cast("bigint")
        )
        return df.agg(
            lit(dataset.name).alias("dataset"),
            count("*").alias("row_count"),
            F.sum(
                "order_count" if "order_count" in df.columns else "total_orders"
            ).alias("order_total"),
            money.total(money.from_double(col("total_revenue"))).alias("revenue_total"),
            churned_count.alias("churned_customers"),
        )

    return union_all(map(compute_totals, catalog.GOLD))


def gold_zone_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold as of Q3 close and year end, and return the control totals for both runs."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)

    def refresh(run_date: date, increment: Archive, snapshot: Archive) -> DataFrame:
        batch = Batch("archive", run_date.toordinal())
        run_in_parallel(
            spark,
            lambda: merge_events(
                lake, bronze.accepted(increment, catalog.RAW_EVENTS), batch
            ),
            lambda: merge_changes(
                lake, bronze.accepted(increment, catalog.RAW_CDC_ORDERS), batch
            ),
            lambda: lake.replace(
                catalog.SILVER_CUSTOMERS, read_archived_customers(snapshot)
            ),
        )
        run_gold(lake, run_date)
        return compute_control_totals(lake)

    quarter_close_totals = refresh(
        QUARTER_CLOSE, archive.before(QUARTER_CLOSE), archive.before(QUARTER_CLOSE)
    )
    return numbered_runs(
        [quarter_close_totals, refresh(RUN_DATE, archive.since(QUARTER_CLOSE), archive)]
    )
