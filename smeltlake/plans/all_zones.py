"""Run the end-to-end pipeline from the landing folders to gold, and reconcile row counts across zones."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from smeltlake import catalog
from smeltlake.operators.expectations import ROWS_READ
from smeltlake.plans.bronze_zone import start_bronze
from smeltlake.plans.gold_zone import run_gold
from smeltlake.plans.silver_zone import run_silver
from smeltlake.session import map_in_parallel, create_small_df
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.streaming import runner

REPORT_SCHEMA = "feed string, landed_rows bigint, bronze_rows bigint, silver_rows bigint, gold_rows bigint"


@dataclass(frozen=True)
class FeedLineage:
    """A feed's table in each zone, and the SQL aggregate that counts the feed's rows represented in gold."""

    feed: str
    bronze: Dataset
    silver: Dataset
    gold: Dataset | None = None
    gold_rows: str = "count(*)"


FEED_LINEAGES = (
    FeedLineage(
        "events",
        catalog.RAW_EVENTS,
        catalog.SILVER_EVENTS,
        catalog.GOLD_CUSTOMER_360,
        "sum(total_events)",
    ),
    FeedLineage(
        "orders",
        catalog.RAW_CDC_ORDERS,
        catalog.SILVER_ORDERS,
        catalog.GOLD_DAILY_REVENUE,
        "sum(total_orders)",
    ),
    FeedLineage(
        "customers",
        catalog.RAW_CUSTOMERS,
        catalog.SILVER_CUSTOMERS,
        catalog.GOLD_ML_CUSTOMER_FEATURES,
    ),
    FeedLineage("bus", catalog.RAW_BUS_RECORDS, catalog.SILVER_STREAM_EVENTS),
)


def run_all_zones(
    lake: Lake, stream_name: str, run_date: date, landing_root: str | None = None
) -> DataFrame:
    """Run bronze, silver and gold in order, then reconcile row counts. Safe to rerun after an interruption."""
    runner.await_queries(start_bronze(lake, stream_name, landing_root))
    run_silver(lake)
    run_gold(lake, run_date)
    return reconcile_row_counts(lake)


def reconcile_row_counts(lake: Lake) -> DataFrame:
    """Report how many rows landed for each feed, and how many are accounted for in bronze, silver and gold."""

    def count_feed_rows(lineage: FeedLineage) -> tuple:
        bronze_table = lake.table(lineage.bronze)
        commits_df = bronze_table.history().filter(
            col("version") > bronze_table.commit().reset_version
        )
        landed_count = commits_df.agg(F.sum(col("counts")[ROWS_READ])).first()[0]
        gold_count = (
            lake.read(lineage.gold).agg(expr(lineage.gold_rows)).first()[0]
            if lineage.gold
            else 0
        )
        return (
            lineage.feed,
            landed_count or 0,
            lake.count(lineage.bronze),
            lake.count(lineage.silver),
            gold_count or 0,
        )

    return create_small_df(
        lake.spark,
        map_in_parallel(lake.spark, count_feed_rows, FEED_LINEAGES),
        REPORT_SCHEMA,
    )
