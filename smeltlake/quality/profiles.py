"""The daily data quality report, and a cheaper approximate profile for the large silver tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from smeltlake import catalog
from smeltlake.bronze.ingest import load_archive
from smeltlake.bronze.rows import INGEST_COLUMNS
from smeltlake.dates import RUN_DATE
from smeltlake.operators.profile import approximate_profile, exact_profile
from smeltlake.session import map_in_parallel, union_all
from smeltlake.silver.customers import read_archived_customers
from smeltlake.silver.events import read_archived_events
from smeltlake.silver.orders import read_archived_history
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import overwrite_date_partitions

MONITORED_COLUMNS = {
    catalog.SILVER_EVENTS: (
        "event_id",
        "event_type",
        "event_timestamp",
        "event_value",
        "customer_id",
        "session_id",
        "page_url",
    ),
    catalog.SILVER_ORDERS: (
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "status",
    ),
    catalog.SILVER_CUSTOMERS: (
        "customer_id",
        "signup_date",
        "age",
        "lifetime_value",
        "country",
    ),
}

QUALITY_REPORT = Dataset(
    "quality",
    "daily_report",
    "A profile of every column, per run date and zone.",
    "run_date",
)


def write_quality_report(lake: Lake, zone: str, run_date: date) -> DataFrame:
    """Profile a zone's existing tables, overwrite its report for the run date, and return it.

    The min and max values of PII columns are themselves PII, so they are set to null.
    """
    datasets = [
        dataset for dataset in catalog.ZONES[zone] if lake.table(dataset).exists()
    ]
    if not datasets:
        raise LookupError(f"the {zone} zone of {lake.root} has no tables yet")
    dfs = map_in_parallel(
        lake.spark, lambda dataset: lake.read(dataset).drop(*INGEST_COLUMNS), datasets
    )
    report = union_all(map(_with_dataset_name, datasets, map(exact_profile, dfs)))
    is_non_pii = ~col("column_name").isin(*catalog.PERSONAL_COLUMNS)
    report = report.withColumns(
        {name: when(is_non_pii, col(name)) for name in ("min_value", "max_value")}
    )

    table = lake.table(QUALITY_REPORT)
    date_filter = col("run_date") == run_date
    zone_filter = col("zone") == zone
    zone_report = report.withColumns({"zone": lit(zone), "run_date": lit(run_date)})
    other_zone_reports = (
        [table.read().filter(date_filter & ~zone_filter)] if table.exists() else []
    )
    overwrite_date_partitions(
        table, [run_date], union_all([zone_report, *other_zone_reports])
    )
    return table.read().filter(date_filter & zone_filter).select(*report.columns)


def silver_profile(
    events: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return exact null counts and approximate distinct counts for the monitored silver columns."""
    tables = zip(MONITORED_COLUMNS.items(), (events, orders, customers), strict=True)
    return union_all(
        _with_dataset_name(dataset, approximate_profile(df.select(*columns)))
        for (dataset, columns), df in tables
    )


def _with_dataset_name(dataset: Dataset, profile: DataFrame) -> DataFrame:
    return profile.select(lit(dataset.name).alias("dataset"), "*")


def daily_quality_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the archive into bronze, then write and return the bronze quality report."""
    return write_quality_report(
        load_archive(Lake.scratch(spark), Archive(spark, data_dir)), "bronze", run_date
    )


def approx_silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate profile of the archive's silver events, order versions and customers."""
    archive = Archive(spark, data_dir)
    return silver_profile(
        read_archived_events(archive),
        read_archived_history(archive),
        read_archived_customers(archive),
    )
