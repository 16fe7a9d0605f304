"""Customer history from CRM exports: an SCD Type 2 dimension and upserts with a change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, struct

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import RAW_CUSTOMERS, SILVER_CUSTOMERS
from smeltlake.operators import running
from smeltlake.operators.change_feed import change_feed
from smeltlake.operators.dedup import last_per_key
from smeltlake.operators.skew import find_hot_keys
from smeltlake.silver.customers import (
    ATTRIBUTES,
    build_attribute_columns,
    clean_customers,
)
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import CRM_CUSTOMERS
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import read_matching_rows
from smeltlake.storage.scratch import stash
from smeltlake.storage.table import Batch

CUSTOMER_DIMENSION = Dataset(
    "gold", "dim_customer", "One row per version of a customer's masked attributes."
)
CUSTOMER_CHANGES = Dataset(
    "silver",
    "silver_customers_changes",
    "What each delivery changed in the customer master.",
    append_only=True,
)


def build_customer_versions(raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per interval in which a customer's attributes were unchanged."""
    keys, order_by = ["customer_id"], ["start_at"]
    hot_keys = find_hot_keys(raw, keys)
    exports = last_per_key(
        raw, ["customer_id", "ingest_timestamp"], ["arrival_no"]
    ).select(
        "customer_id",
        col("ingest_timestamp").alias("start_at"),
        struct(*build_attribute_columns()).alias("state"),
    )
    with_previous = running.scan(
        exports,
        keys,
        order_by,
        {"earlier": running.nearest("state", running.PRECEDING)},
        hot_keys,
    )
    version_starts = with_previous.filter(
        ~col("state").eqNullSafe(col("earlier"))
    ).drop("earlier")
    aggregates = {
        "version_no": running.total(lit(1), running.THROUGH_CURRENT_ROW),
        "end_at": running.nearest("start_at", running.FOLLOWING),
    }
    versions = running.scan(version_starts, keys, order_by, aggregates, hot_keys)
    return versions.select(
        "customer_id", col("version_no").cast("int"), "start_at", "end_at", "state.*"
    )


def build_versions_from_archive(archive: Archive) -> DataFrame:
    """Build customer versions from an archive without writing any tables."""
    return build_customer_versions(bronze.accepted(archive, RAW_CUSTOMERS))


def upsert_delivery(lake: Lake, raw: DataFrame, delivery_date: date) -> None:
    """Upsert a delivery of bronze rows into the customer master and append its changes to the change feed.

    Deliveries must arrive in date order; one dated on or before the last is skipped as a replay.
    The change feed is committed first, so a failure between the two commits loses no changes.
    """
    target = lake.table(SILVER_CUSTOMERS)
    batch = Batch("deliveries", delivery_date.toordinal())
    if target.commit().includes(batch):
        return
    incoming = stash(
        clean_customers(raw).withColumn(SILVER_CUSTOMERS.stamp, current_timestamp())
    )
    existing = read_matching_rows(target, incoming, ["customer_id"])
    compare_cols = ["customer_id", *ATTRIBUTES]
    before = incoming.limit(0) if existing is None else existing
    changes = change_feed(
        before.select(*compare_cols), incoming.select(*compare_cols), ["customer_id"]
    )
    lake.table(CUSTOMER_CHANGES).append(
        changes.select(lit(delivery_date).alias("delivery_date"), "*"), batch
    )
    target.update(existing, incoming, batch, SILVER_CUSTOMERS.rules)


def customers_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 customer dimension from the archived exports and return it."""
    return Lake.scratch(spark).publish(
        CUSTOMER_DIMENSION, build_versions_from_archive(Archive(spark, data_dir))
    )


def customers_merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived exports quarter by quarter and return the change feed for all commits."""
    lake = Lake.scratch(spark)
    for quarter_start, delivery in Archive(spark, data_dir).quarters(CRM_CUSTOMERS):
        upsert_delivery(lake, bronze.accepted(delivery, RAW_CUSTOMERS), quarter_start)
    return lake.read(CUSTOMER_CHANGES).withColumnRenamed(
        "delivery_date", "commit_quarter"
    )
