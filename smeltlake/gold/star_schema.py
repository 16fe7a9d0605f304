"""A star schema for BI tools: order facts with date, product and SCD Type 2 customer dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayname, dayofmonth, month, quarter, struct, year

from smeltlake.functions import money, utc
from smeltlake.history.customers import CUSTOMER_DIMENSION, build_versions_from_archive
from smeltlake.operators import running
from smeltlake.operators.as_of import as_of_join
from smeltlake.session import map_in_parallel
from smeltlake.silver.orders import read_archived_orders, with_revenue
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.scratch import cached, stash

ORDER_FACTS = Dataset(
    "gold", "fact_orders", "One row per current order, with the keys of its dimensions."
)
DATE_DIMENSION = Dataset(
    "gold", "dim_date", "The calendar columns of every order date."
)
PRODUCT_DIMENSION = Dataset(
    "gold", "dim_product", "Every ordered product, with its first and last order date."
)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact's foreign key has no matching dimension row."""


def date_key(date_col: str) -> Column:
    """Convert a date column to an integer key in yyyyMMdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension with one row per order date."""
    order_dates = orders.select(col("order_date").alias("date")).dropna().distinct()
    return order_dates.select(
        date_key("date").alias("date_key"),
        "date",
        year("date").alias("year"),
        quarter("date").alias("quarter"),
        month("date").alias("month"),
        dayname("date").alias("weekday"),
        utc.is_weekend("date").alias("is_weekend"),
    )


def build_product_dimension(orders: DataFrame) -> DataFrame:
    """Build one dimension row per product from the orders, since there is no product feed."""
    by_product = orders.dropna(subset="product_id").groupBy("product_id")
    return by_product.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def build_order_facts(orders: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """As-of join each order to the customer version that was valid when the order was placed."""
    versions = customer_versions.select(
        "customer_id",
        col("start_at").alias("created_at"),
        struct("version_no", "country").alias("version"),
    )
    facts = with_revenue(orders).select(
        "order_id",
        date_key("order_date").alias("date_key"),
        "product_id",
        "customer_id",
        "status",
        "quantity",
        money.to_double(col("revenue")).alias("revenue"),
        "created_at",
    )
    joined = as_of_join(
        facts,
        versions,
        ["customer_id"],
        "created_at",
        "order_id",
        {"version": running.nearest},
    )
    return joined.select(
        "order_id",
        "date_key",
        "product_id",
        "customer_id",
        col("version.version_no").alias("customer_version_no"),
        col("version.country").alias("customer_country"),
        "status",
        "quantity",
        "revenue",
    )


def validate_foreign_keys(
    facts: DataFrame, dimension: DataFrame, keys: list[str]
) -> None:
    """Raise if any foreign key is missing from the dimension. Keys containing nulls are ignored."""
    orphan_count = (
        facts.select(*keys).dropna().distinct().join(dimension, keys, "anti").count()
    )
    if orphan_count:
        raise ReferentialIntegrityError(
            f"{orphan_count} values of {keys} are missing from their dimension"
        )


def publish_star_schema(
    lake: Lake, orders: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Publish the dimensions, then validate referential integrity before publishing the fact table."""
    orders = stash(orders)
    dimensions = [
        (DATE_DIMENSION, build_date_dimension(orders)),
        (PRODUCT_DIMENSION, build_product_dimension(orders)),
        (CUSTOMER_DIMENSION, customer_versions),
    ]
    dates, products, customers = map_in_parallel(
        lake.spark, lambda dimension: lake.publish(*dimension), dimensions
    )
    with cached(build_order_facts(orders, customers)) as facts:
        renamed_facts = facts.withColumnRenamed("customer_version_no", "version_no")
        foreign_keys = [
            (dates, ["date_key"]),
            (products, ["product_id"]),
            (customers, ["customer_id", "version_no"]),
        ]
        map_in_parallel(
            lake.spark,
            lambda fk: validate_foreign_keys(renamed_facts, *fk),
            foreign_keys,
        )
        return lake.publish(ORDER_FACTS, facts)


def order_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema from the archive and return the fact table."""
    archive = Archive(spark, data_dir)
    return publish_star_schema(
        Lake.scratch(spark),
        read_archived_orders(archive),
        build_versions_from_archive(archive),
    )
