"""Silver orders: the SCD Type 2 history of every order, and the current orders that gold reads.

The stored table also keeps delete tombstones and each version's operation and arrival number, hidden
from readers. These allow late-arriving changes to be merged without rereading the change log.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze import rows as bronze
from smeltlake.bronze.ingest import load_archive
from smeltlake.bronze.withdrawals import exclude_withdrawn
from smeltlake.catalog import RAW_CDC_ORDERS, SILVER_ORDERS
from smeltlake.functions import casts, money, utc
from smeltlake.operators import scd
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Lake
from smeltlake.storage.merge import fold
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

# The order attributes tracked in the history, excluding the key and the change timestamp.
ORDER_FIELDS = (
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "status",
    "created_at",
)
ORDER_COLUMNS = ("order_id", *ORDER_FIELDS, "updated_at")

# For changes with the same timestamp, the precedence is DELETE > UPDATE > INSERT.
ORDER_CHANGE_LOG = scd.ChangeLog(
    keys=("order_id",),
    sequence="updated_at",
    tie_break=(
        "CASE operation WHEN 'DELETE' THEN 2 WHEN 'UPDATE' THEN 1 ELSE 0 END",
        "arrival_no",
    ),
    delete="operation = 'DELETE'",
)


def project_changes(changes: DataFrame) -> DataFrame:
    """Select the CDC columns stored in the history, setting order attributes to null for deletes."""
    attributes = (
        when(~ORDER_CHANGE_LOG.is_delete, col(name)).alias(name)
        for name in ORDER_FIELDS
    )
    return changes.select(
        "order_id", *attributes, "updated_at", "operation", "arrival_no"
    )


def build_history_rows(changes: DataFrame) -> DataFrame:
    """Build history table rows, including tombstones, from projected changes."""
    return _with_order_date(scd.build_history(changes, ORDER_CHANGE_LOG))


def build_order_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every order from a complete change log."""
    versions = scd.build_history(changes, ORDER_CHANGE_LOG).filter(
        ~ORDER_CHANGE_LOG.is_delete
    )
    return _with_order_date(versions.select(*ORDER_COLUMNS, "start_at", "end_at"))


def get_current_orders(changes: DataFrame) -> DataFrame:
    """Return the current version of each order without building the full history."""
    return _with_order_date(
        scd.current_state(changes, ORDER_CHANGE_LOG).select(*ORDER_COLUMNS)
    )


def read_current_orders(lake: Lake) -> DataFrame:
    """Read the current version of each order from the history table."""
    return (
        lake.read(SILVER_ORDERS)
        .filter(col("end_at").isNull())
        .drop("start_at", "end_at")
    )


def with_revenue(orders: DataFrame) -> DataFrame:
    """Add the parsed `price` as a double, and `revenue` as an exact amount."""
    with_price = orders.withColumn("price", casts.parse_double("unit_price"))
    return with_price.withColumn(
        "revenue",
        money.multiply_price(col("quantity"), col("unit_price"), col("price")),
    )


def read_archived_history(archive: Archive) -> DataFrame:
    """Build the order history from an archive without writing any tables."""
    return build_order_history(bronze.accepted(archive, RAW_CDC_ORDERS))


def read_archived_orders(archive: Archive) -> DataFrame:
    """Return the current orders from an archive without writing any tables."""
    return get_current_orders(bronze.accepted(archive, RAW_CDC_ORDERS))


def merge_changes(lake: Lake, changes: DataFrame, batch: Batch | None = None) -> None:
    """Merge bronze changes into the history table, however late they arrive. The merge is idempotent.

    The commit records how many changes were ignored because `updated_at` is null.
    """
    fold(
        lake.table(SILVER_ORDERS),
        project_changes(exclude_withdrawn(lake, changes)),
        build_history_rows,
        batch,
        affected=partial(scd.find_affected_versions, log=ORDER_CHANGE_LOG),
        counts={
            "unsequenced_changes": changes.filter(col("updated_at").isNull()).count()
        },
    )


def start_silver_orders(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Stream new bronze changes into the order history."""
    return runner.start_table_stream(
        lake.table(RAW_CDC_ORDERS),
        lake.table(SILVER_ORDERS),
        partial(merge_changes, lake),
        every,
    )


def _with_order_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_date", utc.day("created_at"))


def silver_orders_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived order changes into bronze, stream them into the history, and return it."""
    lake = load_archive(Lake.scratch(spark), Archive(spark, data_dir), [RAW_CDC_ORDERS])
    start_silver_orders(lake).awaitTermination()
    return lake.read(SILVER_ORDERS)


def orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every non-deleted order, with its revenue."""
    orders = with_revenue(read_archived_orders(Archive(spark, data_dir)))
    return orders.select(
        *ORDER_COLUMNS, "order_date", money.to_double(col("revenue")).alias("revenue")
    )
