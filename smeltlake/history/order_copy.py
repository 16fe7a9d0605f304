"""An SCD Type 1 replica of the orders table, maintained from the raw CDC stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from smeltlake.catalog import RAW_CDC_ORDERS
from smeltlake.operators.dedup import last_per_key
from smeltlake.operators.expectations import is_accepted
from smeltlake.silver.orders import ORDER_CHANGE_LOG, project_changes
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import CDC_ORDERS
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import fold, semi_join_on_keys
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

IS_TRUNCATE = "operation = 'TRUNCATE'"

ORDERS_COPY = Dataset(
    "silver",
    "orders_copy",
    "The source's orders table as it stands now.",
    keys=("order_id",),
    visible="operation IN ('INSERT', 'UPDATE')",
    hidden=("operation", "arrival_no"),
)


def apply_changes(lake: Lake, records: DataFrame, batch: Batch | None = None) -> None:
    """Apply inserts, updates, deletes and truncates in a single commit.

    Each delete is kept as a hidden tombstone with only its key and timestamp, and the latest truncate
    as a tombstone with a null key. These stop older, late-arriving changes from restoring deleted rows.
    """
    is_truncate = expr(IS_TRUNCATE)
    valid_records = ORDER_CHANGE_LOG.sequenced(records).filter(
        is_accepted(RAW_CDC_ORDERS.rules) | is_truncate
    )
    changes = project_changes(valid_records).withColumn(
        "order_id", when(~is_truncate, col("order_id"))
    )
    fold(
        lake.table(ORDERS_COPY),
        changes,
        _get_latest_effective_changes,
        batch,
        _get_affected_rows,
    )


def _get_affected_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all stored rows if the batch has a truncate, otherwise the matching orders and the truncate tombstone."""
    if not changes.filter(IS_TRUNCATE).isEmpty():
        return stored
    return semi_join_on_keys(stored, changes, ORDER_CHANGE_LOG.keys).unionByName(
        stored.filter(col("order_id").isNull())
    )


def _get_latest_effective_changes(changes: DataFrame) -> DataFrame:
    last_truncated_at = changes.filter(IS_TRUNCATE).agg(F.max("updated_at")).scalar()
    is_superseded = coalesce(col("updated_at") <= last_truncated_at, lit(False))
    return last_per_key(
        changes.filter(expr(IS_TRUNCATE) | ~is_superseded),
        ORDER_CHANGE_LOG.keys,
        ORDER_CHANGE_LOG.order,
    )


def start_orders_copy(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start streaming CDC records into the replica. Records must be raw, since the bronze rules drop truncates."""
    return runner.start(
        records, lake.table(ORDERS_COPY), partial(apply_changes, lake), every
    )


def orders_scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived CDC records into the SCD Type 1 replica and return it."""
    lake = Lake.scratch(spark)
    start_orders_copy(
        lake, Archive(spark, data_dir).stream(CDC_ORDERS)
    ).awaitTermination()
    return lake.read(ORDERS_COPY)
