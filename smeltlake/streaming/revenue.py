"""Revenue per day and status, updated incrementally from the order CDC stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import RAW_CDC_ORDERS
from smeltlake.functions import utc
from smeltlake.gold import order_ledger
from smeltlake.silver.orders import ORDER_CHANGE_LOG
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import DedupState, fold
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

GROUP_KEYS = ("order_date", "status")
STATE_COLUMNS = (
    "order_id",
    "updated_at",
    "operation",
    "arrival_no",
    *GROUP_KEYS,
    "quantity",
    "unit_price",
)

LIVE_REVENUE = Dataset(
    "gold",
    "live_daily_revenue",
    "Orders, units and revenue per order date and status.",
    partition_by="order_date",
    keys=GROUP_KEYS,
    hidden=("balances",),
)
LATEST_ORDER_CHANGES = Dataset(
    "gold",
    "live_daily_revenue_orders",
    "The change by which each order counts in the totals.",
    keys=ORDER_CHANGE_LOG.keys,
)


def start_live_revenue(
    lake: Lake, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of bronze order changes to the daily revenue totals.

    An order's latest change adds its values and retracts those of the change it supersedes, so a
    micro-batch updates only the affected days and never re-aggregates a day's orders.
    """
    totals = lake.table(LIVE_REVENUE)
    dedup_state = DedupState(
        lake.table(LATEST_ORDER_CHANGES),
        ORDER_CHANGE_LOG.order,
        STATE_COLUMNS,
        keep_last=True,
    )

    def merge_balances(daily_totals: DataFrame) -> DataFrame:
        balances = order_ledger.aggregate_balances(
            daily_totals.select(*GROUP_KEYS, inline("balances")), GROUP_KEYS
        )
        return order_ledger.summarize_balances(balances, GROUP_KEYS, "total_revenue")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with dedup_state.advance(batch_df, batch) as dedup_changes:
            entries = order_ledger.build_entries(
                dedup_changes.signed().filter(~ORDER_CHANGE_LOG.is_delete), GROUP_KEYS
            )
            deltas = array(struct("band", *order_ledger.BALANCE_COLUMNS)).alias(
                "balances"
            )
            fold(
                totals,
                order_ledger.aggregate_balances(entries, GROUP_KEYS).select(
                    *GROUP_KEYS, deltas
                ),
                merge_balances,
                batch,
            )

    dated_changes = ORDER_CHANGE_LOG.sequenced(changes).withColumn(
        "order_date", utc.day("created_at")
    )
    return runner.start(
        dated_changes.select(*STATE_COLUMNS),
        totals,
        process_batch,
        every,
        side_tables=[dedup_state.table],
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived order changes into the live revenue table, and return it."""
    lake = Lake.scratch(spark)
    start_live_revenue(
        lake, bronze.read_valid_stream(Archive(spark, data_dir), RAW_CDC_ORDERS)
    ).awaitTermination()
    return lake.read(LIVE_REVENUE)
