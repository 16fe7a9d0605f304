"""Roll back one day's bad delivery from silver and gold, preserving all other data.

Only keys present in that delivery are recomputed, using their remaining bronze rows. Each table is
repaired in a single commit, and an interrupted run is safe to retry.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from smeltlake import catalog
from smeltlake.bronze import rows as bronze
from smeltlake.bronze.ingest import load_archive
from smeltlake.bronze.withdrawals import exclude_withdrawn, record_withdrawal
from smeltlake.dates import BAD_DELIVERY_DATE, RUN_DATE
from smeltlake.operators.change_feed import diff_snapshots
from smeltlake.operators.dedup import first_per_key
from smeltlake.plans.gold_zone import run_gold
from smeltlake.plans.silver_zone import run_silver
from smeltlake.session import map_in_parallel, union_all
from smeltlake.silver.customers import clean_customers
from smeltlake.silver.events import get_event_dedup_state, cast_events
from smeltlake.silver.orders import build_history_rows, project_changes
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import read_matching_rows, semi_join_on_keys
from smeltlake.storage.scratch import scratch_scope, stash

BRONZE_SOURCE_BY_DATASET = {
    catalog.SILVER_EVENTS: catalog.RAW_EVENTS,
    catalog.SILVER_ORDERS: catalog.RAW_CDC_ORDERS,
    catalog.SILVER_CUSTOMERS: catalog.RAW_CUSTOMERS,
}
REPORT_COLUMNS = (
    "dataset",
    "record_key",
    "start_at",
    "repair_action",
    "end_at",
    "customer_id",
    "ingest_date",
)


def roll_back_delivery(lake: Lake, ingest_date: date, run_date: date) -> DataFrame:
    """Withdraw all file records for `ingest_date`, refresh gold, and return the repaired silver rows."""
    record_withdrawal(lake, ingest_date)
    repairs = map_in_parallel(
        lake.spark,
        lambda dataset: _repair_silver_table(lake, dataset, ingest_date),
        BRONZE_SOURCE_BY_DATASET,
    )
    run_gold(lake, run_date)
    return union_all(repairs).select(*REPORT_COLUMNS)


def _repair_silver_table(lake: Lake, dataset: Dataset, ingest_date: date) -> DataFrame:
    table = lake.table(dataset)
    bronze_df = lake.read(BRONZE_SOURCE_BY_DATASET[dataset])
    key_columns = dataset.keys[:1]
    with scratch_scope():
        affected_keys = stash(
            bronze_df.filter(col("ingest_date") == ingest_date)
            .select(*key_columns)
            .distinct()
        )
        remaining_df = stash(
            semi_join_on_keys(
                exclude_withdrawn(lake, bronze_df), affected_keys, key_columns
            )
        )
        if dataset == catalog.SILVER_ORDERS:
            rebuilt_df = build_history_rows(project_changes(remaining_df))
        elif dataset == catalog.SILVER_CUSTOMERS:
            rebuilt_df = clean_customers(remaining_df).withColumn(
                dataset.stamp, current_timestamp()
            )
        else:
            dedup_state = get_event_dedup_state(lake, dataset)
            deduped_df = stash(
                first_per_key(remaining_df, key_columns, bronze.ARRIVAL_ORDER)
            )
            dedup_state.table.update(
                read_matching_rows(dedup_state.table, affected_keys, key_columns),
                deduped_df.select(*dedup_state.columns),
            )
            rebuilt_df = cast_events(deduped_df)
        table.update(
            read_matching_rows(table, affected_keys, key_columns),
            rebuilt_df,
            rules=dataset.rules,
        )

    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "removed")
        .otherwise("updated")
    )
    old_df, new_df = (
        df.drop(dataset.stamp or "")
        for df in lake.read_changed(dataset, table.commit().version)
    )
    diff_df = diff_snapshots(old_df, new_df, dataset.keys).withColumn(
        "row", coalesce("new", "old")
    )
    id_columns = {"dataset": lit(dataset.name), "record_key": col(key_columns[0])}
    return diff_df.select(
        *dataset.keys, action.alias("repair_action"), "row.*"
    ).withColumns(id_columns)


def bad_delivery_rollback(
    spark: SparkSession, data_dir: str, ingest_date: date = BAD_DELIVERY_DATE
) -> DataFrame:
    """Build silver from the full archive, roll back one ingest date, and return the repaired rows."""
    lake = load_archive(
        Lake.scratch(spark),
        Archive(spark, data_dir),
        list(BRONZE_SOURCE_BY_DATASET.values()),
    )
    run_silver(lake, list(BRONZE_SOURCE_BY_DATASET))
    return roll_back_delivery(lake, ingest_date, RUN_DATE)
