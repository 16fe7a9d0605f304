"""Compact the small files produced by continuous ingestion."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, count_distinct, pmod
from pyspark.sql.types import MapType, VariantType

from smeltlake.catalog import RAW_EVENTS
from smeltlake.session import create_small_df
from smeltlake.storage.lake import Lake
from smeltlake.storage.table import COMPACT, Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
MAX_PASSES = 4


def find_fragmented_partitions(table: Table, target_bytes: int) -> dict[str, int]:
    """Return the target file count of each partition that has at least twice that many files.

    Collects one row per fragmented partition to the driver.
    """
    by_partition = table.file_sizes().groupBy("partition")
    file_counts_df = by_partition.agg(
        count("*").alias("files"), ceil(F.sum("size") / target_bytes).alias("needed")
    )
    return dict(file_counts_df.filter("files >= 2 * needed").drop("files").collect())


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite fragmented partitions, dropping their retracted rows. Each pass commits atomically.

    Compacted rows compress better, so another pass may find more files to merge.
    """
    for _ in range(MAX_PASSES):
        if not (target_counts := find_fragmented_partitions(table, target_bytes)):
            return
        table.rewrite(
            COMPACT,
            target_counts,
            lambda df: _repartition_for_compaction(df, table, target_counts),
        )


def _repartition_for_compaction(
    df: DataFrame, table: Table, target_counts: dict[str, int]
) -> DataFrame:
    """Repartition rows according to each table partition's target file count.

    A task writes one file per table partition, so a partition's files are assigned to consecutive tasks.
    If the table has keys and any partition needs several files, range partitioning is used instead.
    """
    if table.keys and max(target_counts.values()) > 1:
        return df.repartitionByRange(
            sum(target_counts.values()), *table.file_order
        ).sortWithinPartitions(*table.file_order)
    plan_rows = zip(
        target_counts,
        target_counts.values(),
        accumulate(target_counts.values(), initial=0),
    )
    plan_df = broadcast(
        create_small_df(
            table.spark, plan_rows, "_partition string, _files int, _first int"
        )
    )
    hashable_cols = (
        column.name
        for column in df.schema
        if not isinstance(column.dataType, (MapType, VariantType))
    )
    file_no = col("_first") + pmod(F.hash(*hashable_cols), "_files")
    n_tasks = max(
        table.spark.sparkContext.defaultParallelism,
        sum(target_counts.values()) - len(target_counts) + 1,
    )
    repartitioned_df = (
        df.join(plan_df, table.partition == col("_partition"))
        .repartitionById(n_tasks, file_no)
        .select(df.columns)
    )
    return (
        repartitioned_df.sortWithinPartitions(*table.file_order)
        if table.keys
        else repartitioned_df
    )


def compact_raw_events(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the bronze events, and return row statistics and before/after file counts per ingest date."""
    table = lake.table(RAW_EVENTS)

    def count_files(count_col: str) -> DataFrame:
        by_date = table.file_sizes().groupBy(
            col("partition").cast("date").alias("ingest_date")
        )
        return by_date.agg(count("*").alias(count_col))

    files_before_df = count_files("files_before")
    compact(table, target_bytes)
    by_date = table.read().groupBy("ingest_date")
    row_stats_df = by_date.agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_events"),
        F.min("arrival_no").alias("first_arrival_no"),
        F.max("arrival_no").alias("last_arrival_no"),
    )
    return row_stats_df.join(files_before_df, "ingest_date").join(
        count_files("files_after"), "ingest_date"
    )
