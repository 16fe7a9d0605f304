"""Cluster tables so that readers can skip most files using min/max statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    floor,
    getbit,
    lit,
    regexp_extract,
    row_number,
    shiftleft,
)

from smeltlake.operators.ranges import sample_range_bounds
from smeltlake.session import map_in_parallel
from smeltlake.silver.events import read_archived_events
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.scratch import stash
from smeltlake.storage.table import Table

ROWS_PER_FILE = 2_000_000
MIN_FILES = 8

# Z-ordering needs at least a 4x4 grid of files for a filter on either column alone to skip most of them.
MIN_Z_ORDER_FILES = 16
Z_ORDER_BITS = 10

LAYOUT_COLUMNS = ("customer_id", "event_timestamp")

CLUSTERED_EVENTS = Dataset(
    "silver", "events_by_customer", "Silver events in order of customer and time."
)
Z_ORDERED_EVENTS = Dataset(
    "silver",
    "events_z_ordered",
    "Silver events clustered on customer and time together.",
)


def sort_into_partitions(
    df: DataFrame, sort_cols: Sequence[str], min_files: int = MIN_FILES
) -> DataFrame:
    """Range-partition and sort a materialized DataFrame into partitions of similar size.

    End `sort_cols` with an id column so that a skewed key can span several partitions.
    """
    n_files = max(min_files, math.ceil(df.count() / ROWS_PER_FILE))
    return df.repartitionByRange(n_files, *sort_cols).sortWithinPartitions(*sort_cols)


def z_value(ranks: Sequence[Column], bits: int = Z_ORDER_BITS) -> Column:
    """Interleave the bits of the ranks into a Z-value, so that rows close in every rank get close values."""
    shifted_bits = (
        shiftleft(getbit(rank, lit(bit)).cast("bigint"), bit * len(ranks) + position)
        for position, rank in enumerate(reversed(ranks))
        for bit in range(bits)
    )
    return reduce(Column.bitwiseOR, shifted_bits)


def sort_by_z_order(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Z-order a materialized DataFrame by the columns' quantile ranks, which are robust to skew and outliers."""
    n_buckets = 1 << Z_ORDER_BITS
    row_count = df.count()
    quantiles = map_in_parallel(
        df.sparkSession,
        lambda name: sample_range_bounds(df, col(name), n_buckets, row_count),
        columns,
    )
    ranked_df = df
    rank_cols = [f"_rank_{name}" for name in columns]
    for name, rank_col, bounds in zip(columns, rank_cols, quantiles, strict=True):
        ranked_df = bounds.count_up_to(ranked_df, col(name), rank_col)
        ranked_df = ranked_df.withColumn(
            rank_col, floor(col(rank_col) * n_buckets / (len(bounds) + 1))
        )
    with_z_df = ranked_df.select(
        *df.columns, z_value([col(rank_col) for rank_col in rank_cols]).alias("_z")
    )
    return sort_into_partitions(with_z_df, ["_z", id_col], MIN_Z_ORDER_FILES).drop("_z")


def read_with_file_numbers(table: Table) -> DataFrame:
    """Read a freshly clustered table and add `file_no`, the 1-based index of the file containing each row."""

    def extract_task_no(path_col: str) -> Column:
        return (
            regexp_extract(path_col, r"/part-(\d+)[^/]*$", 1)
            .cast("int")
            .alias("task_no")
        )

    # The unpartitioned window is safe: it has only one row per file.
    tasks_df = table.file_sizes().select(extract_task_no("path"))
    file_numbers_df = tasks_df.withColumn(
        "file_no", row_number().over(Window.orderBy("task_no"))
    )
    return (
        table.read()
        .select("*", extract_task_no("_metadata.file_path"))
        .join(file_numbers_df, "task_no")
        .drop("task_no")
    )


def _write_and_read_layout(
    spark: SparkSession, dataset: Dataset, clustered_df: DataFrame
) -> DataFrame:
    table = Lake.scratch(spark).table(dataset)
    table.replace(clustered_df, keep_layout=True)
    return read_with_file_numbers(table).select(
        "event_id", *LAYOUT_COLUMNS, "event_type", "file_no"
    )


def clustered_event_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's silver events sorted by customer and time, and return each with its file number."""
    events_df = stash(read_archived_events(Archive(spark, data_dir)))
    return _write_and_read_layout(
        spark,
        CLUSTERED_EVENTS,
        sort_into_partitions(events_df, [*LAYOUT_COLUMNS, "event_id"]),
    )


def zorder_event_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's silver events Z-ordered by customer and time, and return each with its file number."""
    events_df = stash(read_archived_events(Archive(spark, data_dir)))
    return _write_and_read_layout(
        spark, Z_ORDERED_EVENTS, sort_by_z_order(events_df, LAYOUT_COLUMNS, "event_id")
    )
