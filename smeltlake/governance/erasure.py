"""Delete customer data in response to erasure requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    regexp_replace,
)
from pyspark.sql.types import StructType

from smeltlake.bronze.ingest import load_archive
from smeltlake.dates import RUN_DATE
from smeltlake.operators.skew import join_stored_dimension
from smeltlake.plans.gold_zone import refresh_customer_tables
from smeltlake.plans.silver_zone import run_silver
from smeltlake.session import map_in_parallel, create_small_df
from smeltlake.silver.orders import read_current_orders
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import ERASURE_REQUESTS
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.scratch import scratch_scope, stash
from smeltlake.storage.table import DELETE

# Candidate customer ID columns, in priority order. The first one present in a table is used.
CUSTOMER_COLUMNS = ("partition_key", "customer_id", "user_id")

REPORT_SCHEMA = "dataset string, rows_before bigint, rows_erased bigint, rows_after bigint, customers_erased bigint"

ERASURE_AUDIT = Dataset(
    "governance", "erasure_audit", "The counts of every erasure run, without any ids."
)
FILES_TO_DELETE = Dataset(
    "governance",
    "files_to_delete",
    "Unused folders of earlier runs that hold erased rows.",
)


class IncompleteErasureError(RuntimeError):
    """Raised when a requested ID remains in a table, or in an unreferenced directory this run may not delete."""


def find_customer_tables(lake: Lake) -> dict[Dataset, str]:
    """Map each table with a customer ID column to that column. Tables are discovered at runtime so none is missed."""
    id_col_by_dataset = {}
    for dataset in lake.datasets().values():
        columns = lake.table(dataset).schema().names
        if id_cols := [name for name in CUSTOMER_COLUMNS if name in columns]:
            id_col_by_dataset[dataset] = id_cols[0]
    return id_col_by_dataset


def erase_customers(lake: Lake, requests: DataFrame) -> DataFrame:
    """Erase the requested `customer_id`s from the stored tables and return per-table counts.

    Only partitions with matching rows are rewritten, and all earlier table versions are expired.
    Their directories are deleted if this run wrote them. If directories from earlier runs still contain a
    requested ID, they are listed in `files_to_delete`, the audit records the table as incomplete, and
    `IncompleteErasureError` is raised. A rerun succeeds once they have been removed.
    """
    spark = lake.spark
    tables = find_customer_tables(lake)
    with scratch_scope():
        requested_ids = stash(requests.select("customer_id").dropna().distinct())
        table_counts = map_in_parallel(
            spark,
            lambda table: _erase_from_table(lake, *table, requested_ids),
            tables.items(),
        )
        residual_paths = map_in_parallel(
            spark,
            lambda table: _expire_table_versions(lake, *table, requested_ids),
            tables.items(),
        )
    lake.replace(
        FILES_TO_DELETE,
        create_small_df(
            spark, ([path] for paths in residual_paths for path in paths), "path string"
        ),
    )
    audit_rows = [
        (*counts, not paths)
        for counts, paths in zip(table_counts, residual_paths, strict=True)
    ]
    audit = create_small_df(spark, audit_rows, f"{REPORT_SCHEMA}, is_complete boolean")
    lake.table(ERASURE_AUDIT).append(audit.withColumn("erased_at", current_timestamp()))
    if any(residual_paths):
        raise IncompleteErasureError(
            f"remove the folders listed in {FILES_TO_DELETE.name}, and erase again"
        )
    return audit.drop("is_complete")


def _join_erasure_requests(
    df: DataFrame, id_col: str, requested_ids: DataFrame, how: str = "semi"
) -> DataFrame:
    with_join_key = df.withColumn("_customer", col(id_col).cast("string"))
    return join_stored_dimension(
        with_join_key, requested_ids.toDF("_customer"), ["_customer"], how
    ).select(df.columns)


def _erase_from_table(
    lake: Lake, dataset: Dataset, id_col: str, requested_ids: DataFrame
) -> tuple:
    """Delete matching rows and return the counts. Retracted rows are purged too, as they are hidden but on disk."""
    table = lake.table(dataset)
    rows_before = lake.count(dataset)
    rows_to_erase = _join_erasure_requests(lake.read(dataset), id_col, requested_ids)
    rows_erased, customers_erased = rows_to_erase.agg(
        count("*"), count_distinct(id_col)
    ).first()

    def find_affected_partitions() -> set[str]:
        entries = _join_erasure_requests(table.read_entries(), id_col, requested_ids)
        return {row[0] for row in entries.select(table.partition).distinct().collect()}

    if partitions := find_affected_partitions():
        table.rewrite(
            DELETE,
            partitions,
            lambda df: _join_erasure_requests(df, id_col, requested_ids, "anti"),
        )
        if find_affected_partitions():
            raise IncompleteErasureError(
                f"{dataset.name} still holds requested customers"
            )
    return dataset.name, rows_before, rows_erased, lake.count(dataset), customers_erased


def _expire_table_versions(
    lake: Lake, dataset: Dataset, id_col: str, requested_ids: DataFrame
) -> list[str]:
    """Expire earlier table versions and return the unreferenced directories that still contain a requested ID."""
    table = lake.table(dataset)
    if not (unreferenced_dirs := table.forget_earlier_versions()):
        return []
    df = lake.spark.read.schema(StructType([table.schema()[id_col]])).parquet(
        *unreferenced_dirs, recursiveFileLookup=True
    )
    with_folder = df.withColumn(
        "folder", regexp_replace("_metadata.file_path", "/[^/]*$", "")
    )
    return sorted(
        row[0]
        for row in _join_erasure_requests(with_folder, id_col, requested_ids)
        .select("folder")
        .distinct()
        .collect()
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake from the archive, apply the archived erasure requests and return per-table counts."""
    archive = Archive(spark, data_dir)
    lake = load_archive(Lake.scratch(spark), archive)
    run_silver(lake)
    refresh_customer_tables(lake, read_current_orders(lake), RUN_DATE)
    return erase_customers(lake, archive.read(ERASURE_REQUESTS))
