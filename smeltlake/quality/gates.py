"""Quality gates for bronze loads: quarantine invalid rows for repair, or reject any file that contains one."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from smeltlake import catalog
from smeltlake.bronze import rows as bronze
from smeltlake.operators.dedup import first_per_key
from smeltlake.operators.expectations import failed_rule_names, is_accepted
from smeltlake.operators.skew import join_stored_dimension
from smeltlake.session import map_in_parallel, union_all
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import CDC_ORDERS
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.scratch import stash
from smeltlake.storage.table import Batch

RECORD_KEY_BY_DATASET = {
    catalog.RAW_EVENTS: "event_id",
    catalog.RAW_CDC_ORDERS: "order_id",
    catalog.RAW_CUSTOMERS: "customer_id",
}


def get_quarantine_dataset(dataset: Dataset) -> Dataset:
    """Return a bronze table's quarantine dataset. It holds raw data, so it belongs to the bronze zone."""
    comment = f"The records that {dataset.name} dropped, and why."
    return Dataset(
        "bronze",
        f"{dataset.name}_quarantine",
        comment,
        keys=("arrival_no", "source_file"),
    )


def get_held_rows_dataset(dataset: Dataset) -> Dataset:
    """Return the dataset that holds valid records from rejected files."""
    return Dataset(
        "bronze",
        f"{dataset.name}_held",
        f"The sound records of the files that {dataset.name} refused.",
    )


def get_failed_files_dataset(dataset: Dataset) -> Dataset:
    """Return the dataset that logs rejected files."""
    comment = "Each refused file, with its first bad record and the reason."
    return Dataset("bronze", f"{dataset.name}_failed_files", comment)


def quarantine(lake: Lake, dataset: Dataset, records: DataFrame, batch: Batch) -> None:
    """Append invalid records to the quarantine table, with all their fields and the rules they failed."""
    lake.table(get_quarantine_dataset(dataset)).append(
        _get_invalid_records(records, dataset), batch
    )


def load_with_quarantine(
    lake: Lake,
    dataset: Dataset,
    records: DataFrame,
    batch: Batch,
    keep_layout: bool = False,
) -> None:
    """Append valid records to the bronze table and quarantine the rest."""
    quarantine(lake, dataset, records, batch)
    lake.table(dataset).append(
        bronze.stamp(records, dataset), batch, dataset.rules, keep_layout
    )


def load_valid_files(
    lake: Lake,
    records: DataFrame,
    batch: Batch | None = None,
    dataset: Dataset = catalog.RAW_CDC_ORDERS,
    keep_layout: bool = False,
) -> None:
    """Append files that have no invalid records. Log the rejected files and hold their valid records separately."""
    failed_files = stash(
        first_per_key(
            _get_invalid_records(records, dataset), ["source_file"], ["arrival_no"]
        )
    )
    lake.table(get_failed_files_dataset(dataset)).append(failed_files, batch)

    flagged = join_stored_dimension(
        records, failed_files.select("source_file", "failed_rules"), ["source_file"]
    )
    held_records = flagged.filter(
        col("failed_rules").isNotNull() & is_accepted(dataset.rules)
    )
    lake.table(get_held_rows_dataset(dataset)).append(
        held_records.select(*records.columns), batch
    )

    valid_records = flagged.filter(col("failed_rules").isNull()).select(
        *records.columns
    )
    strict_rules = [dataclasses.replace(rule, action="fail") for rule in dataset.rules]
    lake.table(dataset).append(
        bronze.stamp(valid_records, dataset), batch, strict_rules, keep_layout
    )


def build_order_file_report(lake: Lake, records: DataFrame) -> DataFrame:
    """Report the validation failures and the number of rows committed to bronze for each order CDC file."""
    first_invalid_arrival = F.min(
        when(~is_accepted(catalog.RAW_CDC_ORDERS.rules), col("arrival_no"))
    )
    file_stats = records.groupBy("source_file").agg(
        count("*").alias("row_count"),
        count_if(~catalog.VALID_OPERATION.passes).alias("bad_operations"),
        count_if(~catalog.VALID_ORDER_ID.passes).alias("missing_order_ids"),
        first_invalid_arrival.alias("first_bad_arrival_no"),
        when(first_invalid_arrival.isNull(), "committed")
        .otherwise("failed")
        .alias("outcome"),
    )
    committed_counts = (
        lake.read(catalog.RAW_CDC_ORDERS)
        .groupBy("source_file")
        .agg(count("*").alias("rows_committed"))
    )
    return file_stats.join(committed_counts, "source_file", "left").fillna(
        {"rows_committed": 0}
    )


def _get_invalid_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    return records.filter(~is_accepted(dataset.rules)).withColumn(
        "failed_rules", failed_rule_names(dataset.rules)
    )


def expectation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive's file feeds into bronze, and return the quarantined records."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)

    def load_dataset(dataset: Dataset) -> DataFrame:
        load_with_quarantine(
            lake,
            dataset,
            archive.read(bronze.FEED_BY_DATASET[dataset]),
            Batch("archive", 0),
        )
        return lake.read(get_quarantine_dataset(dataset)).select(
            lit(dataset.name).alias("dataset"),
            "arrival_no",
            "source_file",
            "landed_at",
            col(RECORD_KEY_BY_DATASET[dataset]).alias("record_key"),
            "failed_rules",
        )

    return union_all(map_in_parallel(spark, load_dataset, RECORD_KEY_BY_DATASET))


def expectation_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archived order CDC file on an all-or-nothing basis, and return the per-file report."""
    lake = Lake.scratch(spark)
    records = Archive(spark, data_dir).read(CDC_ORDERS)
    load_valid_files(lake, records)
    return build_order_file_report(lake, records)
