"""Repair quarantined records and replay them into bronze."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, trim, upper, when

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import RAW_CDC_ORDERS
from smeltlake.operators.expectations import failed_rule_names, is_accepted
from smeltlake.quality.gates import (
    RECORD_KEY_BY_DATASET,
    load_with_quarantine,
    get_quarantine_dataset,
)
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import CDC_ORDERS
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.table import LOAD, Batch

# Aliases for each CDC operation, matched after trimming and uppercasing.
OPERATION_ALIASES = {
    "INSERT": ("INSERT", "I"),
    "UPDATE": ("UPDATE", "U", "UPSERT"),
    "DELETE": ("DELETE", "D"),
}


def get_order_repairs() -> dict[str, Column]:
    """Return the standard repair for order CDC records, which maps operation aliases to canonical names."""
    normalized = upper(trim("operation"))
    alias_matches = (
        when(normalized.isin(*aliases), name)
        for name, aliases in OPERATION_ALIASES.items()
    )
    return {"operation": coalesce(*alias_matches, "operation")}


def replay_quarantine(
    lake: Lake, dataset: Dataset, repairs: Mapping[str, Column]
) -> DataFrame:
    """Repair quarantined records, move the valid ones to bronze, and return the outcome for every record.

    Replayed records keep their arrival time, so silver treats them as late-arriving data. Bronze is written
    first, with the quarantine table's version as the batch number, so an interrupted run is safe to retry.

    Args:
        repairs: The replacement expression for each column to repair.
    """
    quarantine_table = lake.table(get_quarantine_dataset(dataset))
    batch = Batch("repairs", quarantine_table.commit().version)
    quarantined = quarantine_table.read_marked(batch.number)
    repaired = quarantined.withColumn("_held", struct("*")).withColumns(dict(repairs))
    valid_records = repaired.filter(is_accepted(dataset.rules))
    lake.table(dataset).append(
        bronze.stamp(valid_records.drop("failed_rules", "_held", LOAD), dataset), batch
    )
    quarantine_table.update(
        valid_records.select("_held.*"), quarantined.drop(LOAD).limit(0)
    )
    return repaired.select(
        "arrival_no",
        col(RECORD_KEY_BY_DATASET[dataset]).alias("record_key"),
        *repairs,
        "failed_rules",
        is_accepted(dataset.rules).alias("was_replayed"),
        nullif(failed_rule_names(dataset.rules), lit("")).alias("still_failing"),
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived order CDC records, then replay quarantined ones whose only error is an operation alias."""
    lake = Lake.scratch(spark)
    load_with_quarantine(
        lake,
        RAW_CDC_ORDERS,
        Archive(spark, data_dir).read(CDC_ORDERS),
        Batch("archive", 0),
    )
    return replay_quarantine(lake, RAW_CDC_ORDERS, get_order_repairs())
