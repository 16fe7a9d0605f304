"""Ingest branch office CSV exports, parsing each file according to its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    explode,
    get,
    lit,
    nullif,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from smeltlake.functions import csv_text
from smeltlake.functions.reuse import with_pushdown_barrier
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import CRM_CSV_FILES, CRM_CUSTOMERS
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.streaming import runner

# The CRM customer fields, plus extra fields added by branches.
BRANCH_COLUMNS = (
    *CRM_CUSTOMERS.field_names,
    "marketing_opt_in",
    "loyalty_points",
    "notes",
)

BRANCH_CUSTOMERS = Dataset(
    "bronze",
    "raw_branch_customers",
    "The records of all branch exports, in one layout.",
)


def split_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its `file_id`, parsed `header` and unparsed data `records`."""
    file_records = files.select(
        "file_id",
        with_pushdown_barrier(csv_text.records(col("file_text"))).alias("records"),
    )
    return file_records.select(
        "file_id",
        with_pushdown_barrier(csv_text.fields(get("records", 0))).alias("header"),
        F.slice("records", 2, array_size("records")).alias("records"),
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode the output of `split_files` into one row per record with its parsed `fields`.

    Records whose field count differs from the header's are flagged as malformed.
    """
    records = files.withColumn("record", explode("records"))
    records = records.withColumn(
        "fields", with_pushdown_barrier(csv_text.fields(col("record")))
    ).drop("records", "record")
    return records.withColumn("is_malformed", size("fields") != size("header"))


def align_to_schema(files: DataFrame) -> DataFrame:
    """Align batch or streaming CSV records to the common schema. Empty and missing fields become null."""
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in BRANCH_COLUMNS)
    )
    records = split_records(split_files(files).withColumn("positions", positions))
    aligned_cols = [
        nullif(get("fields", col("positions")[index]), lit("")).alias(name)
        for index, name in enumerate(BRANCH_COLUMNS)
    ]
    return records.select("file_id", *aligned_cols, "is_malformed")


def start_branch_ingest(
    lake: Lake, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of whole CSV files and append their records to the bronze table."""
    return runner.start(
        align_to_schema(files), lake.table(BRANCH_CUSTOMERS), every=every
    )


def csv_header_drift_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived exports into one table, handling reordered, added and missing columns."""
    lake = Lake.scratch(spark)
    start_branch_ingest(
        lake, Archive(spark, data_dir).stream(CRM_CSV_FILES)
    ).awaitTermination()
    return lake.read(BRANCH_CUSTOMERS)
