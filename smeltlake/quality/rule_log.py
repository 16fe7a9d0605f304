"""Pass and fail counts for each quality rule, and alerts for spikes in the daily drop rate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_contains_key,
    unix_date,
)

from smeltlake import catalog
from smeltlake.bronze import rows as bronze
from smeltlake.operators import expectations
from smeltlake.session import union_all
from smeltlake.silver.customers import read_archived_customers
from smeltlake.silver.events import deduplicate_events
from smeltlake.silver.messages import parse_payloads
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.scratch import stash
from smeltlake.storage.table import Batch

# Alert when a day's drop rate exceeds both the minimum threshold and a multiple of the baseline rate.
MIN_ALERT_DROP_RATE = Fraction(5, 100)
ALERT_FACTOR = 3
BASELINE_DAYS = 7

DAILY_COUNTS_SCHEMA = (
    "dataset string, ingest_date date, row_count bigint, dropped_rows bigint"
)

RULE_LOG = Dataset(
    "quality", "rule_log", "Passed and failed rows per run, dataset and rule."
)
ALERTS = Dataset(
    "quality",
    "alerts",
    "The days on which a feed lost unusually many rows.",
    stamp="raised_at",
)


def log_rule_counts(
    lake: Lake, inputs: Mapping[Dataset, DataFrame], run_no: int
) -> DataFrame:
    """Evaluate each dataset's rules on its input rows, and log the counts once per run."""
    rule_results = union_all(
        expectations.evaluate(df, dataset.rules).select(
            lit(dataset.name).alias("dataset"), "*"
        )
        for dataset, df in inputs.items()
    )
    lake.table(RULE_LOG).append(
        rule_results.withColumn("run_no", lit(run_no)), Batch("runs", run_no)
    )
    return lake.read(RULE_LOG).filter(col("run_no") == run_no).drop("run_no")


def read_committed_rule_counts(
    lake: Lake, datasets: Sequence[Dataset] = (*catalog.BRONZE, *catalog.SILVER)
) -> DataFrame:
    """Read the rule counts that zone runs stored in commit metadata, one row per dataset, commit and rule."""

    def read_dataset_counts(dataset: Dataset) -> DataFrame:
        commits = (
            lake.table(dataset)
            .history()
            .filter(map_contains_key("counts", expectations.ROWS_READ))
        )
        rule_results = expectations.explode_rule_results(dataset.rules, col("counts"))
        return commits.select(
            lit(dataset.name).alias("dataset"), "version", "committed_at", rule_results
        )

    return union_all(
        read_dataset_counts(dataset) for dataset in datasets if dataset.rules
    )


def compute_daily_counts(inputs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count total and dropped rows per dataset and ingest date."""
    flagged = union_all(
        df.select(
            lit(dataset.name).alias("dataset"),
            "ingest_date",
            expectations.is_accepted(dataset.rules).alias("ok"),
        )
        for dataset, df in inputs.items()
    )
    return flagged.groupBy("dataset", "ingest_date").agg(
        count("*").alias("row_count"), count_if(~col("ok")).alias("dropped_rows")
    )


def compute_drop_rates(counts: DataFrame) -> DataFrame:
    """Aggregate daily counts, and compare each day's drop rate with the trailing week's baseline."""
    sums = (F.sum(name).alias(name) for name in ("row_count", "dropped_rows"))
    daily_counts = counts.groupBy("dataset", "ingest_date").agg(*sums)
    baseline_window = (
        Window.partitionBy("dataset")
        .orderBy(unix_date("ingest_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_dropped = F.sum("dropped_rows").over(baseline_window)
    baseline_total = F.sum("row_count").over(baseline_window)

    def drop_rate_exceeds(numerator: Column | int, denominator: Column | int) -> Column:
        dropped, total = (
            col(name).cast("decimal(19,0)") for name in ("dropped_rows", "row_count")
        )
        return dropped * denominator > total * numerator

    above_baseline = coalesce(
        drop_rate_exceeds(ALERT_FACTOR * baseline_dropped, baseline_total), lit(True)
    )
    return daily_counts.withColumns(
        {
            "drop_rate": col("dropped_rows") / col("row_count"),
            "baseline_rate": baseline_dropped / baseline_total,
            "is_alert": drop_rate_exceeds(*MIN_ALERT_DROP_RATE.as_integer_ratio())
            & above_baseline,
        }
    )


def expectation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all twelve bronze and silver rules on the archive, and return the logged counts."""
    archive = Archive(spark, data_dir)
    inputs = {
        **{
            dataset: bronze.read_archived_records(archive, dataset)
            for dataset in catalog.BRONZE
        },
        catalog.SILVER_EVENTS: deduplicate_events(
            bronze.accepted(archive, catalog.RAW_EVENTS)
        ),
        catalog.SILVER_CUSTOMERS: read_archived_customers(archive),
        catalog.SILVER_STREAM_EVENTS: parse_payloads(
            bronze.accepted(archive, catalog.RAW_BUS_RECORDS)
        ),
    }
    return log_rule_counts(Lake.scratch(spark), inputs, run_no=1)


def raise_alerts(lake: Lake, inputs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Overwrite the alerts table with the days that trigger an alert, and return all daily drop rates."""
    drop_rates = stash(compute_drop_rates(compute_daily_counts(inputs)))
    lake.replace(ALERTS, drop_rates.filter("is_alert"))
    return drop_rates


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily drop rates of the archive's file feeds, flagging the days that trigger an alert."""
    archive = Archive(spark, data_dir)
    inputs = {
        dataset: bronze.read_archived_records(archive, dataset)
        for dataset in bronze.FILE_DATASETS
    }
    return raise_alerts(Lake.scratch(spark), inputs)
