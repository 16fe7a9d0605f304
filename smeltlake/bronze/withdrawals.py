"""Track ingest dates whose deliveries were withdrawn. Their rows remain in bronze but are excluded from silver."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from smeltlake.session import create_small_df
from smeltlake.storage.lake import Dataset, Lake

WITHDRAWALS = Dataset(
    "governance",
    "withdrawn_days",
    "The ingest dates whose file deliveries were taken back.",
)


def withdrawn_days(lake: Lake) -> list[date]:
    """Return all withdrawn ingest dates."""
    return (
        [row.ingest_date for row in lake.read(WITHDRAWALS).collect()]
        if lake.table(WITHDRAWALS).exists()
        else []
    )


def record_withdrawal(lake: Lake, ingest_date: date) -> None:
    """Record an ingest date as withdrawn, unless it is already recorded."""
    if ingest_date not in withdrawn_days(lake):
        entry = create_small_df(
            lake.spark, [[ingest_date]], "ingest_date date"
        ).withColumn("withdrawn_at", current_timestamp())
        lake.table(WITHDRAWALS).append(entry)


def exclude_withdrawn(lake: Lake, bronze_df: DataFrame) -> DataFrame:
    """Filter out a file feed's bronze rows whose ingest date has been withdrawn."""
    withdrawn_dates = withdrawn_days(lake)
    return (
        bronze_df.filter(~col("ingest_date").isin(withdrawn_dates))
        if withdrawn_dates
        else bronze_df
    )
