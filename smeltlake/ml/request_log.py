"""The scoring request log table, read by monitoring and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame

from smeltlake.functions import utc
from smeltlake.sources.feeds import SERVED_SCORES
from smeltlake.storage.lake import Dataset, Lake

REQUEST_LOG = Dataset(
    "ml",
    "request_log",
    "Scoring requests with the scores that were served and the outcomes seen later.",
    partition_by="request_month",
    append_only=True,
    hidden=("request_month",),
)


def log_requests(lake: Lake, requests: DataFrame) -> None:
    """Append requests to the log. Duplicates are safe because every reader deduplicates."""
    df = requests.select(
        *SERVED_SCORES.field_names, utc.month("scored_at").alias("request_month")
    )
    lake.table(REQUEST_LOG).append(df)
