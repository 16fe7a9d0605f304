"""The feed archive: a folder that stores each raw feed as a `<feed>.parquet` file or folder."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltlake.dates import YEAR_START
from smeltlake.functions import utc
from smeltlake.session import apply_defaults
from smeltlake.sources.feeds import FILES_PER_BATCH, Feed
from smeltlake.storage.files import Folder, create_file_stream_reader
from smeltlake.storage.scratch import create_scratch_folder


@dataclass(frozen=True)
class Archive:
    """Reader for archived feeds, optionally limited to arrival dates in the range [`start`, `end`)."""

    spark: SparkSession
    folder: str
    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def before(self, day: date) -> Archive:
        """Return an archive limited to records that arrived before `day`."""
        return dataclasses.replace(self, end=day)

    def since(self, day: date) -> Archive:
        """Return an archive limited to records that arrived on or after `day`."""
        return dataclasses.replace(self, start=day)

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed as a batch DataFrame."""
        return self._in_period(
            self.spark.read.schema(feed.ddl).parquet(self._path(feed)), feed
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Read a feed as a streaming DataFrame, with no ordering guarantee."""
        reader = create_file_stream_reader(self.spark, FILES_PER_BATCH).schema(feed.ddl)
        return self._in_period(reader.parquet(self.stream_path(feed)), feed)

    def replay(
        self, feed: Feed, columns: Sequence[str], days_per_batch: int
    ) -> DataFrame:
        """Replay a feed as a stream ordered by arrival date. Columns not listed in `columns` are null.

        Watermarks need this ordering, which the archive's files lack. The columns are rewritten once, partitioned
        by day, and file modification times are set in date order because the file source sorts by them.
        """
        folder = Folder(self.spark, create_scratch_folder(self.spark, "replay"))
        by_day = (
            self.read(feed)
            .select(*columns, utc.day(feed.clock).alias("day"))
            .hint("rebalance", "day")
        )
        by_day.write.parquet(folder.path, "append", "day")
        file_names = sorted(folder.names("day=*/part-*"))
        for index, name in enumerate(file_names):
            folder.set_time(name, seconds=index + 1)
        days = [
            date.fromisoformat(name.partition("/")[0].removeprefix("day="))
            for name in file_names
        ] or [YEAR_START]
        reader = create_file_stream_reader(
            self.spark,
            max(1, days_per_batch * len(file_names) // ((days[-1] - days[0]).days + 1)),
        )
        return reader.schema(feed.ddl).parquet(folder.path, recursiveFileLookup=True)

    def stream_path(self, feed: Feed) -> str:
        """Return a feed's path as a glob pattern, since the streaming file source treats a plain path as a folder."""
        return f"{self.folder}/{{{feed.name}.parquet}}"

    def quarters(self, feed: Feed) -> Iterator[tuple[date, Archive]]:
        """Yield (start date, archive) for each calendar quarter in which a feed has records, oldest first.

        An empty feed yields one empty quarter, so that a job still creates its tables.
        """
        quarter_rows = (
            self.read(feed).select(utc.quarter(feed.clock)).distinct().collect()
        )
        for quarter_start in sorted(row[0] for row in quarter_rows) or [YEAR_START]:
            year_offset, month_index = divmod(quarter_start.month + 2, 12)
            yield quarter_start, self.since(quarter_start).before(
                date(quarter_start.year + year_offset, month_index + 1, 1)
            )

    def _in_period(self, records: DataFrame, feed: Feed) -> DataFrame:
        if self.start:
            records = records.filter(col(feed.clock) >= utc.midnight(self.start))
        if self.end:
            records = records.filter(col(feed.clock) < utc.midnight(self.end))
        return records

    def _path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.name}.parquet"
