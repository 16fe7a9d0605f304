"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial writes to readers and loses the old rows
if the job fails. Instead, Spark writes each change to a new folder under `data/`, and a small
numbered file under `commits/` then lists the folders that make up the table. The change is invisible
until that commit file exists, and earlier versions remain readable.

Updates are merge-on-read: they append the new rows plus a retraction for each replaced row. Readers
exclude retracted rows with an anti join until compaction rewrites their partitions without them. An
update therefore writes only the changed rows, which also serve as the table's change feed.

Each table supports one writer job at a time. Compaction or erasure may run concurrently with it.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract
from pyspark.sql.types import StructType

from smeltlake.operators.expectations import RuleValidator, Rule
from smeltlake.storage.files import Folder, OwnedFolder, create_file_stream_reader

APPEND = "append"
UPDATE = "update"
REPLACE = "replace"
COMPACT = "compact"
DELETE = "delete"
COMMIT_FILE = "commits/{:010d}.json"
HISTORY_SCHEMA = "version int, action string, committed_at timestamp, written string, counts map<string,bigint>"

# Parquet has its own checksums. Hadoop's would double the number of files in a local or mounted folder.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Tables consist mostly of IDs and addresses, which zstd compresses much better than snappy.
COMPRESSION = "zstd"

# Metadata columns: the load ID (the folder the row was first written to) and the retraction flag.
LOAD, RETRACTS = "_load", "_retracts"


@dataclass(frozen=True)
class Batch:
    """Identifies a writer's batch. Batch numbers increase monotonically, so a table can detect replays."""

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    Attributes:
        written: The data folder added by this version.
        paths: All active data folders, or their remaining partitions if partly rewritten.
        counts: Data quality rule counts for the rows added by this version.
    """

    version: int = 0
    action: str = ""
    committed_at: str = ""
    schema: dict | None = None
    written: str | None = None
    paths: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    reset_version: int = 0
    oldest_version: int = 1
    description: dict | None = None

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the batch was applied in this version or an earlier one."""
        return (
            batch is not None
            and self.last_batches.get(batch.writer, -1) >= batch.number
        )


class Table:
    """A versioned table. Writes that pass a `batch` are idempotent: already applied batches are skipped.

    `keys` is the primary key and is required for updates. Files are sorted by it, so a scan that
    filters on the first key column skips most row groups and pages. With `keep_layout`, a DataFrame
    is written with its existing partitioning and row order, avoiding a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        keys: Sequence[str] = (),
        description: dict | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.keys = list(keys)
        self.file_order = [partition_by, *keys] if partition_by else self.keys
        self.description = description
        self.folder = Folder(spark, path)
        self._data = Folder(spark, self.folder / "data")
        self._written: list[OwnedFolder] = []

    def commit(self, version: int | None = None) -> Commit:
        """Read the commit metadata for a version, defaulting to the latest."""
        latest_version = self.folder.last_number(COMMIT_FILE)
        head = (
            Commit(**self.folder.read_json(COMMIT_FILE.format(latest_version)))
            if latest_version
            else Commit()
        )
        if version is None:
            return head
        if not head.oldest_version <= version <= latest_version:
            raise LookupError(f"{self.folder.path} has no readable version {version}")
        return Commit(**self.folder.read_json(COMMIT_FILE.format(version)))

    def exists(self) -> bool:
        """Return whether any write, even an empty one, was committed since the table was created or reset."""
        return self.commit().schema is not None

    def schema(self) -> StructType:
        """Return the schema of the latest version."""
        return self._schema_of(self.commit())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at a version, defaulting to the latest."""
        return self.read_marked(version).drop(LOAD)

    def read_marked(self, version: int | None = None) -> DataFrame:
        """Read rows with their load ID, which `update` uses to distinguish them from later rows with the same keys."""
        commit = self.commit(version)
        return self._standing(commit, commit.paths)

    def read_entries(self, paths: Collection[str] | None = None) -> DataFrame:
        """Read the raw entries of the table or the given data folders, including retracted rows and retractions."""
        commit = self.commit()
        return self._entries(commit, commit.paths if paths is None else paths)

    def file_sizes(self) -> DataFrame:
        """Return the `path`, `partition` and `size` in bytes of each data file, without opening any files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        partition = regexp_extract(
            "path", f"/{self.partition_by}=([^/]*)/[^/]*$", 1
        ).alias("partition")
        return self._load(reader, self.commit().paths).select(
            "path", partition, col("length").alias("size")
        )

    @property
    def partition(self) -> Column:
        """A row's date or numeric partition value as formatted in its folder name. Empty for unpartitioned tables."""
        if not self.partition_by:
            return lit("")
        return coalesce(
            col(self.partition_by).cast("string"), lit("__HIVE_DEFAULT_PARTITION__")
        )

    def history(self) -> DataFrame:
        """Return one row per commit, with the quality rule counts for the rows it added."""
        return self.spark.read.schema(HISTORY_SCHEMA).json(self.folder.make("commits"))

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        rules: Sequence[Rule] = (),
        keep_layout: bool = False,
    ) -> None:
        """Append rows. New columns are added to the schema and read as null for existing rows."""
        self._add(APPEND, df, batch=batch, rules=rules, keep_layout=keep_layout)

    def replace(
        self, df: DataFrame, rules: Sequence[Rule] = (), keep_layout: bool = False
    ) -> None:
        """Replace all rows."""
        self._add(REPLACE, df, rules=rules, keep_layout=keep_layout)

    def update(
        self,
        old_df: DataFrame | None,
        new_df: DataFrame,
        batch: Batch | None = None,
        rules: Sequence[Rule] = (),
        counts: Mapping[str, int] | None = None,
    ) -> None:
        """Retract `old_df` (rows from `read_marked`) and insert `new_df`. `counts` holds extra commit metrics."""
        if not self.keys:
            raise ValueError(
                f"{self.folder.path} has no keys, so its rows cannot be updated"
            )
        self._add(
            APPEND if old_df is None else UPDATE, new_df, old_df, batch, rules, counts
        )

    def rewrite(
        self,
        action: str,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite whole partitions by applying `transform` to their rows (with load IDs), keeping its output layout."""
        snapshot = self.commit()
        targets = {
            leaf
            for path in snapshot.paths
            for leaf in self._leaves(path)
            if _partition_of(leaf) in partitions
        }
        folder = self._new_folder(snapshot, action)
        self._write(
            transform(
                self._standing(
                    snapshot, self._shortest(snapshot.paths, targets.intersection)
                )
            ),
            folder,
        )

        base = self.commit()
        if base != snapshot and not targets <= {
            leaf for path in base.paths for leaf in self._leaves(path)
        }:
            raise FileNotFoundError(
                f"another job has rewritten {self.folder.path} since it was read"
            )
        retained_paths = self._shortest(base.paths, lambda leaves: leaves - targets)
        self._publish(
            action, base, written=folder.name, paths=[*retained_paths, folder.name]
        )

    def reset(self) -> None:
        """Truncate the table and clear its applied batches. Streams that write to it also start over."""
        base = self.commit()
        self._publish(
            "reset",
            base,
            schema=None,
            paths=[],
            last_batches={},
            reset_version=base.version + 1,
        )

    def forget_earlier_versions(self) -> list[str]:
        """Expire earlier versions and delete the unreferenced folders and partitions written by this run.

        Data written by other runs is never deleted. Its unreferenced paths are returned for
        a storage administrator to remove.
        """
        base = self.commit()
        self._publish("forget", base, oldest_version=base.version + 1)
        active_paths = set(base.paths)
        owned_folders = {folder.name: folder for folder in self._written}
        unreferenced_paths = self._shortest(
            self._data.names("*") - active_paths, lambda leaves: leaves - active_paths
        )
        for path in unreferenced_paths:
            if _folder_of(path) in owned_folders:
                owned_folders[_folder_of(path)].delete(path.partition("/")[2])
        return [
            self._data / path
            for path in unreferenced_paths
            if _folder_of(path) not in owned_folders
        ]

    def _add(
        self,
        action: str,
        new_df: DataFrame,
        old_df: DataFrame | None = None,
        batch: Batch | None = None,
        rules: Sequence[Rule] = (),
        counts: Mapping[str, int] | None = None,
        keep_layout: bool = False,
    ) -> None:
        snapshot = self.commit()
        if snapshot.includes(batch):
            return
        if action != REPLACE and snapshot.schema:
            new_df = self._fitted(new_df, self._schema_of(snapshot))
        folder = self._new_folder(snapshot, action)
        validator = RuleValidator(rules)
        output_df = new_df.withColumn(LOAD, lit(folder.name))
        self._write(
            validator.apply(output_df if keep_layout else self._laid_out(output_df)),
            folder,
        )
        if old_df is not None:
            retractions_df = old_df.select(
                *self._schema_of(snapshot).names, LOAD, lit(True).alias(RETRACTS)
            )
            self._write(self._laid_out(retractions_df), folder)

        base = self.commit()
        self._publish(
            action,
            base,
            schema=new_df.schema.jsonValue(),
            written=folder.name,
            paths=[folder.name] if action == REPLACE else [*base.paths, folder.name],
            last_batches=base.last_batches
            | ({batch.writer: batch.number} if batch else {}),
            counts={**validator.verdict(), **(counts or {})},
        )

    def _fitted(self, df: DataFrame, schema: StructType) -> DataFrame:
        dtypes = dict(df.dtypes)
        mismatched_cols = [
            column.name
            for column in schema
            if dtypes.get(column.name) != column.dataType.simpleString()
        ]
        if mismatched_cols:
            raise ValueError(
                f"rows for {self.folder.path} lack these columns or change their type: {mismatched_cols}"
            )
        return df

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Sort so each file covers its own key range, or rebalance by partition if unkeyed. Splits large partitions."""
        if self.keys:
            return df.orderBy(*self.file_order)
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _new_folder(self, base: Commit, action: str) -> OwnedFolder:
        self._written.append(
            folder := OwnedFolder(
                self.spark, self._data.path, f"_write={base.version + 1}-{action}"
            )
        )
        return folder

    def _write(self, df: DataFrame, folder: OwnedFolder) -> None:
        df.write.options(**NO_CHECKSUM_FILES).parquet(
            folder.path, "append", self.partition_by, COMPRESSION
        )

    def _publish(self, action: str, base: Commit, **changes) -> None:
        now = datetime.now(timezone.utc).isoformat()
        template = dataclasses.replace(
            base, written=None, counts={}, description=self.description
        )
        commit = dataclasses.replace(
            template,
            version=base.version + 1,
            action=action,
            committed_at=now,
            **changes,
        )
        self.folder.create_json(COMMIT_FILE.format(commit.version), vars(commit))

    def _schema_of(self, commit: Commit) -> StructType:
        if commit.schema is None:
            raise LookupError(f"{self.folder.path} has not been written yet")
        return StructType.fromJson(commit.schema)

    def _load(self, reader: DataFrameReader, paths: Collection[str]) -> DataFrame:
        return reader.load(
            [self._data / path for path in sorted(paths)], basePath=self._data.path
        )

    def _entries(self, commit: Commit, paths: Collection[str]) -> DataFrame:
        schema = self._schema_of(commit).add(LOAD, "string").add(RETRACTS, "boolean")
        return self._load(
            self.spark.read.format("parquet").schema(schema), paths
        ).select(*schema.names)

    def _standing(self, commit: Commit, paths: Collection[str]) -> DataFrame:
        df = self._entries(commit, paths)
        if update_paths := [
            path for path in paths if _parse_version_and_action(path)[1] == UPDATE
        ]:
            retractions_df = self._entries(commit, update_paths).filter(col(RETRACTS))
            join_condition = [
                df[name].eqNullSafe(retractions_df[name]) for name in (*self.keys, LOAD)
            ]
            df = df.filter(col(RETRACTS).isNull()).join(
                retractions_df, join_condition, "anti"
            )
        return df.drop(RETRACTS)

    def _leaves(self, path: str) -> set[str]:
        """List the partitions under a path. In an unpartitioned table, each data folder counts as one."""
        return (
            self._data.names(f"{path}/*=*")
            if self.partition_by and "/" not in path
            else {path}
        )

    def _shortest(
        self, paths: Collection[str], selector: Callable[[set[str]], set[str]]
    ) -> list[str]:
        """Return the selected partitions under each path, collapsed to the path itself if all are selected."""
        selected_paths = []
        for path in sorted(paths):
            leaves = self._leaves(path)
            selected_paths += (
                [path]
                if leaves and selector(leaves) == leaves
                else sorted(selector(leaves))
            )
        return selected_paths


class LogTable(Table):
    """An append-only table usable as a streaming source. Columns missing from an append are filled with nulls.

    Consumers look up rows by load ID in the current files, so compaction causes no duplicates and
    erased rows never reappear.
    """

    def commit_stream(self, commits_per_batch: int) -> DataFrame:
        """Read the table's commit log as a stream."""
        return (
            create_file_stream_reader(self.spark, commits_per_batch)
            .schema(HISTORY_SCHEMA)
            .json(self.folder.make("commits"))
        )

    def appended_in(self, folders: Sequence[str]) -> DataFrame:
        """Return the rows originally appended in the given folders that are still in the table."""
        min_version, _ = min(map(_parse_version_and_action, folders))

        def may_contain_rows(path: str) -> bool:
            version, action = _parse_version_and_action(path)
            return _folder_of(path) in folders or (
                action != APPEND and version > min_version
            )

        df = self.read_entries(list(filter(may_contain_rows, self.commit().paths)))
        return df.filter(col(LOAD).isin(*folders)).drop(LOAD, RETRACTS)

    def _fitted(self, df: DataFrame, schema: StructType) -> DataFrame:
        missing_cols = (column for column in schema if column.name not in df.columns)
        null_cols = {
            column.name: lit(None).cast(column.dataType) for column in missing_cols
        }
        return super()._fitted(df.withColumns(null_cols), schema)


def _folder_of(path: str) -> str:
    return path.partition("/")[0]


def _partition_of(path: str) -> str:
    return path.partition("/")[2].partition("=")[2]


def _parse_version_and_action(path: str) -> tuple[int, str]:
    """Parse a data path into the next table version as of the start of its write, and that write's action."""
    version, action, _ = _folder_of(path).removeprefix("_write=").split("-")
    return int(version), action
