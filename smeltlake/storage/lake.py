"""Dataset definitions and access to their tables under a storage root."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    current_timestamp,
    lit,
    regexp_extract,
)

from smeltlake.operators.change_feed import change_feed
from smeltlake.operators.expectations import Rule
from smeltlake.session import apply_defaults
from smeltlake.storage.files import Folder
from smeltlake.storage.scratch import create_scratch_folder
from smeltlake.storage.table import (
    APPEND,
    COMPACT,
    LOAD,
    RETRACTS,
    UPDATE,
    Commit,
    LogTable,
    Table,
)


class ProtectedTableError(RuntimeError):
    """Raised on an attempt to reset or overwrite a table whose history cannot be reloaded."""


@dataclass(frozen=True)
class Dataset:
    """A table definition.

    Attributes:
        keys: Primary key columns, if the table is updated. Lookups filter on the first.
        rules: Data quality rules that the rows must satisfy.
        append_only: Whether the table is append-only and can be used as a streaming source.
        protected: Whether resets and overwrites are rejected.
        stamp: Name of the publish timestamp column.
        visible: SQL predicate that hides internal rows, such as tombstones, from readers.
        hidden: Internal columns that are dropped on read.
    """

    zone: str
    name: str
    comment: str
    partition_by: str | None = None
    keys: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    append_only: bool = False
    protected: bool = False
    stamp: str | None = None
    visible: str | None = None
    hidden: tuple[str, ...] = ()

    @classmethod
    def from_description(cls, description: dict) -> Dataset:
        """Deserialize a dataset from the description stored in a table's commits."""
        rules = tuple(Rule(**rule) for rule in description["rules"])
        return cls(
            **description
            | {"rules": rules}
            | {name: tuple(description[name]) for name in ("keys", "hidden")}
        )


class Lake:
    """All tables under one storage root, each at `<root>/<zone>/<name>`."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("a storage root is required")
        self.spark = apply_defaults(spark)
        self.root = str(root).rstrip("/")
        self._tables: dict[Dataset, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake on shared storage, deleted by the time the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def path(self, *parts: str) -> str:
        """Build a path under the storage root."""
        return "/".join((self.root, *parts))

    def table(self, dataset: Dataset) -> Table:
        """Return a dataset's underlying table, including internal rows and columns."""
        if dataset not in self._tables:
            table_cls = LogTable if dataset.append_only else Table
            path = self.path(dataset.zone, dataset.name)
            self._tables[dataset] = table_cls(
                self.spark, path, dataset.partition_by, dataset.keys, asdict(dataset)
            )
        return self._tables[dataset]

    def datasets(self) -> dict[str, Dataset]:
        """Discover all datasets written under the root by any job, keyed by name."""
        folders = sorted(Folder(self.spark, self.root).names("*/*/commits"))
        commits = (
            Table(self.spark, self.path(folder.removesuffix("/commits"))).commit()
            for folder in folders
        )
        datasets = (
            Dataset.from_description(commit.description)
            for commit in commits
            if commit.schema
        )
        return {dataset.name: dataset for dataset in datasets}

    def dataset(self, name: str) -> Dataset:
        """Look up an existing dataset by name."""
        datasets = self.datasets()
        if name not in datasets:
            raise LookupError(
                f"{self.root} has no table {name}, only {sorted(datasets)}"
            )
        return datasets[name]

    def read(self, dataset: Dataset, version: int | None = None) -> DataFrame:
        """Read a dataset without its internal rows and columns."""
        return _hide_internal_data(self.table(dataset).read(version), dataset)

    def count(self, dataset: Dataset) -> int:
        """Return the number of visible rows, or 0 if the table does not exist yet."""
        return self.read(dataset).count() if self.table(dataset).exists() else 0

    def read_changed(
        self, dataset: Dataset, first: int, last: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the removed and added rows for a version range of a keyed table, tagged with `commit_version`.

        Reads only the files written by those commits. Overwrites, resets and erasures record no row-level
        changes, so a range containing one raises `LookupError` and the consumer must reload the full table.
        """
        return self._changed_by(dataset, self._feed_commits(dataset, first, last))

    def change_feed(
        self, dataset: Dataset, first: int = 1, last: int | None = None
    ) -> DataFrame:
        """Return the inserts, updates and deletes per commit in a range. Replaying from version 1 rebuilds the table.

        Appends remove nothing, so their rows are emitted directly as inserts. Only updates are diffed.
        """
        commits = self._feed_commits(dataset, first, last)
        keys = ["commit_version", *dataset.keys]
        appends, updates = (
            [commit for commit in commits if commit.action == action]
            for action in (APPEND, UPDATE)
        )
        inserts_df = self._changed_by(dataset, appends)[1].withColumn(
            "change_type", lit("insert")
        )
        return change_feed(*self._changed_by(dataset, updates), keys).unionByName(
            inserts_df
        )

    def replace(self, dataset: Dataset, df: DataFrame) -> None:
        """Overwrite a dataset, applying its quality rules and adding its publish timestamp, if any."""
        output_df = (
            df.withColumn(dataset.stamp, current_timestamp()) if dataset.stamp else df
        )
        self._unprotected(dataset).replace(output_df, dataset.rules)

    def publish(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite a dataset and return the stored rows without the publish timestamp."""
        self.replace(dataset, df)
        return self.read(dataset).select(*df.drop(*dataset.hidden).columns)

    def reset(self, dataset: Dataset) -> None:
        """Truncate a dataset and clear its batch progress. Raise `ProtectedTableError` if it is protected."""
        self._unprotected(dataset).reset()

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with the latest version of each referenced dataset registered as a temp view."""
        for name, dataset in self.datasets().items():
            if name in statement.lower():
                self.read(dataset).createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def _feed_commits(
        self, dataset: Dataset, first: int, last: int | None
    ) -> list[Commit]:
        table = self.table(dataset)
        last = table.commit().version if last is None else last
        commits = [
            commit
            for commit in map(table.commit, range(first, last + 1))
            if commit.action != COMPACT
        ]
        if not dataset.keys or any(
            commit.action not in (APPEND, UPDATE) for commit in commits
        ):
            raise LookupError(
                f"{dataset.name} has no change feed from version {first} to {last}"
            )
        return commits

    def _changed_by(
        self, dataset: Dataset, commits: list[Commit]
    ) -> tuple[DataFrame, DataFrame]:
        version_map = create_map(
            *(
                lit(item)
                for commit in commits
                for item in (commit.written, commit.version)
            )
        )
        folder = regexp_extract("_metadata.file_path", ".*/(_write=[^/]+)/", 1)
        entries_df = self.table(dataset).read_entries(
            [commit.written for commit in commits]
        )
        entries_df = entries_df.withColumn(
            "commit_version", version_map.cast("map<string,int>")[folder]
        )
        conditions = col(RETRACTS), col(RETRACTS).isNull()
        return tuple(
            _hide_internal_data(entries_df.filter(cond).drop(LOAD, RETRACTS), dataset)
            for cond in conditions
        )

    def _unprotected(self, dataset: Dataset) -> Table:
        if dataset.protected:
            raise ProtectedTableError(
                f"{dataset.name} is protected, and its rows cannot be given up"
            )
        return self.table(dataset)


def _hide_internal_data(df: DataFrame, dataset: Dataset) -> DataFrame:
    return (df.filter(dataset.visible) if dataset.visible else df).drop(*dataset.hidden)
