"""Cluster utilities for corpus jobs: materialize intermediate tables in shared storage and run Python on executors."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltlake.storage.files import Folder
from smeltlake.storage.scratch import create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = dict[str, object]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it back, so it is computed once and survives executor loss."""
    return _written(df, create_scratch_folder(df.sparkSession, "corpus"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate tables it created."""
    folder = create_scratch_folder(spark, "corpus")
    with scratch_scope():
        return _written(build(), folder)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like `materialize`, but bucketed by `key`. The data is shuffled once, so later joins on that key don't reshuffle it.

    Spark only tracks bucketing for catalog tables. The catalog entry is dropped as soon as it has been read.
    """
    spark = df.sparkSession
    table_name = f"corpus_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{create_scratch_folder(spark, 'corpus')}/rows"
    with _shuffle_cleanup(spark):
        writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each partition. It must yield arrays keyed by column name; omitted columns are null."""
    schema = _prepare_workers(df.sparkSession, ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, ddl)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    schema = _prepare_workers(df.sparkSession, ddl)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), schema)), ddl
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))

    def to_arrow_array(field: pa.Field) -> pa.Array:
        values = (
            columns[field.name]
            if field.name in columns
            else pa.nulls(n_rows, field.type)
        )
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(field) for field in schema], schema=schema
    )


def _written(df: DataFrame, folder: str) -> DataFrame:
    with _shuffle_cleanup(df.sparkSession):
        df.write.parquet(f"{folder}/rows", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a job's shuffle files as soon as its result is written, unless the session already configures cleanup."""
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _prepare_workers(spark: SparkSession, ddl: str) -> pa.Schema:
    """Ship the package to the executors once per application, and return the Arrow schema for `ddl`."""
    package = Path(__file__).parents[1]
    with _ship_lock:
        if (
            package.is_dir()
            and spark.sparkContext.applicationId not in _shipped_app_ids
        ):
            folder = Folder(
                spark, create_scratch_folder(spark, "library", lasting=True)
            )
            folder.create("smeltlake.zip", _zip_package(package))
            spark.sparkContext.addPyFile(folder / "smeltlake.zip")
            _shipped_app_ids.add(spark.sparkContext.applicationId)
    return to_arrow_schema(StructType.fromDDL(ddl))


def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
