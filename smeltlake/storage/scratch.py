"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from smeltlake.storage.files import OwnedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, prefix: str, lasting: bool = False
) -> str:
    """Create a shared folder, deleted when the application or, unless `lasting`, the active `scratch_scope` exits."""
    return _new_folder(spark, prefix, lasting).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so long-running streams don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stash(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage and read it back.

    This truncates the lineage like `checkpoint()`, but still allows column pruning and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    return _written(rows, _new_folder(rows.sparkSession, "stash"))


def repeat_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `is_done` is true, materializing each iteration and then deleting the previous one."""
    folder = _new_folder(rows.sparkSession, "pass")
    rows = _written(rows, folder)
    while not is_done(rows):
        previous_folder = folder
        folder = _new_folder(rows.sparkSession, "pass")
        with scratch_scope():
            rows = _written(step(rows), folder)
        previous_folder.delete()
    return rows


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost cache blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_folder(spark: SparkSession, prefix: str, lasting: bool = False) -> OwnedFolder:
    folder = OwnedFolder(spark, get_checkpoint_folder(spark), prefix)
    folder.delete_on_exit()
    if not lasting and (scope := _scope.get()):
        scope.callback(folder.delete)
    return folder


def _written(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    rows.write.parquet(folder / "rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder / "rows")
