"""Build slowly changing dimensions (SCD) from a change log, in sequence order rather than arrival order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from smeltlake.functions.reuse import with_pushdown_barrier
from smeltlake.operators import running
from smeltlake.operators.dedup import last_per_key
from smeltlake.operators.ranges import build_range_filter, smallest_values
from smeltlake.operators.skew import join_dimension
from smeltlake.storage.scratch import stash

MAX_INLINE_TRUNCATES = 4096


@dataclass(frozen=True)
class ChangeLog:
    """The keys, ordering and delete condition of a change log.

    Attributes:
        sequence: The column that orders a key's changes. Changes with a null sequence are ignored.
        tie_break: SQL expressions that order changes with the same key and sequence. The highest is kept.
        delete: The SQL condition that marks a delete.
    """

    keys: tuple[str, ...]
    sequence: str
    tie_break: tuple[str, ...]
    delete: str = "false"

    @property
    def order(self) -> tuple[str, ...]:
        """The sort expressions for a key's changes: the sequence column, then the tie-breakers."""
        return (self.sequence, *self.tie_break)

    @property
    def is_delete(self) -> Column:
        """Whether a change is a delete; never null."""
        return coalesce(expr(self.delete), lit(False))

    def sequenced(self, changes: DataFrame) -> DataFrame:
        """Return the changes with a non-null sequence value."""
        return changes.filter(col(self.sequence).isNotNull())


def current_state(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the latest change for each key, excluding deleted keys (SCD Type 1)."""
    return last_per_key(log.sequenced(changes), log.keys, log.order).filter(
        ~log.is_delete
    )


def build_history(
    changes: DataFrame, log: ChangeLog, **more: running.RunningAggregate
) -> DataFrame:
    """Build SCD Type 2 history: each effective change, including deletes, with `start_at` and `end_at`.

    A single sort resolves both ties and validity intervals, since a change superseded in a tie gets a
    zero-length interval. The history is itself a change log, so late-arriving changes can be merged
    into a subset of it. `more` specifies additional running aggregates to compute in the same sort.
    """
    versions_df = log.sequenced(changes).withColumn("start_at", col(log.sequence))
    aggregates = {"end_at": running.nearest(log.sequence, running.FOLLOWING), **more}
    history_df = running.scan(versions_df, log.keys, log.order, aggregates)
    return history_df.filter(~col("end_at").eqNullSafe(col("start_at")))


def find_affected_versions(
    stored: DataFrame, changes: DataFrame, log: ChangeLog
) -> DataFrame:
    """Return each changed key's versions that are open or end after its first change. `changes` should be cached."""
    first_change_df = (
        log.sequenced(changes)
        .groupBy(*log.keys)
        .agg(F.min(log.sequence).alias("_first_change"))
    )
    is_affected = col("end_at").isNull() | (col("end_at") > col("_first_change"))
    candidates_df = stored.filter(build_range_filter(changes, log.keys[0]))
    return (
        join_dimension(candidates_df, first_change_df, log.keys, "inner")
        .filter(is_affected)
        .drop("_first_change")
    )


def with_next_truncate(versions_df: DataFrame, truncates_df: DataFrame) -> DataFrame:
    """Add `truncated_at`, the earliest truncate time at or after each version's `start_at`.

    A short list of truncate times is inlined in the query plan to avoid a shuffle. A longer list is
    unioned and sorted with the versions.
    """
    times_df = truncates_df.select("truncated_at").dropna().distinct()
    inline_times = smallest_values(
        times_df, col("truncated_at"), MAX_INLINE_TRUNCATES + 1
    )
    if len(inline_times) <= MAX_INLINE_TRUNCATES:
        indexed_df = inline_times.count_up_to(versions_df, col("start_at"), "_passed")
        prev_time = inline_times.at(col("_passed") - 1)
        next_time = inline_times.at(col("_passed"))
        truncated_at = when(prev_time == col("start_at"), prev_time).otherwise(
            next_time
        )
        return indexed_df.withColumn(
            "truncated_at", with_pushdown_barrier(truncated_at)
        ).drop("_passed")
    markers_df = times_df.withColumns(
        {"start_at": col("truncated_at"), "_is_mark": lit(True)}
    )
    combined_df = stash(
        versions_df.withColumn("_is_mark", lit(False)).unionByName(
            markers_df, allowMissingColumns=True
        )
    )
    order = ["start_at", "_is_mark", f"xxhash64({', '.join(versions_df.columns)})"]
    scanned_df = running.scan(
        combined_df,
        [],
        order,
        {"truncated_at": running.nearest("truncated_at", running.FOLLOWING)},
    )
    return scanned_df.filter(~col("_is_mark")).drop("_is_mark")
