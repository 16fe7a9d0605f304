"""Key-based merges into stored tables for incremental jobs.

A batch's keys are pushed down as a filter on the table scan, which skips non-matching row groups
and pages. Only changed rows are written, along with retractions for the rows they replace.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from smeltlake.operators.dedup import (
    first_per_key,
    last_per_key,
    split_duplicate_candidates,
)
from smeltlake.operators.ranges import build_range_filter, to_sort_key
from smeltlake.storage.scratch import cached, stash
from smeltlake.storage.table import LOAD, REPLACE, Batch, Table


def prefilter_by_first_key(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter stored rows to the first key's ranges in the cached `lookup_df`. Follow this with an exact join."""
    return rows.filter(build_range_filter(lookup_df, keys[0]))


def semi_join_on_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys appear in the cached `lookup_df`, using null-safe equality."""
    keys_df = lookup_df.select(
        *(col(key).alias(f"_wanted_{key}") for key in keys)
    ).distinct()
    join_condition = [col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys]
    return prefilter_by_first_key(rows, lookup_df, keys).join(
        keys_df, join_condition, "semi"
    )


def read_matching_rows(
    table: Table, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the rows matching the cached `lookup_df` with their load IDs, or None if the table does not exist."""
    return (
        stash(semi_join_on_keys(table.read_marked(), lookup_df, keys))
        if table.exists()
        else None
    )


@contextmanager
def unseen_rows(table: Table, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the cached, distinct rows whose keys are not in the table. Rows with equal keys must be identical."""
    with ExitStack() as stack:
        new_df = stack.enter_context(cached(rows.distinct()))
        if table.exists():
            existing_keys_df = prefilter_by_first_key(
                table.read().select(*table.keys), new_df, table.keys
            )
            new_df = stack.enter_context(
                cached(new_df.join(existing_keys_df, table.keys, "anti"))
            )
        yield new_df


def overwrite_date_partitions(
    table: Table, dates: Collection[date], rows: DataFrame
) -> None:
    """Overwrite the partitions for the given dates, leaving all other partitions unchanged."""
    if table.exists():
        table.rewrite(
            REPLACE,
            set(map(str, dates)),
            lambda _: rows.hint("rebalance", table.partition_by),
        )
    else:
        table.replace(rows)


def fold(
    table: Table,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
    affected: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    counts: Mapping[str, int] | None = None,
) -> None:
    """Merge incoming rows with the stored rows they affect, and upsert the result.

    Args:
        merge_fn: Transforms the union of the affected and incoming rows into the rows to write.
        affected: Selects the stored rows that the cached incoming rows may change. Defaults to
            rows with matching keys.
    """
    if table.commit().includes(batch):
        return
    if not table.exists():
        table.update(None, merge_fn(rows), batch, counts=counts)
        return
    with cached(rows):
        stored_df = table.read_marked()
        old_df = stash(
            affected(stored_df, rows)
            if affected
            else semi_join_on_keys(stored_df, rows, table.keys)
        )
        table.update(
            old_df,
            merge_fn(old_df.select(*rows.columns).unionByName(rows)),
            batch,
            counts=counts,
        )


@dataclass(frozen=True)
class DedupChanges:
    """A batch's changes to the deduplication state: added rows (`gained`) and the rows they supersede (`lost`)."""

    gained: DataFrame
    lost: DataFrame | None

    def signed(self) -> DataFrame:
        """Return added rows with `sign` 1 and superseded rows with `sign` -1."""
        added_df = self.gained.withColumn("sign", lit(1))
        if self.lost is None:
            return added_df
        return added_df.unionByName(
            self.lost.withColumn("sign", lit(-1)), allowMissingColumns=True
        )


@dataclass(frozen=True)
class DedupState:
    """A state table that tracks the first or last row per key, regardless of batch arrival order.

    Attributes:
        order: SQL expressions that order the rows within a key.
        columns: Columns to store. Must include the keys and every column that `order` references.
    """

    table: Table
    order: Sequence[str]
    columns: Sequence[str]
    keep_last: bool = False

    @contextmanager
    def advance(
        self, rows: DataFrame, batch: Batch, few_repeats: bool = False
    ) -> Iterator[DedupChanges]:
        """Deduplicate a batch against the state, yield the changes, and commit them on successful exit.

        The state is updated last, so a batch replayed after a failure inside the `with` block
        yields the same changes, and tables that already committed the batch skip it.

        Args:
            few_repeats: Shuffle only potential duplicates. Use when the rows are materialized and most keys are unique.
        """
        deduplicate = last_per_key if self.keep_last else first_per_key
        keys = self.table.keys
        if few_repeats:
            unique_df, duplicate_candidates_df = split_duplicate_candidates(rows, keys)
            deduped_df = unique_df.unionByName(
                deduplicate(duplicate_candidates_df, keys, self.order)
            )
        else:
            deduped_df = deduplicate(rows, keys, self.order)
        with cached(deduped_df) as candidates_df:
            added_df, removed_df = candidates_df, None
            if self.table.exists():
                matched_df = stash(self._contested_by(candidates_df))
                superseded_df = matched_df.filter("_beaten").drop("_beaten")
                added_df = candidates_df.join(
                    matched_df.filter(~col("_beaten")).select(*keys), keys, "anti"
                )
                removed_df = None if superseded_df.isEmpty() else superseded_df
            yield DedupChanges(
                added_df, None if removed_df is None else removed_df.drop(LOAD)
            )
            self.table.update(removed_df, added_df.select(*self.columns), batch)

    def _contested_by(self, candidates_df: DataFrame) -> DataFrame:
        sort_key = to_sort_key(self.order)
        keys = self.table.keys
        incoming_df = candidates_df.select(*keys, sort_key.alias("_challenger"))
        is_superseded = (
            sort_key < col("_challenger")
            if self.keep_last
            else sort_key > col("_challenger")
        )
        matched_df = prefilter_by_first_key(
            self.table.read_marked(), candidates_df, keys
        ).join(incoming_df, keys)
        return matched_df.withColumn("_beaten", is_superseded).drop("_challenger")
