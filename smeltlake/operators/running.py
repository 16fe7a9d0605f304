"""Running aggregates and lag/lead lookups per key that scale even when one key holds a third of all rows.

A window sorts all rows of a key in one task. `scan` returns the same result, but splits each hot
key into ranges of the sort order. Each range is reduced to a partial aggregate, the partial
aggregates are scanned, and each range gets one seed row summarising the preceding and following
ranges. The window then runs per range. Without hot keys, a plain window is used.

If the session has too few shuffle partitions for the row count, the input is repartitioned so that
per-task sort memory does not grow with the input size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, max_by, min_by, when

from smeltlake.operators.ranges import sample_range_bounds, to_sort_key
from smeltlake.operators.skew import HotKeys, find_hot_keys, get_hot_key_threshold
from smeltlake.storage.scratch import stash

MAX_RANGES = 16_384
RANGES_PER_THRESHOLD = 4

ROWS_PER_SORT_SETTING = "spark.smeltlake.rowsPerSort"
DEFAULT_ROWS_PER_SORT = 1_000_000


@dataclass(frozen=True)
class Frame:
    """A window frame, defined by its scan direction and whether it includes the current row."""

    backward: bool
    with_own_row: bool


PRECEDING = Frame(backward=False, with_own_row=False)
THROUGH_CURRENT_ROW = Frame(backward=False, with_own_row=True)
FOLLOWING = Frame(backward=True, with_own_row=False)


@dataclass(frozen=True)
class RunningAggregate:
    """Defines one output column of a scan. `summarise` takes the value and the row's sort key."""

    value: Column | str
    frame: Frame
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]


def total(value: Column | str, frame: Frame) -> RunningAggregate:
    """Build a running sum over the frame. The sum is null if the frame has no values."""
    return RunningAggregate(value, frame, F.sum, lambda column, _: F.sum(column))


def greatest(value: Column | str, frame: Frame) -> RunningAggregate:
    """Build a running maximum over the frame."""
    return RunningAggregate(value, frame, F.max, lambda column, _: F.max(column))


def least(value: Column | str, frame: Frame) -> RunningAggregate:
    """Build a running minimum over the frame."""
    return RunningAggregate(value, frame, F.min, lambda column, _: F.min(column))


def nearest(value: Column | str, frame: Frame) -> RunningAggregate:
    """Select the nearest non-null value in the frame. Wrap the value in a struct to include nulls."""
    agg_fn = min_by if frame.backward else max_by
    return RunningAggregate(
        value,
        frame,
        lambda column: last(column, ignorenulls=True),
        lambda column, sort_key: agg_fn(column, when(column.isNotNull(), sort_key)),
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregate columns to each row.

    Args:
        keys: The columns to partition by. Null keys are grouped together.
        order: SQL sort expressions, ascending with nulls first. Rows that tie on all of them stay
            in one task, so end with a unique ID or pre-aggregate such rows.
        aggregates: The aggregate for each column to add or replace, keyed by column name.
        hot_keys: The hot keys of the upstream data. Pass them if `df` is expensive to compute:
            handling hot keys takes several passes, so `df` is materialised first if there are any.
    """
    values = {
        name: col(agg.value) if isinstance(agg.value, str) else agg.value
        for name, agg in aggregates.items()
    }
    if hot_keys:
        df, hot_keys = stash(df), None
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    df = df.withColumns(
        {_input_column_name(name): value for name, value in values.items()}
    )
    if hot_keys:
        return _accumulate_in_ranges(df, hot_keys, order, aggregates)
    return _accumulate(
        _repartition_for_window(df, keys, hot_keys.all_rows), keys, order, aggregates
    )


def _repartition_for_window(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition if needed, replacing the window's shuffle. Spark coalesces its partitions but never splits them."""
    conf = df.sparkSession.conf
    num_partitions = math.ceil(
        row_count / int(conf.get(ROWS_PER_SORT_SETTING, str(DEFAULT_ROWS_PER_SORT)))
    )
    needs_repartition = num_partitions > int(conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys) if keys and needs_repartition else df


def _accumulate_in_ranges(
    df: DataFrame,
    hot_keys: HotKeys,
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    keys, sort_key = hot_keys.keys, to_sort_key(order)
    num_ranges = min(
        MAX_RANGES,
        1
        + RANGES_PER_THRESHOLD
        * hot_keys.row_count
        // get_hot_key_threshold(df.sparkSession),
    )
    bounds = sample_range_bounds(
        df.filter(hot_keys.flag), sort_key, num_ranges, hot_keys.row_count
    )
    bucketed_df = bounds.count_up_to(df, when(hot_keys.flag, sort_key), "_range")

    def summarise_range(name: str, agg: RunningAggregate) -> Column:
        return agg.summarise(col(_input_column_name(name)), sort_key).alias(
            _input_column_name(name)
        )

    def build_seed(name: str, agg: RunningAggregate) -> Column:
        return _apply_window(
            name, agg, keys, ["_range"], Frame(agg.frame.backward, with_own_row=False)
        ).alias(_input_column_name(name))

    partials_df = (
        bucketed_df.filter(hot_keys.flag)
        .groupBy(*keys, "_range")
        .agg(*starmap(summarise_range, aggregates.items()))
    )
    seeds_df = partials_df.select(
        *keys,
        "_range",
        lit(True).alias("_is_seed"),
        *starmap(build_seed, aggregates.items()),
    )
    seeded_df = bucketed_df.withColumn("_is_seed", lit(False)).unionByName(
        seeds_df, allowMissingColumns=True
    )
    range_keys = [*keys, "_range"]
    scanned_df = _accumulate(
        _repartition_for_window(seeded_df, range_keys, hot_keys.all_rows),
        range_keys,
        order,
        aggregates,
        desc("_is_seed"),
    )
    return scanned_df.filter(~col("_is_seed")).drop("_range", "_is_seed")


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *sort_prefix: Column,
) -> DataFrame:
    output_cols = {
        name: _apply_window(name, agg, keys, order, agg.frame, *sort_prefix)
        for name, agg in aggregates.items()
    }
    return df.withColumns(output_cols).drop(*map(_input_column_name, aggregates))


def _apply_window(
    name: str,
    agg: RunningAggregate,
    keys: Sequence[str],
    order: Sequence[str],
    frame: Frame,
    *sort_prefix: Column,
) -> Column:
    """Apply `agg` over a window. Backward frames reverse the sort, as UNBOUNDED FOLLOWING is quadratic in Spark."""
    sort_cols = [
        F.expr(expr).desc() if frame.backward else F.expr(expr).asc() for expr in order
    ]
    frame_end = Window.currentRow if frame.with_own_row else -1
    window = (
        Window.partitionBy(*keys)
        .orderBy(*sort_prefix, *sort_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return agg.accumulate(col(_input_column_name(name))).over(window)


def _input_column_name(name: str) -> str:
    return f"_input_{name}"
