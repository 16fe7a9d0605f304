"""Binary search over small sorted lists that are inlined in the query plan as literals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    shiftleft,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

SAMPLED_ROWS_PER_RANGE = 16
FILTER_RANGES = 64
SEED = 42
LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SortedValues:
    """Ascending values of any orderable type, each serialised as a JSON object with a `value` field."""

    texts: Sequence[str]
    schema: StructType

    def __len__(self) -> int:
        return len(self.texts)

    def at(self, index: Column) -> Column:
        """Return the value at a zero-based index, or null if the index is out of bounds."""
        parsed_array = from_json(
            lit(f"[{','.join(self.texts)}]"), ArrayType(self.schema), LOSSLESS_JSON
        )
        return get(parsed_array["value"], index)

    def count_up_to(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add a column counting the list values less than or equal to each row's `value`; 0 for null.

        Each binary search step is one projection containing only its own pivots, so the search stays
        in generated code and each value appears in the plan only once.
        """
        target = value.cast(self.schema["value"].dataType.simpleString())
        search_df = df.withColumns({"_sought": target, output_col: lit(0)})
        for step in (1 << bit for bit in reversed(range(len(self).bit_length()))):
            pivot = SortedValues(self.texts[step - 1 :: 2 * step], self.schema).at(
                col(output_col)
            )
            next_bit = when(col("_sought") >= pivot, 1).otherwise(0)
            search_df = search_df.withColumn(
                output_col, shiftleft(output_col, 1).bitwiseOR(next_bit)
            )
        return search_df.drop("_sought")


def to_sort_key(order: Sequence[str]) -> Column:
    """Combine SQL expressions into a single struct that sorts ascending with nulls first."""
    return struct(
        *(F.expr(expr).alias(f"part_{index}") for index, expr in enumerate(order))
    )


def smallest_values(
    df: DataFrame, value: Column, limit: int, stride: int = 1
) -> SortedValues:
    """Collect the `limit` smallest non-null values and keep every `stride`-th one."""
    values_df = df.select(value.alias("value")).filter(col("value").isNotNull())
    smallest_df = (
        values_df.orderBy("value")
        .limit(limit)
        .select(to_json(struct("value"), LOSSLESS_JSON))
    )
    return SortedValues(
        [row[0] for row in smallest_df.collect()][stride - 1 :: stride],
        values_df.schema,
    )


def sample_range_bounds(
    df: DataFrame, value: Column, num_ranges: int, row_count: int
) -> SortedValues:
    """Sample boundaries that split the rows into about `num_ranges` ranges of similar size."""
    sample_size = num_ranges * SAMPLED_ROWS_PER_RANGE
    sample_df = df.sample(min(1.0, sample_size / max(row_count, 1)), SEED)
    return smallest_values(
        sample_df,
        value,
        limit=2 * sample_size,
        stride=max(1, min(sample_size, row_count) // num_ranges),
    )


def build_range_filter(
    df: DataFrame, col_name: str, margin: Column | None = None
) -> Column:
    """Build a compact predicate covering all values of a column, for Parquet data skipping. `df` should be cached.

    At low cardinality each value gets its own range. Otherwise about 64 ranges are used, which bounds the plan size.
    """
    column = col(col_name)
    values_df = df.select(col_name).distinct()
    bucketed_df = sample_range_bounds(
        values_df, column, FILTER_RANGES, values_df.count()
    ).count_up_to(values_df, column, "_range")
    low, high = (
        (F.min(col_name), F.max(col_name))
        if margin is None
        else (F.min(col_name) - margin, F.max(col_name) + margin)
    )
    ranges = (
        bucketed_df.groupBy("_range", column.isNull())
        .agg(low.alias("low"), high.alias("high"))
        .toArrow()
        .to_pylist()
    )
    return _balanced_or(
        [
            (
                column.isNull()
                if row["low"] is None
                else column.between(row["low"], row["high"])
            )
            for row in ranges
        ]
    )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, since Spark and Parquet traverse predicates recursively."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return _balanced_or(conditions[::2]) | _balanced_or(conditions[1::2])
