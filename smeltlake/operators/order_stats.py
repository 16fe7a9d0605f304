"""Medians, ranks and quantiles within groups of any size.

Exact statistics pre-aggregate value counts before the shuffle, then scan the distinct values in ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    percentile_approx,
    rank,
    struct,
    zeroifnull,
)

from smeltlake.operators import running
from smeltlake.operators.skew import find_hot_keys, join_dimension

# The rank error of an approximate quantile is at most the number of values divided by this.
QUANTILE_ACCURACY = 10_000


def approximate_quantiles(
    value_col: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return named quantile aggregates that share one mergeable sketch. Each result is an actual input value."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of each group with non-null values, averaging the middle two for an even count."""
    non_null_df = df.filter(col(value_col).isNotNull())
    counts_df = running.scan(
        non_null_df.groupBy(*keys, value_col).agg(count("*").alias("_equal")),
        keys,
        [value_col],
        {
            "_below": running.total("_equal", running.PRECEDING),
            "_above": running.total("_equal", running.FOLLOWING),
        },
        find_hot_keys(non_null_df, keys),
    )
    middle_df = counts_df.filter(
        F.abs(zeroifnull("_below") - zeroifnull("_above")) <= col("_equal")
    )
    return middle_df.groupBy(*keys).agg(avg(value_col).alias("median"))


def with_median(
    summary_df: DataFrame, df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's `median` to a summary with one row per group, using a null-safe join."""
    medians_df = medians(df, keys, value_col).select(
        struct(*keys).alias("_group"), "median"
    )
    return summary_df.join(medians_df, struct(*keys) == col("_group"), "left").drop(
        "_group"
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its group, with gaps after ties. Nulls tie for last.

    The input is read more than once, so it should be materialised or cheap to recompute.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.withColumn(
            output_col,
            rank().over(Window.partitionBy(*keys).orderBy(desc_nulls_last(value_col))),
        )
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_equal"))
    counts_df = running.scan(
        counts_df,
        keys,
        [value_col],
        {"_higher": running.total("_equal", running.FOLLOWING)},
        hot_keys,
    )
    join_key = struct(*keys, value_col).alias("_tie")
    ranks_df = counts_df.select(
        join_key, (zeroifnull("_higher") + 1).cast("int").alias(output_col)
    )
    return join_dimension(df.select("*", join_key), ranks_df, ["_tie"]).drop("_tie")
