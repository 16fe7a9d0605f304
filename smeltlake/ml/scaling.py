"""Impute missing feature values with the exact median, and standardise the features.

Spark ML's `Imputer` approximates the median and its `StandardScaler` uses the sample standard deviation,
so the exact median and the population standard deviation are computed here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from smeltlake.operators.order_stats import medians
from smeltlake.session import create_small_df


class FeatureStatistics(NamedTuple):
    """Fitted statistics for one feature, which is a column name or a SQL expression."""

    feature: str
    median: float
    mean: float
    deviation: float


@dataclass(frozen=True)
class Scaling:
    """Fitted statistics that can be applied to any DataFrame with the same columns."""

    statistics: tuple[FeatureStatistics, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaling:
        """Compute the medians, then the mean and standard deviation of the imputed features."""
        return cls.fit_subsets(df, features, [lit(True)])[0]

    @classmethod
    def fit_subsets(
        cls, df: DataFrame, features: Sequence[str], conditions: Sequence[Column]
    ) -> list[Scaling]:
        """Fit one scaling per condition on the matching rows. All subsets share the same grouped aggregations."""
        subsets = range(len(conditions))
        positions = range(len(features))
        memberships = posexplode(array(*conditions)).alias("subset", "is_member")
        subsets_df = df.select(
            array(*map(_finite_or_null, features)).alias("cells"), memberships
        ).filter("is_member")
        values_df = subsets_df.select(
            "subset", posexplode("cells").alias("position", "value")
        )
        median_by_key = {
            row[:2]: row.median
            for row in medians(values_df, ["subset", "position"], "value").collect()
        }
        fill_values = [
            [median_by_key.get((subset, position), 0.0) for position in positions]
            for subset in subsets
        ]

        imputed = coalesce("value", lit(fill_values)[col("subset")][col("position")])
        moments_df = values_df.groupBy("subset", "position").agg(
            avg(imputed), _safe_stddev(imputed)
        )
        moments = {row[:2]: row[2:] for row in moments_df.collect()}

        def get_statistics(subset: int, position: int) -> FeatureStatistics:
            mean, stddev = moments.get((subset, position), (None, 0.0))
            return FeatureStatistics(
                features[position], fill_values[subset][position], mean, stddev
            )

        return [
            cls(tuple(get_statistics(subset, position) for position in positions))
            for subset in subsets
        ]

    @property
    def features(self) -> list[str]:
        """The features, in fitted order."""
        return [stats.feature for stats in self.statistics]

    def columns(self) -> list[Column]:
        """Return the imputed and standardised feature columns. A constant feature becomes 0."""

        def standardise(
            feature: str, median: float, mean: float, stddev: float
        ) -> Column:
            return (
                (coalesce(_finite_or_null(feature), lit(median)) - mean) / stddev
                if stddev
                else lit(0.0)
            )

        return [standardise(*stats).alias(stats.feature) for stats in self.statistics]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        return create_small_df(
            spark,
            self.statistics,
            "feature string, median double, mean double, deviation double",
        )


def signed_log_sql(feature: str) -> str:
    """Return SQL for a sign-preserving log transform, which compresses heavy tails for linear models."""
    return f"signum({feature}) * log1p(abs(double({feature})))"


def _safe_stddev(value: Column) -> Column:
    """Aggregate the population standard deviation. Return 0 on overflow, or for a constant despite rounding error."""
    stddev = stddev_pop(value)
    return when(
        (F.min(value) < F.max(value)) & (stddev < float("inf")), stddev
    ).otherwise(0.0)


def _finite_or_null(feature: str) -> Column:
    value = expr(feature).cast("double")
    return when(F.abs(value) < float("inf"), value)
