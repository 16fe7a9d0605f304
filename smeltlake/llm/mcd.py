"""Minimum covariance determinant (MCD) estimates for any number of strata at once, in SQL functions.

The concentration steps are those of FAST-MCD (Rousseeuw and Van Driessen, 1999), from two
deterministic starts. A step keeps the points nearest to the last estimate. It doesn't sort them:
their moments are summed in thin rings of distance, and the rings are added from the inside, the
last one in part. So a step is one partial aggregate over all points, however large a stratum is.

The identity matrix is added to every covariance, as in the regularised MCD of Boudt et al. (2020).
Coordinates must thus be scaled so that a difference of 1 is unremarkable. In return, a coordinate
that is constant for most points, or a stratum of equal points, does no harm.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    least,
    lit,
    log2,
    median,
    min_by,
    rint,
    struct,
    zeroifnull,
)

from smeltlake.llm.runtime import materialize
from smeltlake.operators.skew import join_stored_dimension

SUPPORT_FRACTION = 0.75
REWEIGHTING_QUANTILE = 0.975
DISTANCE_BINS_PER_DOUBLING = 8
MAX_STEPS = 20
LOG_DETERMINANT_TOLERANCE = 0.02


class RobustCovariance:
    """Robust centres and scatters of points with a non-null `stratum` and the named non-null coordinates."""

    def __init__(self, coordinates: Sequence[str], support: float = SUPPORT_FRACTION):
        self._names = list(coordinates)
        self._support = support
        self._axes = range(len(coordinates))
        self._cells = list(combinations_with_replacement(self._axes, 2))

    @property
    def squared_distance(self) -> Column:
        """The squared Mahalanobis distance of a point that is joined with its stratum's estimate."""
        gap = [f"({name} - mean_{axis})" for axis, name in enumerate(self._names)]
        return expr(
            " + ".join(
                f"{1 + (i != j)} * cell_{i}_{j} * {gap[i]} * {gap[j]}"
                for i, j in self._cells
            )
        )

    def fit(self, points: DataFrame) -> DataFrame:
        """One estimate per stratum. The points are read once per step, so pass a stored table."""
        estimates = materialize(self._starts(points))
        for _ in range(MAX_STEPS):
            estimates = materialize(
                self._concentrated(
                    join_stored_dimension(points, estimates, ["stratum"], "inner")
                )
            )
            if estimates.filter(
                col("last_log_det") - col("log_det") > LOG_DETERMINANT_TOLERANCE
            ).isEmpty():
                break
        tightest = estimates.groupBy("stratum").agg(
            min_by(struct("*"), struct("log_det", "start")).alias("best")
        )
        inliers = join_stored_dimension(
            points, materialize(tightest.select("best.*")), ["stratum"], "inner"
        ).filter(
            self.squared_distance
            <= chi_square_quantile(REWEIGHTING_QUANTILE, len(self._names))
        )
        return materialize(
            self._estimates(
                self._moments(inliers, ["stratum"]), ["stratum"], REWEIGHTING_QUANTILE
            )
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """The ellipsoid of all points, and a ball around the medians. Rounding bounds the state of a median."""
        whole = self._estimates(self._moments(points, ["stratum"]), ["stratum"], 1.0)
        medians = (
            median(rint(col(name) * 8) / 8).alias(f"mean_{i}")
            for i, name in enumerate(self._names)
        )
        identity = {f"cell_{i}_{j}": lit(float(i == j)) for i, j in self._cells}
        ball = points.groupBy("stratum").agg(*medians).withColumns(identity)
        starts = (
            whole.drop("log_det")
            .withColumn("start", lit(0))
            .unionByName(ball.withColumn("start", lit(1)))
        )
        return starts.withColumn("log_det", lit(math.inf))

    def _concentrated(self, joined: DataFrame) -> DataFrame:
        keys = ["stratum", "start", "last_log_det"]
        ring = floor(DISTANCE_BINS_PER_DOUBLING * log2(self.squared_distance + 0.01))
        rings = self._moments(
            joined.withColumns({"ring": ring, "last_log_det": col("log_det")}),
            [*keys, "ring"],
        )
        everything = Window.partitionBy("stratum", "start")
        inside = everything.orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
        missing = self._support * F.sum("n").over(everything) - zeroifnull(
            F.sum("n").over(inside)
        )
        core = rings.withColumn("share", least(lit(1.0), missing / col("n"))).filter(
            col("share") > 0
        )
        sums = core.groupBy(*keys).agg(
            *(expr(f"sum(share * {name}) AS {name}") for name in self._summands())
        )
        return self._estimates(sums, keys, self._support)

    def _summands(self) -> dict[str, str]:
        firsts = {f"sum_{axis}": name for axis, name in enumerate(self._names)}
        return {
            "n": "1",
            **firsts,
            **{
                f"sum_{i}_{j}": f"{self._names[i]} * {self._names[j]}"
                for i, j in self._cells
            },
        }

    def _moments(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        return points.groupBy(*keys).agg(
            *(expr(f"sum({term}) AS {name}") for name, term in self._summands().items())
        )

    def _estimates(
        self, moments: DataFrame, keys: Sequence[str], share: float
    ) -> DataFrame:
        """Means, inverse covariance and log determinant of the innermost share of a stratum's points."""
        factor = _consistency_factor(share, len(self._names))
        means = [f"mean_{axis}" for axis in self._axes]
        matrix = moments.selectExpr(
            *keys,
            *(f"sum_{axis} / n AS mean_{axis}" for axis in self._axes),
            *(
                f"{factor}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n + {int(i == j)} AS cell_{i}_{j}"
                for i, j in self._cells
            ),
            "0D AS log_det",
        )
        for pivot in self._axes:
            swept = (
                f"{_sweep_cell_sql(i, j, pivot)} AS cell_{i}_{j}"
                for i, j in self._cells
            )
            matrix = matrix.selectExpr(
                *keys, *means, *swept, f"log_det + ln(cell_{pivot}_{pivot}) AS log_det"
            )
        return matrix.selectExpr(
            *keys,
            *means,
            *(f"-cell_{i}_{j} AS cell_{i}_{j}" for i, j in self._cells),
            "log_det",
        )


def chi_square_quantile(level: float, degrees: int) -> float:
    """The squared distance within which a share of normal points lies."""
    low, high = 0.0, 200.0 + 4 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees) < level
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, degrees: int) -> float:
    powers = (degrees / 2 + term for term in range(int(value) + 60))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _consistency_factor(share: float, degrees: int) -> float:
    """By how much the covariance of normal points shrinks when only the innermost share is kept."""
    return (
        1.0
        if share >= 1
        else share / _chi_square_cdf(chi_square_quantile(share, degrees), degrees + 2)
    )


def _sweep_cell_sql(i: int, j: int, pivot: int) -> str:
    """A cell after the sweep operator. Sweeping every pivot leaves the negated inverse of a symmetric matrix."""
    in_row, in_column, on_diagonal = (
        f"cell_{min(axis, pivot)}_{max(axis, pivot)}" for axis in (i, j, pivot)
    )
    if i == j == pivot:
        return f"-1 / {on_diagonal}"
    if pivot in (i, j):
        return f"cell_{i}_{j} / {on_diagonal}"
    return f"cell_{i}_{j} - {in_row} * {in_column} / {on_diagonal}"
