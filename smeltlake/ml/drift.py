"""Detect feature and score drift, which is measurable long before outcomes are available."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    log,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from smeltlake.dates import DRIFT_BASELINE, RUN_DATE
from smeltlake.features.backfill import archived_feature_history
from smeltlake.functions import utc
from smeltlake.ml.monitoring import filter_valid_scores
from smeltlake.ml.training_set import CATEGORIES, NUMERIC_FEATURES, category
from smeltlake.operators import running
from smeltlake.operators.skew import find_hot_keys
from smeltlake.session import create_small_df
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import SERVED_SCORES

# Bin edges shared by all numeric features. Nulls go in a separate bin.
BIN_EDGES = (0.25, 1, 2, 4, 10, 30, 50, 100, 365, 1000)
N_BINS = len(BIN_EDGES) + 2

# Added to every bin's count, so that an empty bin has a finite logarithm.
BIN_SMOOTHING = 0.5
DRIFT_THRESHOLD = 0.2


def numeric_psi(
    feature_history: DataFrame,
    baseline: date,
    current: date,
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute the population stability index (PSI) of each numeric feature between two run dates."""

    def assign_bin(name: str) -> Column:
        edge_count_sql = " + ".join(f"int({name} >= {edge})" for edge in BIN_EDGES)
        return expr(f"coalesce(1 + {edge_count_sql}, 0)")

    counts = _bin_counts(
        feature_history,
        baseline,
        current,
        {name: assign_bin(name) for name in features},
    )
    all_bins = create_small_df(
        counts.sparkSession, product(features, range(N_BINS)), "feature string, bin int"
    )
    return _compute_psi(all_bins.join(counts, all_bins.columns, "left").fillna(0))


def categorical_psi(
    feature_history: DataFrame,
    baseline: date,
    current: date,
    features: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compute PSI with one bin per category. `unseen_rows` counts rows whose category is not in the baseline."""
    counts = _bin_counts(
        feature_history, baseline, current, {name: category(name) for name in features}
    )
    unseen_rows = F.sum(when(col("baseline") == 0, col("current")).otherwise(0))
    return _compute_psi(
        counts, count("*").alias("category_count"), unseen_rows.alias("unseen_rows")
    )


def _bin_counts(
    feature_history: DataFrame,
    baseline: date,
    current: date,
    bins: Mapping[str, Column],
) -> DataFrame:
    feature_bins = (
        struct(lit(name).alias("feature"), value.alias("bin"))
        for name, value in bins.items()
    )
    feature_date = col("feature_date")
    return (
        feature_history.filter(feature_date.isin(baseline, current))
        .select(feature_date, inline(array(*feature_bins)))
        .groupBy("feature", "bin")
        .agg(
            count_if(feature_date == baseline).alias("baseline"),
            count_if(feature_date == current).alias("current"),
        )
    )


def _compute_psi(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute PSI in one aggregation. Both distributions sum to 1, so their totals cancel out of the log term."""
    baseline = col("baseline") + BIN_SMOOTHING
    current = col("current") + BIN_SMOOTHING
    log_ratio = log(current / baseline)
    psi = greatest(
        F.sum(current * log_ratio) / F.sum(current)
        - F.sum(baseline * log_ratio) / F.sum(baseline),
        lit(0.0),
    )
    return counts.groupBy("feature").agg(
        F.sum("baseline").alias("baseline_rows"),
        F.sum("current").alias("current_rows"),
        psi.alias("psi"),
        (psi > DRIFT_THRESHOLD).alias("drifted"),
        *extra_aggs,
    )


def monthly_score_shift(requests: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each month's scores and the previous month's.

    `ks_pairs` is the distance multiplied by both months' row counts, which is always an integer.
    """
    keys = ["model_version", "score_month"]
    month = col("score_month")
    scores = filter_valid_scores(requests).select(
        "request_id",
        "model_version",
        utc.month("scored_at").alias("score_month"),
        "score",
    )
    stacked_months = stack(
        lit(2), month, lit(True), add_months(month, 1), lit(False)
    ).alias("score_month", "is_own")
    counts = (
        scores.distinct()
        .select("model_version", "score", stacked_months)
        .groupBy(*keys, "score")
        .agg(
            count_if("is_own").alias("own"), count_if(~col("is_own")).alias("previous")
        )
    )
    running_totals = {
        f"{period}_{suffix}": running.total(period, frame)
        for period in ("own", "previous")
        for suffix, frame in (
            ("up_to", running.THROUGH_CURRENT_ROW),
            ("above", running.FOLLOWING),
        )
    }

    def scaled_cdf(period: str, other: str) -> Column:
        return col(f"{period}_up_to").cast("decimal(16,0)") * (
            col(f"{other}_up_to") + zeroifnull(f"{other}_above")
        )

    ks_pairs = F.max(
        F.abs(scaled_cdf("own", "previous") - scaled_cdf("previous", "own"))
    )
    return (
        running.scan(
            counts, keys, ["score"], running_totals, find_hot_keys(scores, keys)
        )
        .groupBy(*keys)
        .agg(
            F.sum("own").alias("request_count"),
            F.sum("previous").alias("previous_count"),
            try_divide(F.sum(col("own") * col("score")), F.sum("own")).alias(
                "mean_score"
            ),
            try_divide(
                ks_pairs.cast("double"), F.sum("own").cast("double") * F.sum("previous")
            ).alias("ks_distance"),
            ks_pairs.alias("ks_pairs"),
        )
        .filter(col("request_count") > 0)
    )


def feature_drift_psi(
    spark: SparkSession,
    data_dir: str,
    baseline: date = DRIFT_BASELINE,
    current: date = RUN_DATE,
) -> DataFrame:
    """Compute PSI for the archive's numeric features between two run dates."""
    history = archived_feature_history(Archive(spark, data_dir), [baseline, current])
    return numeric_psi(history, baseline, current)


def category_drift_psi(
    spark: SparkSession,
    data_dir: str,
    baseline: date = DRIFT_BASELINE,
    current: date = RUN_DATE,
) -> DataFrame:
    """Compute PSI for the archive's country and segment features between two run dates."""
    history = archived_feature_history(Archive(spark, data_dir), [baseline, current])
    return categorical_psi(history, baseline, current)


def score_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month Kolmogorov-Smirnov distance of the archived scores."""
    return monthly_score_shift(Archive(spark, data_dir).read(SERVED_SCORES)).drop(
        "ks_pairs"
    )
