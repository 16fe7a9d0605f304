"""Exact binary classification metrics per group. Input rows have a `score` and a boolean `outcome`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when, zeroifnull

from smeltlake.operators import running
from smeltlake.operators.skew import HotKeys, find_hot_keys

DECISION_THRESHOLD = 0.5
RATE_METRICS = ("precision", "recall", "f1")


def is_predicted_positive(score: Column | str) -> Column:
    """Return whether a score predicts the positive class."""
    return (col(score) if isinstance(score, str) else score) > DECISION_THRESHOLD


def binary_metrics(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute confusion matrix counts, precision, recall, F1 and ROC AUC. Undefined metrics are null.

    The AUC is the fraction of positive-negative `pairs` ranked correctly (`ordered_pairs`), with ties counted
    as half. It uses counts per distinct score and a running total, so the pairs are never materialised.
    """
    positives = col("positives")
    negatives = col("negatives")
    predicted = is_predicted_positive("score")
    score_counts = df.groupBy(*keys, "score").agg(
        count_if("outcome").alias("positives"),
        count_if(~col("outcome")).alias("negatives"),
    )
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    ranked_df = running.scan(
        score_counts,
        keys,
        ["score"],
        {"outranked": running.total(negatives, running.PRECEDING)},
        hot_keys,
    )

    def sum_if(column: Column, condition: Column) -> Column:
        return F.sum(when(condition, column).otherwise(0))

    tp = sum_if(positives, predicted)
    fp = sum_if(negatives, predicted)
    fn = sum_if(positives, ~predicted)
    positives_decimal = positives.cast("decimal(14,0)")
    ordered_pairs = (
        F.sum(positives_decimal * (2 * zeroifnull("outranked") + negatives)) / 2
    )
    pairs = F.sum(positives_decimal) * F.sum(negatives)
    return ranked_df.groupBy(*keys).agg(
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        sum_if(negatives, ~predicted).alias("true_negatives"),
        fn.alias("false_negatives"),
        try_divide(tp, tp + fp).alias("precision"),
        try_divide(tp, tp + fn).alias("recall"),
        try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        try_divide(ordered_pairs.cast("double"), pairs.cast("double")).alias("roc_auc"),
        ordered_pairs.alias("ordered_pairs"),
        pairs.alias("pairs"),
    )


def classifier_quality(scored_df: DataFrame, score_col: str) -> dict[str, float | None]:
    """Compute ROC AUC, precision, recall and F1 for rows with a 0 or 1 `label`."""
    outcomes = scored_df.select(
        lit(0).alias("all"),
        col(score_col).alias("score"),
        (col("label") == 1).alias("outcome"),
    )
    metrics_row = binary_metrics(outcomes.dropna(), ["all"]).first()
    return {
        name: metrics_row and metrics_row[name] for name in ("roc_auc", *RATE_METRICS)
    }
