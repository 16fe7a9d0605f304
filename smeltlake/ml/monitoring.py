"""Evaluate served churn models against observed outcomes: classification metrics, calibration and A/B tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    least,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from smeltlake.ml.metrics import RATE_METRICS, binary_metrics
from smeltlake.operators.skew import find_hot_keys
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import SERVED_SCORES
from smeltlake.storage.scratch import stash

CONTROL_VERSION = "v1"

# Critical value for a two-sided z-test at the 5% significance level.
SIGNIFICANT_Z = 1.96

SCORE_BANDS = 10


def filter_valid_scores(requests: DataFrame) -> DataFrame:
    """Return the requests with a score in [0, 1]."""
    return requests.filter(col("score").between(0, 1))


def served_metrics(requests: DataFrame) -> DataFrame:
    """Compute confusion matrix counts, rate metrics and exact ROC AUC per model version. Undefined rates are 0."""
    labelled_df = requests.select(
        "request_id", "model_version", "score", col("churned").alias("outcome")
    ).dropna()
    keys = ["model_version"]
    return binary_metrics(
        labelled_df.distinct(), keys, find_hot_keys(labelled_df, keys)
    ).fillna(0.0, RATE_METRICS)


def compare_with_control(
    requests: DataFrame, control: str = CONTROL_VERSION
) -> DataFrame:
    """Compare each version's mean squared error with the control's using a z-test.

    A customer's requests are not independent, so the loss is averaged per customer first.
    """
    loss = F.pow(col("score") - col("churned").cast("int"), 2)
    request_losses = (
        filter_valid_scores(requests)
        .select("request_id", "model_version", "customer_id", loss.alias("loss"))
        .dropna()
    )
    customer_losses = (
        request_losses.distinct()
        .groupBy("model_version", "customer_id")
        .agg(avg("loss").alias("loss"))
    )
    version_stats = stash(
        customer_losses.groupBy("model_version").agg(
            count("*").alias("customer_count"),
            avg("loss").alias("mean_loss"),
            var_samp("loss").alias("loss_variance"),
        )
    )
    is_control = col("model_version") == control
    squared_se = col("loss_variance") / col("customer_count")
    control_loss, control_squared_se = version_stats.filter(is_control).select(
        "mean_loss", squared_se
    ).first() or (None, None)

    difference = when(~is_control, col("mean_loss") - lit(control_loss))
    z_score = try_divide(difference, sqrt(squared_se + lit(control_squared_se)))
    verdict = (
        when(is_control, "control")
        .when(z_score < -SIGNIFICANT_Z, "better")
        .when(z_score > SIGNIFICANT_Z, "worse")
        .otherwise("undecided")
    )
    return version_stats.withColumns(
        {"loss_difference": difference, "z_score": z_score, "verdict": verdict}
    )


def calibration(requests: DataFrame, num_bands: int = SCORE_BANDS) -> DataFrame:
    """Compare predicted and observed churn rates per model version and score band. Bands are numbered from 1."""
    labelled_df = (
        filter_valid_scores(requests)
        .select("request_id", "model_version", "score", "churned")
        .dropna()
        .distinct()
    )
    band = least(floor(col("score") * num_bands).cast("int") + 1, lit(num_bands))
    predicted_rate = avg("score")
    observed_rate = avg(col("churned").cast("int"))
    return labelled_df.groupBy("model_version", band.alias("score_band")).agg(
        count("*").alias("request_count"),
        predicted_rate.alias("mean_score"),
        observed_rate.alias("churn_rate"),
        (predicted_rate - observed_rate).alias("overestimate"),
    )


def served_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each model version in the archived request log."""
    return served_metrics(Archive(spark, data_dir).read(SERVED_SCORES)).drop(
        "ordered_pairs", "pairs"
    )


def served_model_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each challenger model in the archived request log against the control."""
    return compare_with_control(Archive(spark, data_dir).read(SERVED_SCORES))


def served_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of the probabilities in the archived request log."""
    return calibration(Archive(spark, data_dir).read(SERVED_SCORES))
