"""Predict churn in the next 90 days from point-in-time features, with an out-of-time test set."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from smeltlake.features.point_in_time import point_in_time_features
from smeltlake.functions import utc
from smeltlake.ml import splits, store
from smeltlake.ml.churn import PROBABILITY_COLUMN
from smeltlake.ml.metrics import classifier_quality
from smeltlake.ml.model import Model
from smeltlake.ml.scaling import signed_log_sql
from smeltlake.storage.lake import Lake
from smeltlake.storage.scratch import stash

MODEL_NAME = "customer_forward_churn"

# Labels take 90 days to mature, so the test period starts once all training labels are known.
TRAIN_BEFORE = date(2024, 6, 1)
TEST_FROM = date(2024, 9, 1)

IDLE_DAYS = (
    f"(unix_seconds(scored_at) - unix_seconds(last_active_at)) / {utc.SECONDS_PER_DAY}"
)
FEATURES = (
    *map(
        signed_log_sql,
        (
            "total_orders",
            "total_revenue",
            "total_events",
            "lifetime_value",
            "customer_age",
            IDLE_DAYS,
        ),
    ),
    "last_active_at IS NULL",
)


def train_forward_model(
    lake: Lake,
    requests: DataFrame,
    train_before: date = TRAIN_BEFORE,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train on earlier requests, record the ROC AUC on later ones, register the model, and score all requests.

    Cumulative features grow throughout the year. A linear model on their logarithms extrapolates beyond
    the training range, whereas trees would give all later requests the same prediction.
    """
    is_labelled = col("churned").isNotNull()
    scored_at = col("scored_at")
    split_name = (
        when(is_labelled & (scored_at < utc.midnight(train_before)), splits.TRAIN)
        .when(is_labelled & (scored_at >= utc.midnight(test_from)), splits.TEST)
        .otherwise("unused")
    )
    df = stash(
        requests.withColumns(
            {"split_name": split_name, "label": col("churned").cast("int")}
        )
    )
    train_df = splits.filter_split(df, splits.TRAIN)
    if train_df.select("label").distinct().count() < 2:
        train_df = train_df.limit(0)
    model = Model.fit(LogisticRegression(regParam=0.01), train_df, FEATURES)
    scored_df = model.predict(df, PROBABILITY_COLUMN)
    test_metrics = classifier_quality(
        splits.filter_split(scored_df, splits.TEST), PROBABILITY_COLUMN
    )
    store.Run(lake, MODEL_NAME).register(
        model, requests.drop("request_id", "customer_id", "churned"), test_metrics
    )
    return scored_df.select("request_id", "churned", "split_name", PROBABILITY_COLUMN)


def churn_forward_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forward-looking churn model on the archive's scoring requests, and score all of them."""
    return train_forward_model(
        Lake.scratch(spark), point_in_time_features(spark, data_dir)
    )
