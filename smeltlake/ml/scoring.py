"""Score customers with a saved churn model: the whole feature table, or a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from smeltlake.catalog import GOLD_ML_CUSTOMER_FEATURES
from smeltlake.ml.churn import (
    PROBABILITY_COLUMN,
    STANDARD,
    ModelConfig,
    train_and_register,
)
from smeltlake.ml.metrics import is_predicted_positive
from smeltlake.ml.store import ModelVersion, load_model
from smeltlake.ml.training_set import encode, build_lake_with_features
from smeltlake.operators.skew import join_dimension
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import SERVED_SCORES
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import unseen_rows, semi_join_on_keys
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

SCORE_COLUMNS = (PROBABILITY_COLUMN, "predicted_churn")

CUSTOMER_SCORES = Dataset(
    "gold",
    "customer_churn_scores",
    "Every customer's churn probability.",
    stamp="scored_at",
)
REQUEST_SCORES = Dataset(
    "gold",
    "request_churn_scores",
    "The answer to every scoring request.",
    keys=("request_id",),
)


def score(features: DataFrame, model_version: ModelVersion) -> DataFrame:
    """Add probability and prediction columns. Nulls and unseen categories are imputed with the training medians."""
    model_version.check_inputs(features)
    scored_df = model_version.model.predict(
        encode(features, model_version.codes), PROBABILITY_COLUMN
    )
    return scored_df.withColumns(
        {
            "predicted_churn": is_predicted_positive(PROBABILITY_COLUMN),
            "model_version": lit(model_version.version),
        }
    )


def publish_scores(lake: Lake, model_version: ModelVersion) -> DataFrame:
    """Score the whole feature table and overwrite the stored scores, recording the model version."""
    scored_df = score(lake.read(GOLD_ML_CUSTOMER_FEATURES), model_version)
    columns = [
        "customer_id",
        "customer_segment",
        "is_churned",
        *SCORE_COLUMNS,
        "model_version",
    ]
    return lake.publish(CUSTOMER_SCORES, scored_df.select(*columns))


def start_request_scoring(
    lake: Lake,
    requests: DataFrame,
    model_version: ModelVersion,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each request id once, using the latest published features. A customer is scored once per micro-batch."""
    table = lake.table(REQUEST_SCORES)

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        with unseen_rows(table, batch_df) as new_requests:
            features = semi_join_on_keys(
                lake.read(GOLD_ML_CUSTOMER_FEATURES), new_requests, ["customer_id"]
            )
            scores = score(features, model_version).select(
                "customer_id", lit(True).alias("has_features"), *SCORE_COLUMNS
            )
            scored_requests = join_dimension(
                new_requests, scores, ["customer_id"]
            ).fillna({"has_features": False})
            table.append(scored_requests.select("request_id", *scores.columns), batch)

    return runner.start(
        requests.select("request_id", "customer_id"),
        table,
        score_batch,
        trigger_interval,
    )


def _build_lake_with_model(
    spark: SparkSession, data_dir: str, config: ModelConfig
) -> tuple[Lake, ModelVersion]:
    lake = build_lake_with_features(spark, data_dir)
    return lake, load_model(
        lake, config.name, train_and_register(lake, config, with_folds=False).version
    )


def churn_batch_scoring(
    spark: SparkSession, data_dir: str, config: ModelConfig = STANDARD
) -> DataFrame:
    """Train the model on the archive, register and reload it, and score every customer."""
    return publish_scores(*_build_lake_with_model(spark, data_dir, config)).drop(
        "model_version"
    )


def stream_churn_scoring(
    spark: SparkSession, data_dir: str, config: ModelConfig = STANDARD
) -> DataFrame:
    """Train the model on the archive, register it, and score the archived requests as a stream."""
    lake, model_version = _build_lake_with_model(spark, data_dir, config)
    start_request_scoring(
        lake, Archive(spark, data_dir).stream(SERVED_SCORES), model_version
    ).awaitTermination()
    return lake.read(REQUEST_SCORES)
