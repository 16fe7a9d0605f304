"""Estimate lifetime value for every customer, including those with no value in the CRM."""

from __future__ import annotations

import sys

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, log1p, sqrt, stddev_pop, when

from smeltlake.gold.customers import build_features_from_archive
from smeltlake.ml import splits, store
from smeltlake.ml.model import Model
from smeltlake.ml.training_set import FEATURES, category_codes, encode, input_columns
from smeltlake.silver.customers import read_archived_customers
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Lake
from smeltlake.storage.scratch import stash

MODEL_NAME = "customer_lifetime_value"


def train_lifetime_value_model(
    lake: Lake, features: DataFrame, customers: DataFrame
) -> DataFrame:
    """Train a model to predict CRM lifetime value, record its test error, register it, and score all customers.

    Values are heavy-tailed, so a random forest is fitted to log(1 + value). Its predictions are means of
    training targets, and are therefore finite and non-negative.
    """
    value = col("lifetime_value")
    is_labelled = value.between(0, sys.float_info.max)
    training_columns = {
        "split_name": when(is_labelled, splits.hash_split("customer_id")).otherwise(
            "unlabelled"
        ),
        "label": when(is_labelled, log1p(value)),
    }
    df = stash(
        features.join(
            customers.select("customer_id", value), "customer_id", "left"
        ).withColumns(training_columns)
    )
    codes = stash(category_codes(splits.filter_split(df, splits.TRAIN)))
    df = encode(df, codes)

    estimator = RandomForestRegressor(
        numTrees=40, maxDepth=7, minInstancesPerNode=20, seed=splits.SEED
    )
    model = Model.fit(estimator, splits.filter_split(df, splits.TRAIN), FEATURES)
    scored_df = model.predict(df, "estimate")
    errors = splits.filter_split(scored_df, splits.TEST).agg(
        sqrt(avg(F.pow(col("estimate") - col("label"), 2))).alias("test_error"),
        stddev_pop("label").alias("constant_error"),
    )
    inputs = features.select(*input_columns(FEATURES))
    store.Run(lake, MODEL_NAME).register(model, inputs, errors.first().asDict(), codes)
    return scored_df.select(
        "customer_id", value, "split_name", expm1("estimate").alias("predicted_value")
    )


def ltv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the lifetime-value model on the archive, and estimate a value for every customer."""
    archive = Archive(spark, data_dir)
    return train_lifetime_value_model(
        Lake.scratch(spark),
        build_features_from_archive(archive),
        read_archived_customers(archive),
    )
