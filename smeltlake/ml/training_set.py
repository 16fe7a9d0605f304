"""Build the churn model's training set: labelled customers with numeric and encoded categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from smeltlake.catalog import GOLD_ML_CUSTOMER_FEATURES
from smeltlake.gold.customers import build_features_from_archive
from smeltlake.ml.scaling import Scaling
from smeltlake.ml.splits import stratified_split
from smeltlake.operators import running
from smeltlake.operators.order_stats import approximate_quantiles
from smeltlake.operators.skew import join_stored_dimension
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.scratch import stash

# Feature table columns used by the churn model: eleven numeric and two categorical.
NUMERIC_FEATURES = (
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "completed_orders",
    "total_events",
    "total_sessions",
    "purchase_events",
    "days_since_last_order",
    "customer_age",
    "account_age_days",
    "purchase_conversion_rate",
)
CATEGORIES = ("customer_country", "customer_segment")
FEATURES = (*NUMERIC_FEATURES, *(f"{name}_enc" for name in CATEGORIES))

# The label is defined as days_since_last_order > 90, so exclude that feature to avoid target leakage.
LEAK_FREE_FEATURES = tuple(name for name in FEATURES if name != "days_since_last_order")

MISSING_CATEGORY = "Unknown"
QUARTILES = {"lower_quartile": 0.25, "median_value": 0.5, "upper_quartile": 0.75}

CATEGORY_CODES = Dataset(
    "ml", "category_codes", "The code of each country and segment in the training rows."
)
FEATURE_STATISTICS = Dataset(
    "ml", "feature_statistics", "The median, mean and deviation of each model feature."
)


@dataclass(frozen=True)
class TrainingSet:
    """Training data (`customer_id`, features and `label`) and the category codes used to encode it."""

    rows: DataFrame
    codes: DataFrame


def input_columns(feature_names: Sequence[str]) -> list[str]:
    """Map model feature names to their source columns in the feature table."""
    return [name.removesuffix("_enc") for name in feature_names]


def category(name: str) -> Column:
    """Return a categorical column with nulls replaced by `MISSING_CATEGORY`."""
    return coalesce(name, lit(MISSING_CATEGORY))


def category_codes(features_df: DataFrame) -> DataFrame:
    """Assign zero-based codes to each categorical column's values, in code point order.

    Country is free text and may have high cardinality, so the codes are not collected to the driver.
    """
    category_structs = (
        struct(lit(name).alias("category"), category(name).alias("value"))
        for name in CATEGORIES
    )
    values_df = features_df.select(inline(array(*category_structs))).distinct()
    indexed_df = running.scan(
        values_df,
        ["category"],
        ["value"],
        {"code": running.total(lit(1), running.PRECEDING)},
    )
    return indexed_df.withColumn("code", zeroifnull("code").cast("int"))


def encode(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add a `<category>_enc` column for each categorical column. Unseen values are encoded as null."""
    for name in CATEGORIES:
        lookup_df = codes_df.filter(col("category") == name).select(
            "value", col("code").alias(f"{name}_enc")
        )
        df = join_stored_dimension(
            df.withColumn("value", category(name)), lookup_df, ["value"]
        ).drop("value")
    return df


def training_set(lake: Lake, features_df: DataFrame | None = None) -> TrainingSet:
    """Encode the labelled customers and publish their category codes. Reads the gold feature table by default."""
    labelled_df = (
        lake.read(GOLD_ML_CUSTOMER_FEATURES) if features_df is None else features_df
    ).dropna(subset="is_churned")
    codes_df = lake.publish(CATEGORY_CODES, category_codes(labelled_df))
    label = col("is_churned").cast("int").alias("label")
    return TrainingSet(
        encode(labelled_df, codes_df).select("customer_id", *FEATURES, label), codes_df
    )


def class_balance(features_df: DataFrame) -> DataFrame:
    """Count customers per churn label, with each label's share of labelled customers and of all customers."""
    count, global_window = (
        col("customer_count"),
        Window.partitionBy(),
    )  # At most three rows after aggregation.
    labelled_count = when(col("is_churned").isNotNull(), count)
    return (
        features_df.groupBy("is_churned")
        .agg(F.count("*").alias("customer_count"))
        .withColumn(
            "labelled_share", labelled_count / F.sum(labelled_count).over(global_window)
        )
        .withColumn("overall_share", count / F.sum(count).over(global_window))
    )


def feature_quartiles(df: DataFrame) -> DataFrame:
    """Compute approximate quartiles for every numeric feature in a single pass, without sorting."""

    def summarise_feature(name: str) -> Column:
        return struct(
            lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            count_if(col(name).isNull()).alias("null_count"),
            *approximate_quantiles(col(name).cast("double"), QUARTILES),
        )

    return df.agg(
        array(*map(summarise_feature, NUMERIC_FEATURES)).alias("summaries")
    ).select(inline("summaries"))


def build_lake_with_features(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake containing the feature table built from the archive."""
    lake = Lake.scratch(spark)
    lake.replace(
        GOLD_ML_CUSTOMER_FEATURES, build_features_from_archive(Archive(spark, data_dir))
    )
    return lake


def ml_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn training set from the archive."""
    return training_set(build_lake_with_features(spark, data_dir)).rows


def ml_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's churn class balance, including the number of unlabelled customers."""
    return class_balance(build_features_from_archive(Archive(spark, data_dir)))


def ml_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified 80/20 train/test split of the archive's labelled customers."""
    features_df = build_features_from_archive(Archive(spark, data_dir))
    labels_df = features_df.select(
        "customer_id", col("is_churned").cast("int").alias("label")
    ).dropna()
    return stratified_split(stash(labels_df), "label", "customer_id").drop("fold_no")


def ml_impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the archive's training features, and save the fitted statistics."""
    lake = build_lake_with_features(spark, data_dir)
    training_df = training_set(lake).rows
    scaling = Scaling.fit(training_df, FEATURES)
    lake.replace(FEATURE_STATISTICS, scaling.to_frame(spark))
    return training_df.select("customer_id", *scaling.columns(), "label")


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the numeric features for the archive's labelled customers."""
    return feature_quartiles(
        build_features_from_archive(Archive(spark, data_dir)).dropna(
            subset="is_churned"
        )
    )
