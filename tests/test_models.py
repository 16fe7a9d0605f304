"""Data splits, training, model versioning and scoring, validated against brute-force results and held-out data."""

from __future__ import annotations

import dataclasses
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import col, lit

from smeltlake.catalog import GOLD_ML_CUSTOMER_FEATURES
from smeltlake.ml import baselines, churn, scoring, splits, store
from smeltlake.ml.forward_churn import churn_forward_model
from smeltlake.ml.lifetime_value import ltv_model
from smeltlake.ml.scaling import Scaling
from smeltlake.ml.training_set import (
    FEATURES,
    LEAK_FREE_FEATURES,
    build_lake_with_features,
    ml_stratified_split,
)
from smeltlake.plans.model_cycle import churn_retrain_and_serve_run
from smeltlake.session import create_small_df
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import SERVED_SCORES
from tests import odd_feeds
from tests.support import assert_same_rows, records, rows, run_spec_as_pandas

# Each tree costs five Spark jobs, so all but one of the boosted models here use few trees and converge quickly.
FAST_RECIPE = dataclasses.replace(churn.STANDARD, trees=4)
FAST_LEAK_FREE_RECIPE = dataclasses.replace(
    churn.LEAK_FREE_CONFIG, trees=6, learning_rate=0.3
)


def local(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def pairwise_auc(predictions: pd.DataFrame, label_column: str = "label") -> float:
    positives, negatives = (
        predictions[predictions[label_column] == label]["churn_probability"].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def check_cross_validation(spark, medium_dir, **_):
    predictions = local(churn.churn_cross_validation(spark, medium_dir, FAST_RECIPE))
    assert len(predictions) == len(run_spec_as_pandas(medium_dir, "ml_training_set"))
    assert (
        predictions[predictions["fold_no"].isna()][
            ["churn_probability", "fold_roc_auc"]
        ]
        .isna()
        .all(axis=None)
    )
    assert sorted(predictions["fold_no"].dropna().unique()) == [1, 2, 3, 4, 5]
    for _, fold in predictions.groupby("fold_no"):
        assert list(fold["fold_roc_auc"].unique()) == [
            pytest.approx(pairwise_auc(fold))
        ]
    assert predictions["fold_roc_auc"].mean() >= 0.95


def check_full_size_model(spark, medium_dir, **_):
    run = churn.train_and_register(
        build_lake_with_features(spark, medium_dir), churn.STANDARD, with_folds=False
    )
    assert (
        run.stage == "Staging"
        and min(run.metrics["roc_auc"], run.metrics["f1"]) >= 0.95
    )


def check_training_summary(spark, medium_dir, **_):
    (summary,) = records(churn.churn_train_and_register(spark, medium_dir, FAST_RECIPE))
    labelled_count = len(run_spec_as_pandas(medium_dir, "ml_training_set"))
    assert (
        summary["labelled_rows"]
        == summary["training_rows"] + summary["test_rows"]
        == labelled_count
    )
    assert min(summary["roc_auc"], summary["cv_roc_auc_mean"]) >= 0.95
    assert (summary["model_name"], summary["stage"]) == (
        "customer_churn_classifier",
        "Staging",
    )


def check_model_cycles(spark, medium_dir, **_):
    predictions = local(
        churn_retrain_and_serve_run(spark, medium_dir, FAST_RECIPE)
    ).set_index("request_id")
    requests = (
        pd.read_parquet(f"{medium_dir}/served_scores.parquet")
        .groupby("request_id")
        .first()
    )
    assert predictions.index.is_unique and len(predictions) == len(requests)
    quarter_starts = (
        requests["scored_at"]
        .dt.tz_localize(None)
        .dt.to_period("Q")
        .dt.start_time.dt.date
    )
    assert (predictions["feature_date"] == quarter_starts[predictions.index]).all()

    features = run_spec_as_pandas(medium_dir, "feature_backfill_monthly").set_index(
        ["feature_date", "customer_id"]
    )
    lookup_keys = pd.MultiIndex.from_frame(predictions[["feature_date", "customer_id"]])
    assert (predictions["has_features"] == lookup_keys.isin(features.index)).all()
    assert (
        predictions["churn_probability"].notna()
        == predictions["has_features"] & predictions["model_date"].notna()
    ).all()
    labelled_since_july = predictions[
        predictions["feature_date"] >= date(2024, 7, 1)
    ].dropna(subset="is_churned")
    assert (
        labelled_since_july["model_date"] == labelled_since_july["feature_date"]
    ).all()
    assert (
        (labelled_since_july["churn_probability"] > 0.5)
        == labelled_since_july["is_churned"]
    ).mean() >= 0.9


def check_model_search(spark, medium_dir, **_):
    leaderboard = local(
        baselines.churn_auto_model_search(spark, medium_dir)
    ).sort_values("model_rank")
    assert set(leaderboard["family"]) == baselines.MODEL_FAMILIES.keys()
    assert leaderboard["validation_roc_auc"].is_monotonic_decreasing
    assert (
        list(leaderboard["test_roc_auc"].notna())
        == list(leaderboard["is_best"])
        == [True] + [False] * (len(leaderboard) - 1)
    )
    assert leaderboard["test_roc_auc"].max() > 0.65


def check_feature_importance(spark, medium_dir, **_):
    importances = local(
        churn.churn_feature_importance(spark, medium_dir, FAST_RECIPE)
    ).sort_values("importance_rank")
    assert (
        sorted(importances["feature"]) == sorted(FEATURES)
        and importances["feature"].iloc[0] == "days_since_last_order"
    )
    assert (
        importances["importance"].sum() == pytest.approx(1, abs=0.001)
        and importances["in_top_ten"].sum() == 10
    )


def check_leak_free_model(spark, large_dir, **_):
    predictions = local(
        churn.churn_leak_free_model(spark, large_dir, FAST_LEAK_FREE_RECIPE)
    )
    assert 0.72 < pairwise_auc(predictions[predictions["split_name"] == "test"]) < 0.95
    assert (
        predictions["predicted_churn"] == (predictions["churn_probability"] > 0.5)
    ).all()


def check_forward_model(spark, large_dir, **_):
    predictions = local(churn_forward_model(spark, large_dir))
    assert (
        predictions["churn_probability"].between(0, 1).all()
        and predictions["request_id"].is_unique
    )
    assert (
        pairwise_auc(predictions[predictions["split_name"] == "test"], "churned")
        >= 0.68
    )


def check_lifetime_value(spark, large_dir, **_):
    predictions = local(ltv_model(spark, large_dir))
    assert (
        np.isfinite(predictions["predicted_value"]).all()
        and (predictions["predicted_value"] >= 0).all()
    )
    assert (
        (predictions["split_name"] != "unlabelled")
        == (predictions["lifetime_value"] >= 0)
    ).all()
    actual, predicted = np.log1p(
        predictions[predictions["split_name"] == "test"][
            ["lifetime_value", "predicted_value"]
        ]
    ).T.values
    assert np.sqrt(np.mean((actual - predicted) ** 2)) <= 0.92 * actual.std()


def check_logistic_baseline_against_newton(spark, medium_dir, **_):
    scaled = run_spec_as_pandas(medium_dir, "ml_impute_and_scale").assign(intercept=1.0)
    terms = [*LEAK_FREE_FEATURES, "intercept"]
    inputs = scaled[terms].to_numpy()
    labels = scaled["label"].to_numpy()
    weights = np.zeros(len(terms))
    l2_penalty = np.diag([0.01] * len(LEAK_FREE_FEATURES) + [0.0])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs / len(
            labels
        ) + l2_penalty
        weights -= np.linalg.solve(
            hessian,
            inputs.T @ (probabilities - labels) / len(labels) + l2_penalty @ weights,
        )
    actual = dict(rows(baselines.churn_logistic_baseline(spark, medium_dir)))
    assert actual == pytest.approx(
        dict(zip(terms, weights, strict=True)), rel=1e-3, abs=1e-5
    )


def check_batch_scoring(spark, medium_dir, **_):
    predictions = local(scoring.churn_batch_scoring(spark, medium_dir, FAST_RECIPE))
    assert len(predictions) == len(run_spec_as_pandas(medium_dir, "silver_customers"))
    assert predictions["churn_probability"].between(0, 1).all()
    labelled = predictions.dropna(subset="is_churned")
    assert (labelled["predicted_churn"] == labelled["is_churned"]).mean() >= 0.95


def check_stream_scoring_edge_cases(spark, odd_dir, **_):
    predictions = local(scoring.stream_churn_scoring(spark, odd_dir, FAST_RECIPE))
    assert sorted(predictions["request_id"]) == list(range(400))
    is_known_customer = predictions["customer_id"].isin(
        run_spec_as_pandas(odd_dir, "silver_customers")["customer_id"]
    )
    assert (predictions["has_features"] == is_known_customer).all() and (
        predictions["churn_probability"].notna() == is_known_customer
    ).all()


JOB_CHECKS = [
    check_full_size_model,
    check_model_cycles,
    check_training_summary,
    check_cross_validation,
    check_model_search,
    check_feature_importance,
    check_leak_free_model,
    check_forward_model,
    check_lifetime_value,
    check_logistic_baseline_against_newton,
    check_batch_scoring,
    check_stream_scoring_edge_cases,
]


@pytest.mark.parametrize("job_check", JOB_CHECKS)
def test_model_jobs(spark, odd_dir, medium_dir, large_dir, concurrently, job_check):
    concurrently(
        lambda job_check: job_check(
            spark, odd_dir=odd_dir, medium_dir=medium_dir, large_dir=large_dir
        )
    )


def test_standard_config_has_expected_hyperparameters():
    estimator = churn.STANDARD.estimator()
    params = (
        estimator.getMaxIter(),
        estimator.getMaxDepth(),
        estimator.getStepSize(),
        estimator.getSubsamplingRate(),
        estimator.getSeed(),
    )
    assert params == (200, 5, 0.05, 0.8, 42)


def test_cv_folds_use_fewer_partitions_than_single_fit_without_losing_rows(spark):
    fit_input_stats = []

    class SpyEstimator(Estimator):
        def _fit(self, dataset):
            fit_input_stats.append((dataset.rdd.getNumPartitions(), dataset.count()))

    class SpyModelConfig(churn.ModelConfig):
        def estimator(self):
            return SpyEstimator()

    config = SpyModelConfig(features=["x"])
    columns = (
        "string(id) AS customer_id",
        "id % 7 AS x",
        "int(id % 2) AS label",
        "int(id % 5 + 1) AS fold_no",
    )
    customers_df = spark.range(60_000).selectExpr(*columns)
    config.fit(customers_df.where("fold_no != 1"))
    churn.cross_validate(customers_df, config)
    assert fit_input_stats == [(4, 48_000)] + [(2, 48_000)] * splits.N_FOLDS


def test_stratified_split_is_balanced_and_independent_of_partitioning(spark, strained):
    def split_customers(session, num_partitions: int):
        customers_df = session.range(1003, numPartitions=num_partitions).selectExpr(
            "id", "int(id < 101) AS label"
        )
        return splits.stratified_split(customers_df, "label", "id")

    assert_same_rows(split_customers(spark, 1), split_customers(strained, 7))
    for _, group in local(split_customers(spark, 1)).groupby("label"):
        assert abs((group["split_name"] == "test").sum() - 0.2 * len(group)) <= 1
        assert np.ptp(group["fold_no"].value_counts()) <= 1
        assert abs(np.corrcoef(group["id"], group["split_name"] == "test")[0, 1]) < 0.3


def test_stratified_split_covers_training_set(spark, odd_dir):
    expected = run_spec_as_pandas(odd_dir, "ml_training_set")[
        ["customer_id", "label"]
    ].itertuples(index=False, name=None)
    assert_same_rows(ml_stratified_split(spark, odd_dir).drop("split_name"), expected)


def test_constant_all_null_and_extreme_features_scale_to_zero(spark):
    values = [
        (0.1, None, 1e300, 1.0),
        (0.1, None, -1e300, 3.0),
        (0.1, None, 0.0, float("inf")),
    ] * 7
    df = create_small_df(
        spark, values, "constant double, empty double, absurd double, usual double"
    )
    scaled_df = df.select(*Scaling.fit(df, df.columns).columns()).distinct()
    assert_same_rows(
        scaled_df,
        [(0.0, 0.0, 0.0, z_score) for z_score in (-(1.5**0.5), 0.0, 1.5**0.5)],
    )


def test_scaling_is_fit_independently_per_subset(spark):
    df = create_small_df(
        spark, [(1, 1.0), (1, 3.0), (2, None), (3, 100.0)], "fold int, x double"
    )
    scalers = Scaling.fit_subsets(
        df, ["x"], [col("fold") != 3, col("fold") != 1, col("fold") > 3]
    )
    actual = [scaler.statistics[0][1:] for scaler in scalers]
    assert actual == [
        (2.0, 2.0, pytest.approx((2 / 3) ** 0.5)),
        (100.0, 100.0, 0.0),
        (0.0, None, 0.0),
    ]


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    lake = build_lake_with_features(spark, medium_dir)
    return lake, churn.train_and_register(lake, FAST_RECIPE, with_folds=False)


def test_loaded_model_matches_trained_model_predictions(trained):
    lake, run = trained
    features_df = lake.read(GOLD_ML_CUSTOMER_FEATURES)
    model = store.load_model(lake, FAST_RECIPE.name, run.version)
    columns = ["customer_id", "churn_probability"]
    assert_same_rows(
        scoring.score(features_df.dropna(subset="is_churned"), model)[columns],
        run.scored[columns],
    )
    unseen_country_df = scoring.score(
        features_df.withColumn("customer_country", lit("Atlantis")), model
    )
    assert (
        unseen_country_df.dropna(subset="churn_probability").count()
        == features_df.count()
    )
    with pytest.raises(store.InputSchemaError, match="total_orders"):
        scoring.score(features_df.withColumn("total_orders", lit("3")), model)


def test_training_run_logs_metrics_and_one_feature_importance_report(trained):
    lake, run = trained
    run_id = store.load_model(lake, FAST_RECIPE.name, run.version).card["run_id"]
    metrics_df = (
        lake.read(store.RUN_METRICS)
        .where(col("run_id") == run_id)
        .select("metric", "value")
    )
    assert dict(rows(metrics_df)) == run.metrics
    (report_path,) = Path(lake.path("models", FAST_RECIPE.name, "runs", run_id)).rglob(
        "*.csv"
    )
    importances = pd.read_csv(report_path)
    assert (
        len(importances) == len(FEATURES)
        and importances["importance"].is_monotonic_decreasing
    )


def test_model_below_promotion_threshold_is_registered_but_not_served(trained):
    lake, promoted_run = trained
    rejected_run = churn.train_and_register(
        lake,
        dataclasses.replace(FAST_RECIPE, features=["customer_age"]),
        with_folds=False,
    )
    assert (promoted_run.stage, rejected_run.stage, rejected_run.version) == (
        "Staging",
        "None",
        promoted_run.version + 1,
    )
    assert store.load_model(lake, FAST_RECIPE.name).version == promoted_run.version


def test_request_redelivered_after_restart_is_scored_once(trained, tmp_path):
    lake, _ = trained
    for delivery in range(2):
        archive = Archive(
            lake.spark,
            odd_feeds.write_archive(tmp_path, odd_feeds.share(delivery, 2), delivery),
        )
        model = store.load_model(lake, FAST_RECIPE.name)
        scoring.start_request_scoring(
            lake, archive.stream(SERVED_SCORES), model
        ).awaitTermination()
    assert sorted(rows(lake.read(scoring.REQUEST_SCORES).select("request_id"))) == [
        (n,) for n in range(400)
    ]
