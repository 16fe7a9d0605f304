"""Baselines for the boosted churn model: an interpretable linear model and a search over model families."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltlake.catalog import GOLD_ML_CUSTOMER_FEATURES
from smeltlake.ml import splits, store
from smeltlake.ml.churn import PROBABILITY_COLUMN, split_training_set
from smeltlake.ml.metrics import classifier_quality
from smeltlake.ml.model import Model
from smeltlake.ml.scaling import Scaling
from smeltlake.ml.training_set import (
    LEAK_FREE_FEATURES,
    input_columns,
    build_lake_with_features,
    training_set,
)
from smeltlake.session import map_in_parallel, create_small_df
from smeltlake.storage.lake import Lake

# L2 regularization strength: the weight of the sum of squared coefficients relative to the mean log loss.
RIDGE_PENALTY = 0.005

SEARCH_MODEL_NAME = "customer_churn_baseline"
VALIDATION_FOLD = 1
LEADERBOARD_SCHEMA = (
    "model_rank int, family string, settings string, validation_roc_auc double, validation_f1 double, "
    "is_best boolean, test_roc_auc double"
)
MODEL_FAMILIES = {
    "logistic_regression": LogisticRegression,
    "decision_tree": DecisionTreeClassifier,
    "random_forest": RandomForestClassifier,
    "boosted_trees": GBTClassifier,
}


@dataclass(frozen=True)
class Candidate:
    """A model family and its hyperparameters, keyed by Spark ML param name."""

    family: str
    settings: Mapping[str, float]

    def estimator(self) -> Estimator:
        """Build the unfitted estimator, setting its seed if it has one."""
        estimator = MODEL_FAMILIES[self.family](**self.settings)
        return (
            estimator.setSeed(splits.SEED) if estimator.hasParam("seed") else estimator
        )


CANDIDATES = (
    *(
        Candidate("logistic_regression", {"regParam": penalty})
        for penalty in (0.001, 0.1)
    ),
    *(
        Candidate("decision_tree", {"maxDepth": depth, "minInstancesPerNode": 20})
        for depth in (4, 8)
    ),
    *(
        Candidate(
            "random_forest",
            {"numTrees": 50, "maxDepth": depth, "minInstancesPerNode": 10},
        )
        for depth in (5, 8)
    ),
    *(
        Candidate("boosted_trees", {"maxIter": 30, "maxDepth": depth, "stepSize": 0.2})
        for depth in (2, 3)
    ),
)


def logistic_coefficients(
    df: DataFrame, features: Sequence[str] = LEAK_FREE_FEATURES
) -> DataFrame:
    """Fit a ridge logistic regression on the standardized features and return its coefficients and intercept.

    The result is empty unless both classes are present.
    """
    coefficients = []
    if df.select("label").distinct().count() == 2:
        # Spark's penalty is half of regParam times the sum of squares.
        estimator = LogisticRegression(
            regParam=2 * RIDGE_PENALTY, standardization=False, maxIter=1000, tol=1e-12
        )
        fitted = Model.fit(estimator, df, features).fitted
        coefficients = [
            *zip(features, fitted.coefficients.toArray(), strict=True),
            ("intercept", fitted.intercept),
        ]
    return create_small_df(
        df.sparkSession, coefficients, "term string, coefficient double"
    )


def search_models(
    lake: Lake, candidates: Sequence[Candidate] = CANDIDATES
) -> DataFrame:
    """Rank candidates by ROC AUC on a validation fold, then refit, test and register the best.

    The feature that defines the label is excluded, since target leakage would give every family a perfect score.
    Only the best model is evaluated on the test set, so its test score is free of selection bias.
    """
    labelled = split_training_set(lake)
    train_df = splits.filter_split(labelled.rows, splits.TRAIN)
    is_validation = col("fold_no") == VALIDATION_FOLD
    scaling = Scaling.fit(train_df.filter(~is_validation), LEAK_FREE_FEATURES)

    def evaluate_candidate(candidate: Candidate) -> tuple[Candidate, dict]:
        model = Model.fit(
            candidate.estimator(), train_df.filter(~is_validation), scaling
        )
        return candidate, classifier_quality(
            model.predict(train_df.filter(is_validation), PROBABILITY_COLUMN),
            PROBABILITY_COLUMN,
        )

    ranked = sorted(
        map_in_parallel(lake.spark, evaluate_candidate, candidates),
        key=lambda result: -(result[1]["roc_auc"] or 0.0),
    )
    best_model = Model.fit(ranked[0][0].estimator(), train_df, LEAK_FREE_FEATURES)
    test_metrics = classifier_quality(
        best_model.predict(
            splits.filter_split(labelled.rows, splits.TEST), PROBABILITY_COLUMN
        ),
        PROBABILITY_COLUMN,
    )
    inputs_df = lake.read(GOLD_ML_CUSTOMER_FEATURES).select(
        *input_columns(LEAK_FREE_FEATURES)
    )
    store.Run(lake, SEARCH_MODEL_NAME).register(
        best_model, inputs_df, test_metrics, labelled.codes
    )

    def build_leaderboard_row(rank: int, candidate: Candidate, metrics: dict) -> tuple:
        best_model_fields = (
            (True, test_metrics["roc_auc"]) if rank == 1 else (False, None)
        )
        return (
            rank,
            candidate.family,
            json.dumps(candidate.settings),
            metrics["roc_auc"],
            metrics["f1"],
            *best_model_fields,
        )

    return create_small_df(
        lake.spark,
        (build_leaderboard_row(rank, *result) for rank, result in enumerate(ranked, 1)),
        LEADERBOARD_SCHEMA,
    )


def churn_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear churn baseline on the archive's labelled customers and return its coefficients."""
    return logistic_coefficients(
        training_set(build_lake_with_features(spark, data_dir)).rows
    )


def churn_auto_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a model search on the archive's labelled customers and return the leaderboard."""
    return search_models(build_lake_with_features(spark, data_dir))
