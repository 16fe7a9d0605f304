"""Train, cross-validate, evaluate and save the gradient-boosted churn classifier."""

from __future__ import annotations

import statistics
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from smeltlake.catalog import GOLD_ML_CUSTOMER_FEATURES
from smeltlake.ml import splits, store
from smeltlake.ml.metrics import (
    binary_metrics,
    classifier_quality,
    is_predicted_positive,
)
from smeltlake.ml.model import Model
from smeltlake.ml.scaling import Scaling
from smeltlake.ml.training_set import (
    FEATURES,
    LEAK_FREE_FEATURES,
    TrainingSet,
    input_columns,
    build_lake_with_features,
    training_set,
)
from smeltlake.session import (
    map_in_parallel,
    run_in_parallel,
    create_small_df,
    union_all,
)
from smeltlake.storage.lake import Lake
from smeltlake.storage.scratch import stash

# A version is promoted to Staging if its test ROC AUC is above this.
MIN_STAGING_AUC = 0.80

# Enough bins per feature to split between any two day counts within a year.
SPLIT_CANDIDATES = 512

# Information gain this small is rounding error in an already pure node, and is not worth a pass over the data.
ROUNDING_TOLERANCE = 1e-12

TOP_FEATURES = 10
PROBABILITY_COLUMN = "churn_probability"

SUMMARY_COUNTS = ("labelled_rows", "training_rows", "test_rows")
SUMMARY_METRICS = (
    "cv_roc_auc_mean",
    "cv_roc_auc_std",
    "roc_auc",
    "f1",
    "precision",
    "recall",
)


@dataclass(frozen=True)
class ModelConfig:
    """The name, features and hyperparameters of a churn model."""

    name: str = "customer_churn_classifier"
    features: Sequence[str] = FEATURES
    trees: int = 200
    depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.8
    min_split_rows: int = 20

    def estimator(self) -> GBTClassifier:
        """Build the unfitted classifier. Spark's row minimum is per child node, so `min_split_rows` is halved."""
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            minInstancesPerNode=self.min_split_rows // 2,
            maxBins=SPLIT_CANDIDATES,
            minInfoGain=ROUNDING_TOLERANCE,
            seed=splits.SEED,
        )

    def fit(self, df: DataFrame) -> Model:
        """Fit the preprocessing and the classifier on the same rows."""
        return Model.fit(self.estimator(), df, self.features)


STANDARD = ModelConfig()
LEAK_FREE_CONFIG = ModelConfig("customer_churn_leak_free", LEAK_FREE_FEATURES)


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run. `scored` holds all labelled rows with their split and probability."""

    name: str
    version: int
    stage: str
    metrics: dict[str, float | None]
    scored: DataFrame

    def summary(self) -> DataFrame:
        """Return one row with the run's counts, metrics and stage."""
        values = [
            self.metrics.get(name) for name in (*SUMMARY_COUNTS, *SUMMARY_METRICS)
        ]
        fields = [
            *(f"{name} bigint" for name in SUMMARY_COUNTS),
            *(f"{name} double" for name in SUMMARY_METRICS),
        ]
        schema = ", ".join(["model_name string", *fields, "stage string"])
        return create_small_df(
            self.scored.sparkSession, [(self.name, *values, self.stage)], schema
        )


def split_training_set(lake: Lake, features: DataFrame | None = None) -> TrainingSet:
    """Build the `training_set` with train/test split and fold assignments."""
    labelled = training_set(lake, features)
    return TrainingSet(
        stash(splits.stratified_split(labelled.rows, "label", "customer_id")),
        labelled.codes,
    )


def cross_validate(
    df: DataFrame, recipe: ModelConfig = STANDARD
) -> tuple[DataFrame, dict[str, float | None]]:
    """Score each fold with a model fitted on the other folds, preprocessing included.

    Returns the training rows with their probability and `fold_roc_auc`, and the mean and
    population standard deviation of the per-fold AUCs.
    """
    folds = range(1, splits.N_FOLDS + 1)
    scalings = Scaling.fit_subsets(
        df, recipe.features, [col("fold_no") != fold for fold in folds]
    )

    def score_fold(fold: int) -> DataFrame:
        train_df = df.filter(col("fold_no") != fold)
        model = Model.fit(
            recipe.estimator(), train_df, scalings[fold - 1], fits_at_once=len(folds)
        )
        return model.predict(df.filter(col("fold_no") == fold), PROBABILITY_COLUMN)

    scored_df = union_all(map_in_parallel(df.sparkSession, score_fold, folds))
    scored_df = stash(
        scored_df.select("customer_id", "label", "fold_no", PROBABILITY_COLUMN)
    )
    outcomes = scored_df.select(
        "fold_no",
        col(PROBABILITY_COLUMN).alias("score"),
        (col("label") == 1).alias("outcome"),
    )
    auc_by_fold = dict(
        binary_metrics(outcomes.dropna(), ["fold_no"])
        .select("fold_no", "roc_auc")
        .dropna()
        .collect()
    )
    aucs = list(auc_by_fold.values())
    metrics = {
        "cv_roc_auc_mean": statistics.fmean(aucs) if aucs else None,
        "cv_roc_auc_std": statistics.pstdev(aucs) if aucs else None,
    }
    fold_auc = lit([auc_by_fold.get(fold) for fold in folds]).cast("array<double>")[
        col("fold_no") - 1
    ]
    return scored_df.withColumn("fold_roc_auc", fold_auc), metrics


def report_importances(run: store.Run, model: Model) -> dict[str, float]:
    """Write all feature importances to the run's CSV report, and return the top ten as metrics."""
    importances = model.importances()
    run.write_importances(importances)
    return {
        f"importance_{feature}": importance
        for feature, importance in importances[:TOP_FEATURES]
    }


def train_and_register(
    lake: Lake,
    recipe: ModelConfig = STANDARD,
    with_folds: bool = True,
    features: DataFrame | None = None,
) -> TrainingResult:
    """Train and register a new model version, promoting it to Staging if it passes the ROC AUC quality gate.

    `features` defaults to the stored table. Cross-validation only adds metrics, and runs in parallel with the final fit.
    """
    features = lake.read(GOLD_ML_CUSTOMER_FEATURES) if features is None else features
    return next(train_versions(lake, [features], recipe, with_folds))


def train_versions(
    lake: Lake,
    feature_tables: Sequence[DataFrame],
    recipe: ModelConfig = STANDARD,
    with_folds: bool = True,
) -> Iterator[TrainingResult]:
    """Train one version per feature table, as in `train_and_register`. Versions are registered lazily on iteration.

    Boosting is a long sequence of short jobs that leaves most of a cluster idle, so the fits run in parallel.
    """

    def fit(labelled: TrainingSet) -> list:
        train_df = splits.filter_split(labelled.rows, splits.TRAIN)
        return run_in_parallel(
            lake.spark,
            lambda: recipe.fit(train_df),
            lambda: cross_validate(train_df, recipe)[1] if with_folds else {},
        )

    training_sets = [split_training_set(lake, features) for features in feature_tables]
    fit_results = map_in_parallel(lake.spark, fit, training_sets)
    for features, labelled, (model, cv_metrics) in zip(
        feature_tables, training_sets, fit_results, strict=True
    ):
        yield _evaluate_and_register(
            lake, recipe, features, labelled, model, cv_metrics
        )


def _evaluate_and_register(
    lake: Lake,
    recipe: ModelConfig,
    features: DataFrame,
    labelled: TrainingSet,
    model: Model,
    cv_metrics: dict,
) -> TrainingResult:
    train_df = splits.filter_split(labelled.rows, splits.TRAIN)
    test_df = splits.filter_split(labelled.rows, splits.TEST)
    test_metrics = classifier_quality(
        model.predict(test_df, PROBABILITY_COLUMN), PROBABILITY_COLUMN
    )
    passes_gate = (test_metrics["roc_auc"] or 0.0) > MIN_STAGING_AUC
    row_counts = {"training_rows": train_df.count(), "test_rows": test_df.count()}

    run = store.Run(lake, recipe.name)
    metrics = {
        "labelled_rows": sum(row_counts.values()),
        **row_counts,
        **cv_metrics,
        **test_metrics,
        "passes_gate": float(passes_gate),
        **report_importances(run, model),
    }
    stage = store.STAGING if passes_gate else store.NO_STAGE
    inputs = features.select(*input_columns(recipe.features))
    version = run.register(model, inputs, metrics, labelled.codes, stage)
    return TrainingResult(
        recipe.name,
        version,
        stage,
        metrics,
        model.predict(labelled.rows, PROBABILITY_COLUMN),
    )


def rank_features(lake: Lake, recipe: ModelConfig = STANDARD) -> DataFrame:
    """Fit the model on the training split, then record and rank its feature importances."""
    model = recipe.fit(splits.filter_split(split_training_set(lake).rows, splits.TRAIN))
    run = store.Run(lake, recipe.name)
    run.record(report_importances(run, model))
    ranked = [
        (*entry, rank, rank <= TOP_FEATURES)
        for rank, entry in enumerate(model.importances(), 1)
    ]
    return create_small_df(
        lake.spark,
        ranked,
        "feature string, importance double, importance_rank int, in_top_ten boolean",
    )


def out_of_fold_scores(lake: Lake, recipe: ModelConfig = STANDARD) -> DataFrame:
    """Cross-validate on the stored feature table and record the metrics. Test rows are held out and left unscored."""
    df = split_training_set(lake).rows
    scored_df, metrics = cross_validate(splits.filter_split(df, splits.TRAIN), recipe)
    store.Run(lake, recipe.name).record(metrics)
    return union_all(
        [scored_df, splits.filter_split(df, splits.TEST).select("customer_id", "label")]
    )


def churn_train_and_register(
    spark: SparkSession, data_dir: str, recipe: ModelConfig = STANDARD
) -> DataFrame:
    """Train, evaluate and register the classifier on the archive's features, and return the run summary."""
    return train_and_register(
        build_lake_with_features(spark, data_dir), recipe
    ).summary()


def churn_cross_validation(
    spark: SparkSession, data_dir: str, recipe: ModelConfig = STANDARD
) -> DataFrame:
    """Return the out-of-fold probability and fold ROC AUC for every training customer in the archive."""
    return out_of_fold_scores(build_lake_with_features(spark, data_dir), recipe)


def churn_feature_importance(
    spark: SparkSession, data_dir: str, recipe: ModelConfig = STANDARD
) -> DataFrame:
    """Train the churn model on the archive and rank its features by importance."""
    return rank_features(build_lake_with_features(spark, data_dir), recipe)


def churn_leak_free_model(
    spark: SparkSession, data_dir: str, recipe: ModelConfig = LEAK_FREE_CONFIG
) -> DataFrame:
    """Train and register the model without the feature that leaks the label, and score the labelled customers."""
    scored_df = train_and_register(
        build_lake_with_features(spark, data_dir), recipe, with_folds=False
    ).scored
    predicted = is_predicted_positive(PROBABILITY_COLUMN).alias("predicted_churn")
    return scored_df.select(
        "customer_id", "label", "split_name", PROBABILITY_COLUMN, predicted
    )
