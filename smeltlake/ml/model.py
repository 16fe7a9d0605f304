"""A Spark ML model bundled with its fitted preprocessing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, xxhash64

from smeltlake.ml.scaling import Scaling
from smeltlake.storage.scratch import checkpoint_rows, create_scratch_folder

# Training runs hundreds of passes, so partitions should be neither too small nor too large. Sampling is per
# partition, so the partition count must depend on the data, not the cluster, for a seed to be reproducible.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Model:
    """A fitted model. If the training set was empty, `fitted` is None and every prediction is null."""

    scaling: Scaling
    fitted: Transformer | None

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        features: Sequence[str] | Scaling,
        fits_at_once: int = 1,
    ) -> Model:
        """Fit the estimator to the `label` column. Also fit the scaling, unless one is passed in.

        Args:
            fits_at_once: Number of concurrent fits. Together they saturate the cluster, so they divide
                one fit's task count between them: extra tasks would only add overhead to every pass.
        """
        scaling = (
            features if isinstance(features, Scaling) else Scaling.fit(df, features)
        )
        row_count = df.count()
        if not row_count:
            return cls(scaling, None)
        tasks_per_fit = math.sqrt(row_count / MIN_ROWS_PER_TASK) / fits_at_once
        num_partitions = math.ceil(max(2, tasks_per_fit, row_count / MAX_ROWS_PER_TASK))

        # Partition and sort by row hash so that seeded sampling is deterministic regardless of input order.
        examples = df.select(
            _feature_vector(scaling).alias("features"),
            "label",
            xxhash64(*df.columns).alias("place"),
        )
        vectors = checkpoint_rows(
            examples.repartition(num_partitions, "place")
            .sortWithinPartitions("place")
            .drop("place")
        )
        return cls(scaling, _without_summary(estimator.fit(vectors), df.sparkSession))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a classifier's probability of label 1, or a regressor's prediction, to a batch or streaming DataFrame."""
        if self.fitted is None:
            return df.withColumn(output_col, lit(None).cast("double"))
        vectors = df.withColumn("features", _feature_vector(self.scaling))
        return self.fitted.transform(vectors).select(
            *df.columns, self._output().alias(output_col)
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return a tree model's gain-based feature importances, rounded to four decimals, in descending order."""
        features = self.scaling.features
        values = (
            [0.0] * len(features)
            if self.fitted is None
            else self.fitted.featureImportances.toArray()
        )
        rounded = [
            (feature, round(float(value), 4))
            for feature, value in zip(features, values, strict=True)
        ]
        return sorted(rounded, key=lambda entry: (-entry[1], entry[0]))

    def _output(self) -> Column:
        if isinstance(self.fitted, ProbabilisticClassificationModel):
            return vector_to_array("probability")[1]
        return col("prediction")


def _feature_vector(scaling: Scaling) -> Column:
    return array_to_vector(array(*scaling.columns()))


def _without_summary(fitted: Transformer, spark: SparkSession) -> Transformer:
    """Drop the training summary by saving and reloading the model.

    The summary references the SparkSession, which cannot always be serialised for tasks.
    """
    if not getattr(fitted, "hasSummary", False):
        return fitted
    path = f"{create_scratch_folder(spark, 'model')}/fitted"
    fitted.save(path)
    return type(fitted).load(path)
