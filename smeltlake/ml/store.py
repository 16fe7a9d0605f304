"""A model registry that stores numbered model versions and run metrics in the lake."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from smeltlake.ml.model import Model
from smeltlake.ml.scaling import FeatureStatistics, Scaling
from smeltlake.session import create_small_df
from smeltlake.storage.files import Folder
from smeltlake.storage.lake import Dataset, Lake

VERSION_FILE = "versions/{:06d}.json"
NO_STAGE, STAGING = "None", "Staging"

RUN_METRICS = Dataset(
    "ml", "run_metrics", "Every figure that a training or evaluation run measured."
)


class InputSchemaError(ValueError):
    """Raised when a column that the model was trained with is missing or has a different type."""


@dataclass(frozen=True)
class ModelVersion:
    """A loaded model, the category codes it was trained with, and its model card."""

    version: int
    model: Model
    codes: DataFrame | None
    card: Mapping

    def check_inputs(self, df: DataFrame) -> None:
        """Raise `InputSchemaError` unless `df` has all of the model's input columns with the expected types."""
        actual_types = dict(df.dtypes)
        invalid_columns = [
            name
            for name, data_type in self.card["inputs"].items()
            if actual_types.get(name) != data_type
        ]
        if invalid_columns:
            raise InputSchemaError(
                f"version {self.version} needs other values for the columns {invalid_columns}"
            )


class Run:
    """A training or evaluation run of a named model, with its own artifact directory."""

    def __init__(self, lake: Lake, model_name: str):
        self.lake = lake
        self.model_name = model_name
        self.run_id = uuid.uuid4().hex
        self.path = lake.path("models", model_name, "runs", self.run_id)

    def record(self, metrics: Mapping[str, float | None]) -> None:
        """Append metrics to the run metrics table."""
        rows = [
            (self.model_name, self.run_id, name, value)
            for name, value in metrics.items()
        ]
        metrics_df = create_small_df(
            self.lake.spark,
            rows,
            "model_name string, run_id string, metric string, value double",
        )
        self.lake.table(RUN_METRICS).append(
            metrics_df.withColumn("recorded_at", current_timestamp()).coalesce(1)
        )

    def write_importances(self, importances: Sequence[tuple[str, float]]) -> str:
        """Write the feature importances, in the given order, to a single CSV file and return its directory."""
        report = create_small_df(
            self.lake.spark, importances, "feature string, importance double"
        )
        report.coalesce(1).write.csv(f"{self.path}/feature_importance", header=True)
        return f"{self.path}/feature_importance"

    def register(
        self,
        model: Model,
        inputs: DataFrame,
        metrics: Mapping[str, float | None],
        codes: DataFrame | None = None,
        stage: str = NO_STAGE,
    ) -> int:
        """Save the model as the next version. It becomes visible only after all its artifacts are written.

        Args:
            inputs: A DataFrame with only the columns needed for scoring; its schema is saved.
        """
        self.record(metrics)
        PipelineModel([] if model.fitted is None else [model.fitted]).save(
            f"{self.path}/model"
        )
        if codes is not None:
            codes.write.parquet(f"{self.path}/codes")
        params = {} if model.fitted is None else model.fitted.extractParamMap()
        card = {
            "run_id": self.run_id,
            "stage": stage,
            "inputs": dict(inputs.dtypes),
            "has_codes": codes is not None,
            "scaling": [stats._asdict() for stats in model.scaling.statistics],
            "parameters": {param.name: value for param, value in params.items()},
            "metrics": dict(metrics),
        }
        folder = Folder(self.lake.spark, self.lake.path("models", self.model_name))
        version = folder.last_number(VERSION_FILE) + 1
        folder.create_json(VERSION_FILE.format(version), card)
        return version


def load_model(lake: Lake, model_name: str, version: int | None = None) -> ModelVersion:
    """Load a model version, by default the latest in Staging. Pass `version` for one that failed the quality gate."""
    folder = Folder(lake.spark, lake.path("models", model_name))
    latest_version = folder.last_number(VERSION_FILE)
    if version is None:
        stages = (
            (number, folder.read_json(VERSION_FILE.format(number))["stage"])
            for number in range(latest_version, 0, -1)
        )
        version = next((number for number, stage in stages if stage == STAGING), None)
    if version is None:
        raise LookupError(f"no version of {model_name} has passed the gate")
    if not 1 <= version <= latest_version:
        raise LookupError(f"{model_name} has no version {version}")
    card = folder.read_json(VERSION_FILE.format(version))
    run_folder = folder / f"runs/{card['run_id']}"
    scaling = Scaling(tuple(FeatureStatistics(**stats) for stats in card["scaling"]))
    fitted = next(iter(PipelineModel.load(f"{run_folder}/model").stages), None)
    codes = (
        lake.spark.read.parquet(f"{run_folder}/codes") if card["has_codes"] else None
    )
    return ModelVersion(version, Model(scaling, fitted), codes, card)
