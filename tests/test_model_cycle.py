"""Tests that model cycles due in the same run share a single feature backfill."""

from __future__ import annotations

from smeltlake.bronze.ingest import load_archive
from smeltlake.dates import MODEL_CYCLES
from smeltlake.features.backfill import FEATURE_HISTORY, SOURCES
from smeltlake.ml.churn import ModelConfig
from smeltlake.plans.model_cycle import run_cycle
from smeltlake.sources.archive import Archive
from tests.support import assert_same_rows


def test_due_cycles_commit_features_once_and_assign_sequential_model_versions(
    lake, small_dir
):
    load_archive(lake, Archive(lake.spark, small_dir).before(MODEL_CYCLES[0]), SOURCES)
    run_dates = MODEL_CYCLES[:2]
    for _ in range(2):
        runs_df = run_cycle(lake, run_dates, ModelConfig(trees=2))
    assert_same_rows(
        runs_df.select("model_version", "run_date"), enumerate(run_dates, 1)
    )
    assert lake.table(FEATURE_HISTORY).commit().version == 1
