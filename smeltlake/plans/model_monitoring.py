"""Monitor churn models for drift, low accuracy and underperforming challengers, and persist the alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from smeltlake.dates import DRIFT_BASELINE, MONTHLY_RUN_DATES, QUARTER_CLOSE, RUN_DATE
from smeltlake.features.backfill import (
    FEATURE_HISTORY,
    archived_feature_history,
    store_feature_history,
)
from smeltlake.functions import utc
from smeltlake.ml.drift import monthly_score_shift, numeric_psi
from smeltlake.ml.monitoring import (
    CONTROL_VERSION,
    compare_with_control,
    served_metrics,
)
from smeltlake.ml.request_log import REQUEST_LOG, log_requests
from smeltlake.session import run_in_parallel, union_all
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import SERVED_SCORES
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import overwrite_date_partitions

# The churn label only becomes available this long after a request.
OUTCOME_DELAY = timedelta(days=90)
SCORE_DRIFT_THRESHOLD = Fraction(1, 10)
MIN_AUC = Fraction(4, 5)

FINDINGS = Dataset(
    "ml",
    "monitoring_findings",
    "One figure per run date, check and feature or version.",
    "run_date",
)
MODEL_ALERTS = Dataset(
    "ml", "monitoring_alerts", "The findings that need attention.", "run_date"
)


@dataclass(frozen=True)
class MonitoringCheck:
    """A named check and the subject and metric columns used to build its findings."""

    name: str
    subject: str
    metric: str

    @property
    def results(self) -> Dataset:
        """The dataset that stores this check's full results."""
        return Dataset(
            "ml",
            f"monitoring_{self.name}",
            f"The full results of the check {self.name}.",
            "run_date",
        )

    def record(
        self, lake: Lake, run_date: date, result: DataFrame, alert_condition: Column
    ) -> DataFrame:
        """Persist the full result for a run date and return its findings."""
        return _overwrite_run_date(lake, self.results, run_date, result).select(
            lit(self.name).alias("check_name"),
            col(self.subject).alias("subject"),
            col(self.metric).alias("metric_value"),
            (col(self.metric).isNotNull() & alert_condition).alias("is_alert"),
        )


FEATURE_DRIFT = MonitoringCheck("feature_drift", "feature", "psi")
SCORE_DRIFT = MonitoringCheck("score_drift", "model_version", "ks_distance")
ACCURACY = MonitoringCheck("accuracy", "model_version", "roc_auc")
AB_TEST = MonitoringCheck("ab_test", "model_version", "z_score")


def monitor_models(
    lake: Lake,
    run_date: date,
    baseline_date: date = DRIFT_BASELINE,
    control_version: str = CONTROL_VERSION,
) -> DataFrame:
    """Run the four checks as of the start of `run_date` and overwrite that date's findings and alerts."""
    scored_at = col("scored_at")
    known_outcome = when(
        scored_at <= utc.midnight(run_date - OUTCOME_DELAY), col("churned")
    )
    requests = (
        lake.read(REQUEST_LOG)
        .filter(scored_at < utc.midnight(run_date))
        .withColumn("churned", known_outcome)
    )
    last_month = _previous_month_start(run_date)

    def check_feature_drift() -> DataFrame:
        psi_df = numeric_psi(lake.read(FEATURE_HISTORY), baseline_date, run_date)
        return FEATURE_DRIFT.record(lake, run_date, psi_df, col("drifted"))

    def check_score_drift() -> DataFrame:
        recent_requests = requests.filter(
            scored_at >= utc.midnight(_previous_month_start(last_month))
        )
        shifts = monthly_score_shift(recent_requests).filter(
            col("score_month") == last_month
        )
        pair_count = col("request_count").cast("decimal(18,0)") * col("previous_count")
        return SCORE_DRIFT.record(
            lake,
            run_date,
            shifts,
            _ratio_exceeds(col("ks_pairs"), pair_count, SCORE_DRIFT_THRESHOLD),
        )

    def check_accuracy() -> DataFrame:
        exceeds_min_auc = _ratio_exceeds(col("ordered_pairs"), col("pairs"), MIN_AUC)
        return ACCURACY.record(
            lake, run_date, served_metrics(requests), ~exceeds_min_auc
        )

    def run_ab_test() -> DataFrame:
        ab_findings = AB_TEST.record(
            lake,
            run_date,
            compare_with_control(requests, control_version),
            col("verdict") == "worse",
        )
        return ab_findings.filter(col("subject") != control_version)

    check_results = union_all(
        run_in_parallel(
            lake.spark,
            check_feature_drift,
            check_score_drift,
            check_accuracy,
            run_ab_test,
        )
    )
    findings = _overwrite_run_date(lake, FINDINGS, run_date, check_results)
    overwrite_date_partitions(
        lake.table(MODEL_ALERTS), [run_date], findings.filter("is_alert")
    )
    return findings


def _overwrite_run_date(
    lake: Lake, dataset: Dataset, run_date: date, df: DataFrame
) -> DataFrame:
    overwrite_date_partitions(
        lake.table(dataset), [run_date], df.select(lit(run_date).alias("run_date"), "*")
    )
    return lake.read(dataset).filter(col("run_date") == run_date)


def _previous_month_start(day: date) -> date:
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)


def _ratio_exceeds(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check whether a ratio exceeds the threshold, cross-multiplying to avoid rounding errors at the boundary."""
    return numerator * threshold.denominator > denominator * threshold.numerator


def model_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (QUARTER_CLOSE, RUN_DATE),
) -> DataFrame:
    """Load the archived feature history and requests, run monitoring for each date, and return the findings."""
    lake = Lake.scratch(spark)
    archive = Archive(spark, data_dir)
    run_in_parallel(
        spark,
        lambda: store_feature_history(
            lake,
            archived_feature_history(archive, MONTHLY_RUN_DATES),
            MONTHLY_RUN_DATES,
        ),
        lambda: log_requests(lake, archive.read(SERVED_SCORES)),
    )
    for run_date in run_dates:
        monitor_models(lake, run_date)
    return lake.read(FINDINGS)
