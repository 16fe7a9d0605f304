"""Retrain the churn model periodically and score requests with the version active at request time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from smeltlake.bronze.ingest import load_archive
from smeltlake.dates import MODEL_CYCLES
from smeltlake.features.backfill import FEATURE_HISTORY, SOURCES, backfill_features
from smeltlake.functions import utc
from smeltlake.ml.churn import PROBABILITY_COLUMN, STANDARD, ModelConfig, train_versions
from smeltlake.ml.request_log import REQUEST_LOG, log_requests
from smeltlake.ml.scoring import score
from smeltlake.ml.store import STAGING, load_model
from smeltlake.operators.skew import join_dimension
from smeltlake.session import create_small_df, union_all
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import SERVED_SCORES
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.merge import unseen_rows, semi_join_on_keys
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

CYCLE_SCHEMA = "run_date date, model_name string, model_version int, stage string"
PERIOD_SCHEMA = "feature_date date, model_date date, model_version int"
SCORE_SCHEMA = f"feature_date date, customer_id string, is_churned boolean, {PROBABILITY_COLUMN} double"
RESPONSE_COLUMNS = (
    "request_id",
    "customer_id",
    "feature_date",
    "has_features",
    "is_churned",
    "model_date",
    PROBABILITY_COLUMN,
)

CYCLES = Dataset(
    "ml",
    "model_cycles",
    "Each finished cycle, with the version that it trained and its stage.",
)
SERVED_CHURN_SCORES = Dataset(
    "gold",
    "served_churn_scores",
    "Each request's score from the version in service at its time.",
    keys=("request_id",),
)


def run_cycle(
    lake: Lake, run_date: date | Sequence[date], config: ModelConfig = STANDARD
) -> DataFrame:
    """Backfill a date's features from bronze, train a version on only that snapshot, and validate it for promotion.

    A cycle is complete once it is recorded, which is the last step. Rerunning a completed cycle is a no-op.
    Multiple pending dates share one bronze scan and train in parallel. Their model versions
    are saved and recorded in the order given.
    """
    cycles_table = lake.table(CYCLES)
    run_dates = [run_date] if isinstance(run_date, date) else list(run_date)
    batches = {day: Batch(f"cycle-{day}", 0) for day in run_dates}
    if pending_dates := [
        day
        for day, batch in batches.items()
        if not cycles_table.commit().includes(batch)
    ]:
        backfill_features(lake, pending_dates)
        features = [
            lake.read(FEATURE_HISTORY).filter(col("feature_date") == day)
            for day in pending_dates
        ]
        for day, model in zip(
            pending_dates,
            train_versions(lake, features, config, with_folds=False),
            strict=True,
        ):
            record = day, config.name, model.version, model.stage
            cycles_table.append(
                create_small_df(lake.spark, [record], CYCLE_SCHEMA), batches[day]
            )
    return cycles_table.read().filter(col("run_date").isin(run_dates))


def start_serving(lake: Lake, trigger_interval: str | None = None) -> StreamingQuery:
    """Answer each new request of the log once, from saved versions that passed the gate. Nothing is trained."""
    scores_table = lake.table(SERVED_CHURN_SCORES)

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        with unseen_rows(
            scores_table, batch_df.select("request_id", "customer_id", "scored_at")
        ) as requests:
            scores_table.append(_score_requests(lake, requests), batch)

    return runner.start_table_stream(
        lake.table(REQUEST_LOG), scores_table, score_batch, trigger_interval
    )


def _score_requests(lake: Lake, requests: DataFrame) -> DataFrame:
    """Score requests using the latest cycle's features and the latest promoted model as of each request time."""
    cycles = sorted(lake.read(CYCLES).collect()) if lake.table(CYCLES).exists() else []
    load_cached_model = cache(partial(load_model, lake))
    promoted = None
    period = lit(None).cast(f"struct<{PERIOD_SCHEMA}>")
    scores = [create_small_df(lake.spark, [], SCORE_SCHEMA)]
    requested_features = (
        semi_join_on_keys(lake.read(FEATURE_HISTORY), requests, ["customer_id"])
        if cycles
        else None
    )
    for cycle in cycles:
        promoted = cycle if cycle.stage == STAGING else promoted
        values = (
            cycle.run_date,
            promoted and promoted.run_date,
            promoted and promoted.model_version,
        )
        cycle_started = col("scored_at") >= utc.midnight(cycle.run_date)
        period = when(
            cycle_started, struct(*map(lit, values)).cast(f"struct<{PERIOD_SCHEMA}>")
        ).otherwise(period)
        features = requested_features.filter(col("feature_date") == cycle.run_date)
        scores.append(
            score(
                features, load_cached_model(promoted.model_name, promoted.model_version)
            )
            if promoted
            else features
        )

    score_lookup = union_all(scores).select(
        *scores[0].columns, lit(True).alias("has_features")
    )
    dated_requests = requests.withColumn("period", period).select(
        "request_id", "customer_id", "period.*"
    )
    responses = join_dimension(
        dated_requests, score_lookup, ["feature_date", "customer_id"]
    ).fillna({"has_features": False})
    return responses.select(*RESPONSE_COLUMNS, "model_version")


def churn_retrain_and_serve_run(
    spark: SparkSession,
    data_dir: str,
    config: ModelConfig = STANDARD,
    run_dates: Sequence[date] = MODEL_CYCLES,
) -> DataFrame:
    """Run training cycles (three by default) on the archive, score its requests, and return the persisted responses."""
    archive = Archive(spark, data_dir)
    lake = load_archive(Lake.scratch(spark), archive, SOURCES)
    if run_dates:
        run_cycle(lake, run_dates, config)
    log_requests(lake, archive.read(SERVED_SCORES))
    start_serving(lake).awaitTermination()
    return lake.read(SERVED_CHURN_SCORES).select(*RESPONSE_COLUMNS)
