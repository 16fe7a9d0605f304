"""Check that sketches and approximate quantiles match exact values within their error bounds."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest

from smeltlake.analytics.events import LATENCY_QUANTILES, approx_latency_percentiles
from smeltlake.analytics.orders import TRAILING_DAYS, approx_unique_customers
from smeltlake.ml.training_set import (
    NUMERIC_FEATURES,
    QUARTILES,
    approx_feature_medians,
)
from smeltlake.quality.profiles import approx_silver_profile
from tests.support import records, run_spec_as_pandas


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def assert_close_quantile(estimate: float, values, quantile: float) -> None:
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def test_silver_profile(spark, data_dir):
    tables = {
        name: run_spec_as_pandas(data_dir, name)
        for name in ("silver_events", "silver_customers")
    }
    tables["silver_orders"] = run_spec_as_pandas(data_dir, "silver_orders_scd2")
    profiles = records(approx_silver_profile(spark, data_dir))
    assert len(profiles) == 18
    for profile in profiles:
        values = tables[profile["dataset"]][profile["column_name"]]
        assert (profile["row_count"], profile["null_count"]) == (
            len(values),
            values.isna().sum(),
        )
        assert_close_count(profile["approx_distinct"], values.nunique())


def test_trailing_buyers(spark, data_dir):
    orders_by_date = run_spec_as_pandas(data_dir, "orders_current").groupby(
        "order_date"
    )["customer_id"]
    buyers_by_date = {
        order_date: set(customers.dropna()) for order_date, customers in orders_by_date
    }
    daily_counts = records(approx_unique_customers(spark, data_dir))
    assert {
        row["order_date"]: row["order_count"] for row in daily_counts
    } == orders_by_date.size().to_dict()
    for row in daily_counts:
        for window_days in TRAILING_DAYS:
            buyer_sets = (
                buyers_by_date.get(row["order_date"] - timedelta(days=offset), ())
                for offset in range(window_days)
            )
            assert_close_count(
                row[f"customers_{window_days}d"], len(set().union(*buyer_sets))
            )


def test_latency_percentiles(spark, data_dir):
    events_pdf = run_spec_as_pandas(data_dir, "silver_stream_events").dropna(
        subset="latency_ms"
    )
    latencies = dict(list(events_pdf.groupby(["event_date", "action"])["latency_ms"]))
    for group in records(approx_latency_percentiles(spark, data_dir)):
        values = latencies.pop((group["event_date"], group["action"]))
        assert (group["event_count"], group["max_latency_ms"]) == (
            len(values),
            values.max(),
        )
        for name, quantile in LATENCY_QUANTILES.items():
            assert_close_quantile(group[name], values, quantile)
    assert not latencies


def test_feature_quartiles(spark, data_dir):
    training_pdf = run_spec_as_pandas(data_dir, "ml_training_set")
    summaries = records(approx_feature_medians(spark, data_dir))
    assert tuple(summary["feature"] for summary in summaries) == NUMERIC_FEATURES
    for summary in summaries:
        values = training_pdf[summary["feature"]].dropna()
        assert (summary["value_count"], summary["null_count"]) == (
            len(values),
            len(training_pdf) - len(values),
        )
        for name, quantile in QUARTILES.items():
            assert_close_quantile(
                round(summary[name], 7),
                values.map(lambda value: round(value, 7)),
                quantile,
            )
