"""Tests that every job expressible in SQL matches its SQL specification."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import smeltlake
from tests import odd_feeds
from tests.support import SPECS, assert_same_table, run_spec

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.walk_packages(smeltlake.__path__, "smeltlake.")
]
JOBS = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name in SPECS
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# These jobs must produce rows, or tables for downstream jobs, even when the input is empty.
JOBS_WITH_FIXED_ROWS = [
    "cast_failure_report",
    "daily_quality_report",
    "expectation_log",
    "schema_evolution_append",
]


def make_spec_assertion(spark, data_dir: str):
    return lambda name: assert_same_table(
        JOBS[name](spark, data_dir), run_spec(data_dir, name)
    )


def test_discovers_jobs_with_sql_specs():
    assert len(JOBS) > 60
    assert {
        "silver_events",
        "silver_orders_scd2",
        "gold_customer_360",
        "gold_daily_revenue",
    } <= JOBS.keys()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_spec_on_edge_case_feeds_with_hot_keys(
    strained, odd_dir, concurrently, name
):
    concurrently(make_spec_assertion(strained, odd_dir))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_spec_on_shop_feeds(spark, small_dir, concurrently, name):
    concurrently(make_spec_assertion(spark, small_dir))


@pytest.mark.parametrize("name", JOBS_WITH_FIXED_ROWS)
def test_matches_spec_on_empty_feeds(spark, tmp_path, concurrently, name):
    empty_tables = {
        feed: table.slice(0, 0) for feed, table in odd_feeds.tables().items()
    }
    concurrently(
        make_spec_assertion(spark, odd_feeds.write_archive(tmp_path, empty_tables))
    )
