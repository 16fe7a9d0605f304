"""Tests that file layouts enable data skipping and that query plans scale to large inputs."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from smeltlake.analytics.events import partition_pruned_scan
from smeltlake.analytics.orders import order_book_daily
from smeltlake.features.point_in_time import point_in_time_features
from smeltlake.gold.customers import build_profiles_from_archive
from smeltlake.maintenance.clustering import (
    LAYOUT_COLUMNS,
    clustered_event_layout,
    zorder_event_layout,
)
from smeltlake.ml.drift import score_drift_ks
from smeltlake.quality.audits import cdc_sequence_audit
from smeltlake.silver.messages import read_archived_messages
from smeltlake.silver.orders import read_archived_history, orders_current
from smeltlake.sources.archive import Archive
from smeltlake.storage.table import Table
from tests.support import (
    assert_same_table,
    get_executed_plan,
    list_data_files,
    run_spec,
)


@pytest.mark.parametrize("layout", [clustered_event_layout, zorder_event_layout])
def test_layout_preserves_all_rows(strained, odd_dir, layout):
    stored_df = layout(strained, odd_dir).drop("file_no")
    assert_same_table(
        stored_df, run_spec(odd_dir, "silver_events").select(stored_df.columns)
    )


def test_clustered_files_are_sorted_and_balanced(spark, medium_dir):
    sort_columns = [*LAYOUT_COLUMNS, "event_id"]
    stored_df = clustered_event_layout(spark, medium_dir)
    events = stored_df.toArrow().to_pandas()
    row_counts = events.groupby("file_no").size()
    assert (
        list(row_counts.index) == list(range(1, 9))
        and row_counts.max() <= 2 * row_counts.mean()
    )
    assert events.sort_values(sort_columns, na_position="first")[
        "file_no"
    ].is_monotonic_increasing
    for file in stored_df.inputFiles():
        assert (
            pq.read_table(file)
            .to_pandas()
            .sort_values(sort_columns, na_position="first")
            .index.is_monotonic_increasing
        )


def test_zorder_skips_most_files_on_either_column(spark, medium_dir):
    events = zorder_event_layout(spark, medium_dir).toArrow().to_pandas()
    for column in LAYOUT_COLUMNS:
        non_null_events = events.dropna(subset=column)
        file_stats = non_null_events.groupby("file_no")[column].agg(["min", "max"])
        lookup_values = non_null_events[column].sample(200, random_state=1)
        assert (
            lookup_values.map(
                lambda value, stats=file_stats: (
                    (stats["min"] <= value) & (value <= stats["max"])
                ).mean()
            ).mean()
            < 0.5
        )


def test_tables_use_zstd_compression(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.append(spark.range(100, numPartitions=1))
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(table)
    } == {"ZSTD"}


def test_date_range_filter_prunes_partitions(spark, odd_dir):
    plan = get_executed_plan(partition_pruned_scan(spark, odd_dir))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-11-25[^]]*<= 2024-12-08", plan)


def test_current_orders_push_down_filters_and_deduplicate_before_single_shuffle(
    spark, odd_dir
):
    plan = get_executed_plan(orders_current(spark, odd_dir))
    assert plan.count("Exchange") == 1
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial.*PushedFilters: [^\n]*In\(operation",
        plan,
        re.DOTALL,
    )


def test_order_history_uses_one_shuffle_and_one_sort(spark, odd_dir):
    plan = get_executed_plan(read_archived_history(Archive(spark, odd_dir)))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


def test_profiles_prune_unused_columns(spark, odd_dir):
    plan = get_executed_plan(build_profiles_from_archive(Archive(spark, odd_dir)))
    assert not re.search("page_url|event_value|product_id|ssn", plan)


def test_point_in_time_features_do_not_aggregate_by_order_version(spark, odd_dir):
    assert not re.search(
        r"Aggregate\(keys?=\[order_id",
        get_executed_plan(point_in_time_features(spark, odd_dir)),
    )


def test_payload_is_parsed_once(spark, odd_dir):
    assert (
        get_executed_plan(read_archived_messages(Archive(spark, odd_dir))).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [point_in_time_features, order_book_daily, cdc_sequence_audit, score_drift_ks],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    strained, odd_dir, concurrently, job
):
    def check_plan(job) -> None:
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition|Python",
            get_executed_plan(job(strained, odd_dir)),
        )

    concurrently(check_plan)
