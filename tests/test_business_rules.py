"""Boundary tests for silver and gold business rules, with hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from smeltlake import catalog
from smeltlake.bronze import rows as bronze
from smeltlake.gold.customers import add_segment_and_churn
from smeltlake.gold.products import product_performance
from smeltlake.gold.revenue import daily_revenue
from smeltlake.gold.star_schema import ReferentialIntegrityError, validate_foreign_keys
from smeltlake.governance.analyst_view import (
    ANALYST_CUSTOMERS,
    PersonalDataError,
    publish_for_analysts,
)
from smeltlake.history.customers import CUSTOMER_CHANGES, upsert_delivery
from smeltlake.session import create_small_df
from smeltlake.silver.orders import merge_changes
from smeltlake.sources.archive import Archive
from smeltlake.streaming.sessions import merge_sessions, build_partial_sessions
from tests.support import assert_same_rows, assert_same_table, rows, run_spec

DAY = date(2024, 3, 15)
NOON = datetime(2024, 3, 15, 12, tzinfo=timezone.utc)
ORDER_SCHEMA = "customer_id string, product_id string, quantity bigint, unit_price string, status string"


def make_single_day_orders(spark, *orders: tuple):
    return create_small_df(spark, orders, ORDER_SCHEMA).withColumn(
        "order_date", lit(DAY)
    )


def test_daily_revenue_skips_unparseable_prices_but_counts_their_orders(spark):
    orders_df = make_single_day_orders(
        spark,
        ("ann", "p", 3, "20", "completed"),
        ("ann", "p", 1, "30", "Completed"),
        (None, "p", 1, "$9", "refunded"),
        ("bob", "p", None, "9", "pending"),
    )
    revenue_df = daily_revenue(orders_df)
    assert rows(revenue_df.drop("exact_revenue", "exact_refunded")) == [
        (DAY, 90.0, 4, 2, 45.0, 60.0, None, 1, 0.25)
    ]
    assert revenue_df.select("exact_revenue.exact", "exact_refunded.exact").first() == (
        90,
        None,
    )


def test_products_with_equal_decimal_revenue_have_same_rank(spark):
    sales = [("a", 3, "0.1"), ("b", 1, "0.3"), ("c", 1, "0.29"), ("d", 1, "")]
    ranked_df = product_performance(
        make_single_day_orders(spark, *(("ann", *sale, None) for sale in sales))
    )
    assert dict(rows(ranked_df.select("product_id", "revenue_rank"))) == {
        "a": 1,
        "b": 1,
        "c": 3,
        "d": 4,
    }


def test_segment_thresholds_are_inclusive_and_churn_starts_after_ninety_days(spark):
    cases = [
        (10000.0, 91, "VIP", True),
        (9999.99, 90, "High Value", False),
        (1000.0, 0, "High Value", False),
        (100.0, -1, "Regular", False),
        (99.99, 365, "Occasional", True),
        (None, None, "Occasional", None),
    ]
    totals = [
        (revenue, None if days is None else NOON - timedelta(days=days))
        for revenue, days, *_ in cases
    ]
    profiles_df = add_segment_and_churn(
        create_small_df(
            spark, totals, "total_revenue double, last_order_date timestamp"
        ),
        lit(DAY),
    )
    assert_same_rows(
        profiles_df.select(
            "total_revenue", "days_since_last_order", "customer_segment", "is_churned"
        ),
        cases,
    )


def test_session_splits_only_when_gap_exceeds_thirty_minutes(spark):
    offsets = [
        timedelta(),
        timedelta(minutes=30),
        timedelta(minutes=60, microseconds=1),
    ]
    events = [("ann", "view", NOON + offset) for offset in offsets]
    events_df = create_small_df(
        spark, events, "user_id string, action string, arrival_timestamp timestamp"
    )
    assert rows(
        merge_sessions(build_partial_sessions(events_df)).select("event_count")
    ) == [(1,), (2,)]


def test_scd2_merge_is_idempotent(lake, odd_dir):
    changes_df = bronze.accepted(Archive(lake.spark, odd_dir), catalog.RAW_CDC_ORDERS)
    merge_changes(lake, changes_df)
    merge_changes(lake, changes_df)
    assert_same_table(
        lake.read(catalog.SILVER_ORDERS), run_spec(odd_dir, "silver_orders_scd2")
    )
    unsequenced_count = run_spec(odd_dir, "raw_cdc_orders")["updated_at"].null_count
    assert lake.table(catalog.SILVER_ORDERS).commit().counts == {
        "unsequenced_changes": unsequenced_count
    }


def test_customer_upserts_match_full_rebuild_and_replay_is_noop(lake, odd_dir):
    archive = Archive(lake.spark, odd_dir)
    midyear = date(2024, 7, 1)
    first_batch = (DAY, archive.before(midyear))
    second_batch = (midyear, archive.since(midyear))
    for delivery_date, archive_slice in (first_batch, second_batch, first_batch):
        upsert_delivery(
            lake, bronze.accepted(archive_slice, catalog.RAW_CUSTOMERS), delivery_date
        )
    customers_df = lake.read(catalog.SILVER_CUSTOMERS).drop(
        catalog.SILVER_CUSTOMERS.stamp
    )
    assert_same_table(customers_df, run_spec(odd_dir, "silver_customers"))
    assert lake.table(CUSTOMER_CHANGES).commit().version == 2


def test_publish_for_analysts_rejects_pii_columns(lake):
    with pytest.raises(PersonalDataError):
        publish_for_analysts(lake, ANALYST_CUSTOMERS, lake.spark.range(1).toDF("SSN"))
    assert not lake.table(ANALYST_CUSTOMERS).exists()


def test_foreign_key_validation_rejects_orphaned_facts(spark):
    with pytest.raises(ReferentialIntegrityError):
        validate_foreign_keys(spark.range(3), spark.range(2), ["id"])
