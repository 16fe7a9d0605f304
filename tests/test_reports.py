"""Hand-computed boundary cases for the reports, audits and streaming aggregates."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltlake import catalog
from smeltlake.analytics import customers, events, orders
from smeltlake.bronze import rows as bronze
from smeltlake.features.backfill import build_feature_history
from smeltlake.features.point_in_time import compute_features_as_of_requests
from smeltlake.gold.products import (
    aggregate_monthly_sales,
    product_performance,
    top_products,
)
from smeltlake.gold.revenue import daily_revenue, find_restated_days
from smeltlake.history.customers import build_customer_versions
from smeltlake.ml import drift, monitoring
from smeltlake.quality import audits, feed_health
from smeltlake.quality.rule_log import DAILY_COUNTS_SCHEMA, compute_drop_rates
from smeltlake.session import create_small_df
from smeltlake.silver.events import clean_events
from smeltlake.silver.messages import clean_messages
from smeltlake.silver.orders import get_current_orders, build_order_history
from smeltlake.sources import feeds
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.streaming.latency import latency_windows
from smeltlake.streaming.purchase_match import match_purchases
from smeltlake.streaming.revenue import LIVE_REVENUE, start_live_revenue
from tests.support import assert_same_rows, rows

# All customers, orders and payloads in this file are synthetic test data.
MICROSECOND = timedelta(microseconds=1)
EXTREME_PRICES = ("1e30", "1e400", "1e-30")


def at(day: int, hours: float = 0, month: int = 3) -> datetime:
    return datetime(2024, month, day, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_date(day: int, month: int = 3) -> date:
    return date(2024, month, day)


def feed(spark, source: feeds.Feed, *sent: dict) -> DataFrame:
    defaults = {
        "source_file": "file",
        "landed_at": at(1),
        "arrival_timestamp": at(1),
        "model_version": "v1",
    }
    records = (
        {"arrival_no": index, "request_id": index, **defaults, **row}
        for index, row in enumerate(sent)
    )
    column_names = [column.split()[0] for column in source.ddl.split(", ")]
    return create_small_df(
        spark, (tuple(map(row.get, column_names)) for row in records), source.ddl
    )


def make_bronze_df(spark, dataset: Dataset, *sent: dict) -> DataFrame:
    return bronze.filter_valid_records(
        feed(spark, bronze.FEED_BY_DATASET[dataset], *sent), dataset
    )


def change(
    order_id: str, updated_at: datetime | None, unit_price: str = "1", **more
) -> dict:
    defaults = {
        "operation": "INSERT",
        "customer_id": "ann",
        "quantity": 1,
        "status": "new",
        "created_at": at(1),
    }
    return {
        **defaults,
        "order_id": order_id,
        "updated_at": updated_at,
        "unit_price": unit_price,
        **more,
    }


def make_event(event_id: str, event_timestamp: str = "2024-03-01", **more) -> dict:
    return {
        "event_id": event_id,
        "event_type": "view",
        "event_timestamp": event_timestamp,
        "customer_id": "ann",
        **more,
    }


def changes(spark, *sent: dict) -> DataFrame:
    return make_bronze_df(spark, catalog.RAW_CDC_ORDERS, *sent)


def make_batches_with_extreme_orders() -> list[list[dict]]:
    inserts = [change(price, at(2), price) for price in EXTREME_PRICES]
    deletes = [
        change(price, at(day), operation="DELETE")
        for price, day in zip(EXTREME_PRICES, (4, 3, 3))
    ]
    return [[change("sound", at(1), "19.123456789")], inserts, deletes[1:], deletes[:1]]


REVENUE_AFTER_EACH_BATCH = [19.123456789, math.inf, 1e30, 19.123456789]


def check_deleting_extreme_orders_restores_order_book(spark):
    history_df = build_order_history(
        changes(spark, *sum(make_batches_with_extreme_orders(), []))
    )
    snapshots = (
        orders.order_book(history_df, make_date(1), make_date(4))
        .orderBy("snapshot_date")
        .collect()
    )
    assert [(row.order_count, row.revenue) for row in snapshots] == list(
        zip([1, 4, 2, 1], REVENUE_AFTER_EACH_BATCH)
    )


def check_deleting_extreme_orders_restores_live_revenue(spark):
    lake, totals = Lake.scratch(spark), []
    for batch in make_batches_with_extreme_orders():
        changes(spark, *batch).write.parquet(lake.path("sent"), "append")
        stream_df = spark.readStream.schema(changes(spark).schema).parquet(
            lake.path("sent")
        )
        start_live_revenue(lake, stream_df).awaitTermination()
        totals += [row.total_revenue for row in lake.read(LIVE_REVENUE).collect()]
    assert totals == REVENUE_AFTER_EACH_BATCH


def check_point_in_time_features_include_request_timestamp(spark):
    timestamps = [at(1) - MICROSECOND, at(1), at(2), at(3), at(4)]
    requests_df = feed(
        spark,
        feeds.SERVED_SCORES,
        *({"customer_id": "ann", "scored_at": ts} for ts in timestamps),
    )
    customers_df = make_bronze_df(
        spark,
        catalog.RAW_CUSTOMERS,
        {"customer_id": "ann", "email": "a@b.test", "age": "30"},
    )
    history_df = build_order_history(
        changes(spark, *sum(make_batches_with_extreme_orders(), []))
    )
    events_df = clean_events(
        make_bronze_df(spark, catalog.RAW_EVENTS, make_event("e", "2024-03-02"))
    )
    actual = (
        compute_features_as_of_requests(
            requests_df, build_customer_versions(customers_df), history_df, events_df
        )
        .orderBy("scored_at")
        .collect()
    )
    assert [row.total_revenue for row in actual] == [0.0, *REVENUE_AFTER_EACH_BATCH]
    assert [(row.customer_age, row.total_events) for row in actual[:3]] == [
        (None, 0),
        (30, 0),
        (30, 1),
    ]


def check_products_are_ranked_by_exact_revenue(spark):
    sales = [
        ("a", 3, "0.000000001"),
        ("b", 1, "0.000000003"),
        ("c", 1, "1e6"),
        ("d", 1, "1e6"),
        ("d", 1, "1e-15"),
    ]
    records = (
        change(product + price, at(1), price, product_id=product, quantity=units)
        for product, units, price in sales
    )
    ranked_df = product_performance(get_current_orders(changes(spark, *records)))
    assert dict(rows(ranked_df.select("product_id", "revenue_rank"))) == {
        "d": 1,
        "c": 2,
        "a": 3,
        "b": 3,
    }


def check_top_products_include_ties_at_cutoff(spark):
    sales = [
        (2, "c", "9"),
        (2, "a", "1"),
        (3, "a", "4"),
        (3, "b", "2.5"),
        (3, "c", "2.5"),
        (3, "d", "1"),
    ]
    records = (
        change(
            f"{m}{product}", at(1), price, product_id=product, created_at=at(1, month=m)
        )
        for m, product, price in sales
    )
    top_df = top_products(
        aggregate_monthly_sales(get_current_orders(changes(spark, *records))), places=2
    )
    top_df = top_df.filter(col("analysis_month") == make_date(1))
    expected = [("a", 1, 0.4, 2), ("b", 2, 0.25, None), ("c", 2, 0.25, 1)]
    assert_same_rows(
        top_df.select("product_id", "revenue_rank", "revenue_share", "previous_rank"),
        expected,
    )


def check_day_is_restated_only_if_exact_totals_differ(spark):
    initial = [
        change("a", at(1), "0.1", quantity=3),
        change("b", at(1), "0.1", created_at=at(2)),
    ]
    late = [
        change(order_id, at(9), "0.3", created_at=at(day))
        for day, order_id in enumerate("abc", 1)
    ]
    old_df, new_df = (
        daily_revenue(get_current_orders(changes(spark, *records)))
        for records in (initial, initial + late)
    )
    assert rows(find_restated_days(old_df, new_df, closed_before=make_date(3))) == [
        (make_date(2), 1, 1, 0.1, 0.3, 0.0, 0.0, 0.2)
    ]


def check_change_below_double_precision_restates_day(spark):
    initial = [change("a", at(1), "1000000000")]
    late = [change("a", at(9), "1000000000.000000001")]
    old_df, new_df = (
        daily_revenue(get_current_orders(changes(spark, *records)))
        for records in (initial, initial + late)
    )
    (row,) = find_restated_days(old_df, new_df, closed_before=make_date(3)).collect()
    assert (row.old_revenue, row.new_revenue, row.revenue_change) == (1e9, 1e9, 1e-9)


def check_status_duration_spans_updates_and_delete_breaks_transition(spark):
    status_by_hour = {0: "new", 1: "new", 5: "sent", 7: "done"}
    records = [
        change("a", at(1, hours), status=status)
        for hours, status in status_by_hour.items()
    ]
    records.append(change("a", at(1, 6), operation="DELETE"))
    summary_df = orders.summarize_transitions(
        orders.compute_status_transitions(build_order_history(changes(spark, *records)))
    )
    assert rows(summary_df) == [("new", "sent", 1, 1, 5.0, 5.0, 5.0)]


def check_rates_exclude_customers_without_orders(spark):
    profiles = [
        ("NZ", "Occasional", *metrics)
        for metrics in ((1, 10.0, True), (2, 30.0, False), (None, None, None))
    ]
    schema = "country string, customer_segment string, total_orders long, total_revenue double, is_churned boolean"
    summary_df = customers.segment_summary(create_small_df(spark, profiles, schema))
    assert rows(summary_df) == [("NZ", "Occasional", 3, 2, 1, 0.5, 40.0, 10.0, 20.0)]


def check_backfill_and_segments_use_only_landed_data(spark):
    customer = {"customer_id": "ann", "email": "a@b.test"}
    customers_df = make_bronze_df(
        spark,
        catalog.RAW_CUSTOMERS,
        customer,
        customer | {"customer_id": "bob", "landed_at": at(2)},
    )
    records = change("a", at(1), "99", landed_at=at(2) - MICROSECOND), change(
        "a", at(1, 1), "100", landed_at=at(2)
    )
    history_df = build_feature_history(
        customers_df,
        changes(spark, *records),
        make_bronze_df(spark, catalog.RAW_EVENTS),
        [make_date(2), make_date(31, month=5)],
    )
    transitions_df = customers.compute_segment_transitions(
        history_df, make_date(2)
    ).drop("feature_date")
    assert_same_rows(
        transitions_df,
        [("Occasional", "Regular", 1, 1, 0), ("New", "Occasional", 1, 0, 0)],
    )


def check_cohort_size_is_constant(spark):
    purchases = [("ann", 1), ("bob", 1), ("ann", 3)]
    records = (
        change(
            f"{customer}{m}", at(1), customer_id=customer, created_at=at(31, month=m)
        )
        for customer, m in purchases
    )
    cohorts_df = customers.cohort_retention(
        get_current_orders(changes(spark, *records))
    )
    assert_same_rows(
        cohorts_df.select("months_later", "cohort_size", "retention_rate"),
        [(0, 2, 1.0), (2, 2, 0.5)],
    )


def check_session_is_attributed_to_start_date(spark):
    records = [
        make_event(
            "a", "2024-03-01T23:59:59", session_id="night", session_duration_seconds="0"
        ),
        make_event(
            "b",
            "2024-03-02",
            session_id="night",
            session_duration_seconds="1",
            event_type="purchase",
        ),
        make_event("c", session_id="short"),
    ]
    daily_df = events.daily_sessions(
        clean_events(make_bronze_df(spark, catalog.RAW_EVENTS, *records))
    )
    assert rows(daily_df) == [(make_date(1), False, 2, 3, 1, 0, 0.5, 1.0)]


def check_alert_requires_exceeding_minimum_and_triple_prior_week(spark):
    drop_counts = {
        "floor": {1: 5},
        "above": {1: 6},
        "triple": {1: 2, 8: 6},
        "more": {1: 2, 8: 7},
        "later": {1: 2, 9: 6},
    }
    counts = [
        (name, make_date(day), 100, count)
        for name, by_day in drop_counts.items()
        for day, count in by_day.items()
    ]
    alerts_df = compute_drop_rates(
        create_small_df(spark, counts, DAILY_COUNTS_SCHEMA)
    ).filter("is_alert")
    assert_same_rows(alerts_df.select("dataset"), [("above",), ("more",), ("later",)])


def check_most_common_cast_failure_breaks_ties_by_min_value(spark):
    records = (
        change("a", at(1), price)
        for price in ("1,5", "$3", "1,5", "$3", "", " 2 ", None)
    )
    failures_df = audits.cast_failures(
        {catalog.RAW_CDC_ORDERS: changes(spark, *records)}
    )
    assert rows(failures_df) == [("raw_cdc_orders", "unit_price", 1, 1, 5, "$3", 2)]


def check_orphans_are_classified_by_reason(spark):
    crm_df = feed(
        spark,
        feeds.CRM_CUSTOMERS,
        {"customer_id": "ann", "email": "a@b.test"},
        {"customer_id": "bob"},
    )
    changes_df = changes(
        spark,
        *(
            change(str(customer), at(1), customer_id=customer)
            for customer in ("ann", "bob", "Ann", None)
        ),
    )
    orphans_df = audits.find_orphan_keys(
        crm_df,
        get_current_orders(changes_df),
        make_bronze_df(spark, catalog.RAW_EVENTS, make_event("a")),
    )
    assert dict(rows(orphans_df.select("customer_id", "reason"))) == {
        "bob": "rejected",
        "Ann": "unknown",
        None: "null_id",
    }


def check_each_change_log_anomaly_is_counted(spark):
    change_log = [
        (at(2), "DELETE"),
        (at(1), "UPDATE"),
        (at(2), "UPDATE"),
        (at(3), "UPDATE"),
        (None, "UPDATE"),
    ]
    records = [
        change("sound", at(1)),
        *(change("odd", ts, operation=operation) for ts, operation in change_log),
    ]
    assert rows(audits.irregular_orders(changes(spark, *records))) == [
        ("odd", 5, 1, 1, 1, 1, True)
    ]


def check_valid_duplicate_after_invalid_record_is_lost(spark):
    records = [
        make_event("a", event_type="ping"),
        make_event("a"),
        make_event("b"),
        make_event("b", event_type="ping"),
        make_event("c"),
    ]
    duplicates_df = audits.resent_events(
        make_bronze_df(spark, catalog.RAW_EVENTS, *records)
    )
    assert_same_rows(
        duplicates_df.select("event_id", "variant_count", "valid_copy_lost"),
        [("a", 2, True), ("b", 2, False)],
    )


def check_delay_on_boundary_falls_in_upper_band(spark):
    timestamps = [
        at(1) + MICROSECOND,
        at(1),
        at(1, -12) + MICROSECOND,
        at(1, -12),
        None,
    ]
    changes_df = changes(spark, *(change("a", ts) for ts in timestamps))
    delays_df = audits.landing_delays(
        make_bronze_df(spark, catalog.RAW_EVENTS), changes_df
    )
    expected = {"future": 0.2, "under_12h": 0.4, "under_2d": 0.2, "unknown": 0.2}
    assert dict(rows(delays_df.select("delay_band", "row_share"))) == expected


def check_feed_volume_is_anomalous_only_beyond_twice_or_half_mean(spark):
    records = (
        make_event("a", landed_at=at(day))
        for day, count in {1: 2, 2: 4, 3: 1, 5: 4}.items()
        for _ in range(count)
    )
    volumes_df = feed_health.compute_daily_volumes(
        {feeds.LANDING_EVENTS: feed(spark, feeds.LANDING_EVENTS, *records)}
    )
    assert [row.volume for row in sorted(volumes_df.collect())] == [
        "normal",
        "normal",
        "low",
        "silent",
        "high",
    ]


def check_properties_keep_last_value_and_payload_faults_are_classified(spark):
    valid_payload = b'{"user_id": "u", "action": "a", "properties": {"n": 1, "price": 1.50, "big": 1e2, "n": 2}}'
    input_df = feed(
        spark,
        feeds.BUS_RECORDS,
        *({"data": data} for data in (valid_payload, b"{}", None, b"", b"\xff", b"[]")),
    )
    messages_df = clean_messages(
        bronze.filter_valid_records(input_df, catalog.RAW_BUS_RECORDS)
    )
    assert rows(messages_df.select("properties")) == [
        ([("big", "100.0"), ("n", "2"), ("price", "1.5")],)
    ]
    expected_kinds = (
        "usable",
        "incomplete",
        "missing",
        "empty",
        "not_utf8",
        "not_an_object",
    )
    assert_same_rows(
        feed_health.summarize_payload_errors(input_df).select("payload_kind"),
        list(zip(expected_kinds)),
    )


def check_order_match_tolerance_is_ten_minutes_inclusive(spark):
    tolerance = timedelta(minutes=10)
    purchase_rows = [("e", "ann", at(1))]
    purchases_df = create_small_df(
        spark,
        purchase_rows,
        "event_id string, customer_id string, event_timestamp timestamp",
    )
    order_rows = [
        ("b", "ann", at(1) - tolerance),
        ("a", "ann", at(1) + tolerance),
        ("c", "ann", at(1) + tolerance + MICROSECOND),
    ]
    orders_df = create_small_df(
        spark, order_rows, "order_id string, customer_id string, created_at timestamp"
    )
    assert rows(
        match_purchases(purchases_df, orders_df).select("matching_orders", "order_id")
    ) == [(2, "a")]


def check_window_includes_start_and_excludes_end(spark):
    records = [(at(1, 1), "view", latency) for latency in (5000, 5001, -1, 0, None)]
    windows_df = latency_windows(
        create_small_df(
            spark,
            records,
            "arrival_timestamp timestamp, action string, latency_ms long",
        )
    )
    window_starts = [
        datetime(2024, 3, 1) + timedelta(minutes=minutes)
        for minutes in (15, 30, 45, 60)
    ]
    metrics_df = windows_df.select(
        "window_start", "event_count", "slow_count", "negative_count", "avg_latency_ms"
    )
    assert_same_rows(metrics_df, [(start, 5, 1, 1, 2500.0) for start in window_starts])


def check_control_comparison_counts_each_customer_once(spark):
    predictions = [
        ("v1", "a", 0.0),
        ("v1", "b", 0.5),
        ("v2", "c", 1.0),
        *[("v2", "d", 1.0)] * 5,
    ]
    records = (
        {"model_version": v, "customer_id": customer, "score": score, "churned": False}
        for v, customer, score in predictions
    )
    requests_df = feed(spark, feeds.SERVED_SCORES, *records)
    comparison_df = monitoring.compare_with_control(requests_df).select(
        "customer_count", "z_score", "verdict"
    )
    assert_same_rows(
        comparison_df, [(2, None, "control"), (2, (1 - 0.125) / 0.125, "worse")]
    )
    assert_same_rows(
        monitoring.calibration(requests_df).select("score_band", "request_count"),
        [(1, 1), (6, 1), (10, 6)],
    )


def check_ks_distance_groups_tied_scores(spark):
    scores = {2: (0.1, 0.5, 0.5, 0.9), 3: (0.5, 0.9, 1.5)}
    records = (
        {"scored_at": at(1, month=month), "score": score}
        for month in scores
        for score in scores[month]
    )
    drift_df = drift.monthly_score_shift(feed(spark, feeds.SERVED_SCORES, *records))
    assert_same_rows(
        drift_df.select(F.month("score_month"), "ks_distance"), [(2, None), (3, 0.25)]
    )


def check_value_on_boundary_falls_in_upper_bin(spark):
    records = [(make_date(1), 1.0, 1.99, "NZ"), (make_date(2), 1.99, 2.0, None)] * 9
    history_df = create_small_df(
        spark, records, "feature_date date, steady double, moved double, country string"
    )
    numeric_df = drift.numeric_psi(
        history_df, make_date(1), make_date(2), ["steady", "moved"]
    )
    assert_same_rows(
        numeric_df.select("feature", "psi"),
        [("steady", 0.0), ("moved", 2 * 9 / 15 * math.log(19))],
    )
    categorical_df = drift.categorical_psi(
        history_df, make_date(1), make_date(2), ["country"]
    )
    assert_same_rows(
        categorical_df.select("psi", "unseen_rows"), [(2 * 9 / 10 * math.log(19), 9)]
    )


@pytest.mark.parametrize(
    "example", [check for name, check in globals().items() if name.startswith("check_")]
)
def test_boundary_cases(spark, concurrently, example):
    concurrently(lambda example: example(spark))
