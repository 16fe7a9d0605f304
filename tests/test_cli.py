"""End-to-end CLI tests on a small retail dataset, from landing files to reports."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from smeltlake import catalog
from smeltlake.cli import main
from smeltlake.features.backfill import FEATURE_HISTORY
from smeltlake.governance.erasure import (
    ERASURE_AUDIT,
    FILES_TO_DELETE,
    IncompleteErasureError,
    find_customer_tables,
)
from smeltlake.ml import churn
from smeltlake.ml.scoring import CUSTOMER_SCORES
from smeltlake.ml.store import load_model
from smeltlake.plans.live import LIVE_JOBS
from smeltlake.plans.reports import REPORTS
from smeltlake.quality.profiles import QUALITY_REPORT
from smeltlake.storage.lake import Lake
from tests.support import assert_same_rows, list_data_files, rows

# All customers and their contact details are synthetic test data.
CUSTOMERS = """customer_id,email,phone,ssn,date_of_birth,signup_date,age,lifetime_value,country
ann,ann@mail.test,5550100001,000-00-0001,1990-01-01,2024-01-01,34,10.5,NZ
bob,bob@mail.test,,,,2024-02-01,n/a,,
cy,no address,,,,,,,
"""
EVENTS = [
    {
        "event_id": event_id,
        "event_type": event_type,
        "event_timestamp": "2024-12-01",
        "customer_id": "ann",
        "session_id": "s",
    }
    for event_id, event_type in (
        ("e1", "view"),
        ("e1", "view"),
        ("e2", "purchase"),
        ("e3", "ping"),
    )
]
CHANGES = [
    {
        "operation": operation,
        "order_id": order_id,
        "customer_id": customer_id,
        "quantity": 2,
        "unit_price": price,
        "created_at": datetime(2024, month, 1, tzinfo=timezone.utc),
        "updated_at": datetime(2024, month, day, tzinfo=timezone.utc),
    }
    for operation, order_id, customer_id, price, month, day in (
        ("UPDATE", "o1", "ann", "500", 12, 2),
        ("INSERT", "o1", "ann", "5", 12, 1),
        ("INSERT", "o2", "bob", "50", 3, 1),
    )
]
MESSAGE = {
    "partition_key": "ann",
    "sequence_number": "1",
    "arrival_timestamp": datetime(2024, 12, 30, tzinfo=timezone.utc),
    "data": b'{"user_id": "ann", "action": "view"}',
}

# One metric per report, with its hand-calculated expected value.
EXPECTED_REPORT_METRICS = {
    "segment_summary": ("sum(churned_revenue)", 100),
    "cohort_retention": ("sum(revenue)", 1100),
    "top_products": ("count(*)", 0),
    "order_book": ("max(revenue)", 1100),
    "status_transitions": ("count(*)", 0),
    "trailing_buyers": ("count(*)", 2),
    "daily_sessions": ("count(*)", 1),
    "latency_percentiles": ("count(*)", 0),
    "class_balance": ("max(customer_count)", 1),
    "silver_profile": ("max(row_count)", 3),
    "cast_failures": ("count(*)", 7),
    "irregular_orders": ("max(order_id)", "o1"),
    "resent_events": ("max(event_id)", "e1"),
    "landing_delays": ("count(*)", 2),
}


def run(lake: Lake, *arguments: str) -> None:
    main(["--root", lake.root, *arguments])


def create_sample_lake(spark, root: Path) -> Lake:
    file_contents = dict.fromkeys(
        ("events", "partner/events"), "\n".join(map(json.dumps, EVENTS))
    )
    file_contents |= dict.fromkeys(("crm/customers", "crm/branches"), CUSTOMERS)
    for folder, text in file_contents.items():
        (root / "landing" / folder).mkdir(parents=True)
        (root / "landing" / folder / "first").write_text(text)
    for folder, records in {"landing/cdc/orders": CHANGES, "stream": [MESSAGE]}.items():
        pq.write_to_dataset(pa.Table.from_pylist(records), root / folder)
    lake = Lake(spark, str(root))
    run(lake, "run", "--stream", lake.path("stream"), "--run-date", "2025-01-01")
    return lake


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Lake:
    return create_sample_lake(spark, tmp_path_factory.mktemp("shop"))


def assert_profiles(lake: Lake) -> None:
    profiles_df = lake.read(catalog.GOLD_CUSTOMER_360)
    assert not set(profiles_df.columns) & set(catalog.PERSONAL_COLUMNS)
    assert_same_rows(
        profiles_df.select(
            "email_masked",
            "age",
            "total_revenue",
            "total_events",
            "customer_segment",
            "is_churned",
        ),
        [
            ("an***@mail.test", 34, 1000.0, 2, "High Value", False),
            ("bo***@mail.test", None, 100.0, None, "Regular", True),
        ],
    )


def test_run_command_writes_all_twelve_tables(shop):
    assert set(shop.datasets().values()) >= {
        *catalog.BRONZE,
        *catalog.SILVER,
        *catalog.GOLD,
    }
    assert all(
        dataset.stamp in shop.read(dataset).columns
        for dataset in (catalog.SILVER_CUSTOMERS, *catalog.GOLD)
    )
    assert_profiles(shop)


def test_reruns_full_refresh_and_compaction_preserve_results(shop):
    run(shop, "bronze", "--stream", shop.path("stream"))
    run(shop, "full-refresh", "raw_events", "silver_events", "raw_cdc_orders")
    run(shop, "compact", "raw_events")
    run(shop, "silver")
    run(shop, "gold", "--run-date", "2025-01-01")
    assert shop.table(catalog.RAW_EVENTS).commit().version == 1
    assert shop.table(catalog.SILVER_ORDERS).commit().reset_version > 0
    assert_profiles(shop)


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["tables"], "gold_daily_revenue"),
        (["star-schema"], "20241201"),
        (["analyst-view"], "XXXXXX0001"),
        (["identities"], "bob"),
        (["rule-counts"], "valid_email_format"),
        (["sql", "SELECT sum(total_revenue) FROM gold_daily_revenue"], "1100.0"),
        (["fields", "raw_customers"], "ssn           |2         |1 "),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_reports_are_printed(shop, capsys, arguments, shown):
    run(shop, *arguments)
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_stored_tables(shop, concurrently, name):
    def check_report(name: str) -> None:
        run(shop, "report", name, "--run-date", "2025-01-01")
        metric_expr, expected = EXPECTED_REPORT_METRICS[name]
        assert (
            shop.read(shop.dataset(name)).selectExpr(metric_expr).first()[0] == expected
        )

    concurrently(check_report)


def test_version_diff_and_change_feed_are_printed(shop, capsys):
    previous_version = shop.table(catalog.GOLD_CUSTOMER_360).commit().version
    run(shop, "gold", "--run-date", "2025-01-02")
    capsys.readouterr()
    run(
        shop,
        "changes",
        "gold_customer_360",
        "--since",
        str(previous_version),
        "--keys",
        "customer_id",
    )
    assert capsys.readouterr().out.count("update_postimage") == 2
    run(
        shop,
        "feed",
        "silver_orders",
        "--first",
        str(shop.table(catalog.SILVER_ORDERS).commit().version),
    )
    assert capsys.readouterr().out.count("insert") == len(CHANGES)


def test_quality_report_rerun_overwrites_only_requested_zone(shop, capsys):
    for zone in ("bronze", "silver", "bronze"):
        run(shop, "quality-report", zone, "--run-date", "2025-01-01")
    assert "ann@mail.test" not in capsys.readouterr().out
    counts_by_zone = dict(rows(shop.read(QUALITY_REPORT).groupBy("zone").count()))
    assert (
        counts_by_zone.keys() == {"bronze", "silver"} and counts_by_zone["bronze"] == 32
    )


def test_feature_backfill_rerun_overwrites_only_requested_partition(shop):
    run(shop, "backfill-features", "2100-01-01", "2100-02-01")
    january_files = {
        path
        for path in list_data_files(shop.table(FEATURE_HISTORY))
        if "2100-01-01" in path
    }
    run(shop, "backfill-features", "2100-02-01")
    assert january_files < list_data_files(shop.table(FEATURE_HISTORY))
    counts_df = shop.read(FEATURE_HISTORY).groupBy("feature_date").count()
    assert_same_rows(counts_df, [(date(2100, 1, 1), 2), (date(2100, 2, 1), 2)])


def test_scoring_with_unpromoted_model_requires_explicit_version(shop, monkeypatch):
    monkeypatch.setattr(churn, "STANDARD", churn.ModelConfig(trees=2))
    run(shop, "train")
    with pytest.raises(LookupError, match="passed the gate"):
        run(shop, "score")
    run(shop, "score", "--version", "1")
    assert load_model(shop, churn.STANDARD.name, 1).card["stage"] == "None"
    scores_df = shop.read(CUSTOMER_SCORES).filter("churn_probability BETWEEN 0 AND 1")
    assert_same_rows(
        scores_df.select("customer_id", "model_version"), [("ann", 1), ("bob", 1)]
    )


def test_backfill_skips_already_ingested_files(shop):
    run(shop, "backfill-events")
    assert shop.count(catalog.RAW_EVENTS) == len(EVENTS)


def test_expire_lists_old_version_files_without_deleting_them(shop, capsys):
    table = shop.table(catalog.GOLD_DAILY_REVENUE)
    old_files = list_data_files(table)
    table.replace(table.read())
    run(shop, "expire", "gold_daily_revenue")
    output_lines = capsys.readouterr().out.splitlines()
    expired_files = {
        str(file) for folder in output_lines for file in Path(folder).rglob("part-*")
    }
    assert old_files <= expired_files and not expired_files & list_data_files(table)


def test_erasure_covers_auxiliary_tables_and_is_incomplete_until_old_files_are_deleted(
    spark, tmp_path
):
    lake = create_sample_lake(spark, tmp_path / "shop")
    run(lake, "live", *LIVE_JOBS, "--stream", lake.path("stream"))
    pq.write_table(pa.table({"customer_id": ["ann"]}), tmp_path / "requests.parquet")
    with pytest.raises(IncompleteErasureError):
        run(lake, "erase", str(tmp_path / "requests.parquet"))

    tables = find_customer_tables(lake)
    assert {"orders_copy", "user_sessions", "raw_branch_customers"} <= {
        dataset.name for dataset in tables
    }
    assert lake.read(ERASURE_AUDIT).filter(
        "customers_erased = 1 AND NOT is_complete"
    ).count() == len(tables)

    for (folder,) in rows(lake.read(FILES_TO_DELETE)):
        for file in (tmp_path / Path(urlparse(folder).path).relative_to(tmp_path)).glob(
            "part-*"
        ):
            file.unlink()
    run(lake, "erase", str(tmp_path / "requests.parquet"))
    assert lake.read(ERASURE_AUDIT).filter(
        "rows_erased = 0 AND is_complete"
    ).count() == len(tables)
    data_files = Path(lake.root).glob("*/*/data/**/part-*")
    assert not [
        path
        for path in data_files
        if "'ann'" in repr(pq.ParquetFile(path).read().to_pylist())
    ]
