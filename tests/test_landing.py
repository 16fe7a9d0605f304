"""Landing file ingestion: backdated files, row ordering, schema drift, and large CSV exports."""

from __future__ import annotations

import csv
import io
import os
import random
import time
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from smeltlake import catalog
from smeltlake.bronze.backfill import backfill_event_files
from smeltlake.bronze.ingest import start_file_ingest
from smeltlake.operators.skew import HOT_KEY_ROWS_SETTING
from smeltlake.plans.bronze_zone import run_bronze
from smeltlake.plans.quality_control import run_quality_control
from smeltlake.plans.silver_zone import run_silver
from smeltlake.storage.lake import Lake
from tests.support import assert_same_rows, list_data_files, rows
from tests.test_bronze import make_event_json, write_landing_file

# All events, customers and malformed records in this file are synthetic test data.
NOW = datetime(2024, 6, 1, tzinfo=timezone.utc)
YEAR_SECONDS = 365 * 24 * 3600


def write_landing_parquet(lake: Lake, name: str, records: list[dict]) -> None:
    path = Path(lake.path("landing", name))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records), path, row_group_size=50)


def change(order_id: str, **extra_fields) -> dict:
    return {
        "operation": "UPDATE",
        "order_id": order_id,
        "updated_at": NOW,
        **extra_fields,
    }


@pytest.fixture
def splitting_lake(spark, tmp_path) -> Lake:
    """Return a lake whose session splits even small files into multiple input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set(HOT_KEY_ROWS_SETTING, "400")
    return Lake(session, str(tmp_path / "lake"))


def test_backdated_file_is_ingested_exactly_once(lake):
    def write_source_files(name: str, age_seconds: int) -> None:
        write_landing_file(
            lake, f"events/{name}", make_event_json(name), make_event_json(None)
        )
        write_landing_file(
            lake, f"crm/customers/{name}", "customer_id,email", f"{name},a@b.test"
        )
        write_landing_parquet(lake, f"cdc/orders/{name}", [change(name)])
        write_landing_parquet(
            lake,
            f"stream/{name}",
            [{"sequence_number": name, "arrival_timestamp": NOW, "data": b"{}"}],
        )
        for path in Path(lake.path("landing")).rglob(name):
            os.utime(path, (time.time() - age_seconds,) * 2)

    for name, age_seconds in (("new", 0), ("restored", YEAR_SECONDS)):
        write_source_files(name, age_seconds)
        report = run_bronze(lake, lake.path("landing/stream"))
    other_dataset_rows = [
        (dataset.name, 1, 0, 1, 2)
        for dataset in catalog.BRONZE
        if dataset != catalog.RAW_EVENTS
    ]
    assert_same_rows(report, [("raw_events", 2, 1, 1, 2), *other_dataset_rows])

    write_source_files("backlog", 2 * YEAR_SECONDS)
    assert backfill_event_files(lake).count() == 1
    report = run_bronze(lake, lake.path("landing/stream"))
    assert_same_rows(report.select("total_rows"), [(3,)] * 4)


def test_row_position_in_file_breaks_ties(splitting_lake):
    lake = splitting_lake
    records = [(str(key), str(version)) for version in range(3) for key in range(100)]
    write_landing_file(
        lake,
        "events/a",
        *(
            make_event_json(key, event_type="view", page_url=version)
            for key, version in records
        ),
    )
    write_landing_file(
        lake,
        "crm/customers/a",
        "customer_id,email,country",
        *(f"{key},a@b.test,{version}" for key, version in records),
    )
    write_landing_parquet(
        lake, "cdc/orders/a", [change(key, status=version) for key, version in records]
    )
    for dataset in (catalog.RAW_EVENTS, catalog.RAW_CUSTOMERS, catalog.RAW_CDC_ORDERS):
        start_file_ingest(lake, dataset).awaitTermination()
        assert len(list_data_files(lake.table(dataset))) > 1
        assert lake.read(dataset).select("arrival_no").distinct().count() == len(
            records
        )

    version_columns = {
        catalog.SILVER_EVENTS: "page_url",
        catalog.SILVER_CUSTOMERS: "country",
        catalog.SILVER_ORDERS: "status",
    }
    run_silver(lake, list(version_columns))
    actual = [
        rows(lake.read(dataset).groupBy(column).count())
        for dataset, column in version_columns.items()
    ]
    assert actual == [[("0", 100)], [("2", 100)], [("2", 100)]]


def test_csv_with_quoted_newlines_is_parsed_by_multiple_tasks(splitting_lake):
    rng, buffer = random.Random(1), io.StringIO()
    values = [
        "".join(
            rng.choices(['"', ",", "\n", "\r\n", "x", "word "], k=rng.randint(1, 6))
        )
        for _ in range(500)
    ]
    records = [
        (value, str(i), "a@b.test", rng.choice(values))
        for i, value in enumerate(values)
    ]
    csv.writer(buffer).writerows(
        [("phone", "customer_id", "email", "country"), *records]
    )
    write_landing_file(
        splitting_lake,
        "crm/customers/full.csv",
        f'{buffer.getvalue()}5" disk,stray,a@b.test,x',
        "1,last,a@b.test,y",
    )

    start_file_ingest(splitting_lake, catalog.RAW_CUSTOMERS).awaitTermination()
    stored_df = splitting_lake.read(catalog.RAW_CUSTOMERS).select(
        "phone", "customer_id", "email", "country"
    )
    assert_same_rows(
        stored_df,
        [
            *records,
            ('5" disk', "stray", "a@b.test", "x"),
            ("1", "last", "a@b.test", "y"),
        ],
    )
    assert len(list_data_files(splitting_lake.table(catalog.RAW_CUSTOMERS))) > 1


def test_many_small_csv_files_are_ingested_in_one_batch(lake):
    for i in range(1001):
        write_landing_file(
            lake,
            f"crm/customers/{i}",
            "customer_id,email,country",
            f'{i},a@b.test,"x\ny"',
        )
    start_file_ingest(lake, catalog.RAW_CUSTOMERS).awaitTermination()
    assert lake.table(catalog.RAW_CUSTOMERS).commit().version == 1
    stored_df = lake.read(catalog.RAW_CUSTOMERS).select("customer_id", "country")
    assert_same_rows(stored_df, [(str(i), "x\ny") for i in range(1001)])


def test_validated_records_are_written_without_repartitioning(lake):
    for name in "abc":
        write_landing_file(
            lake,
            f"events/{name}",
            make_event_json(name, landed_at=NOW.isoformat()),
            make_event_json(None),
        )
        write_landing_parquet(lake, f"cdc/orders/{name}", [change(name, landed_at=NOW)])
    actions = {catalog.RAW_EVENTS: "quarantine", catalog.RAW_CDC_ORDERS: "fail"}
    report = run_quality_control(lake, actions).select(
        "dataset", "committed_rows", "quarantined_rows"
    )
    assert_same_rows(report, [("raw_events", 3, 3), ("raw_cdc_orders", 3, 0)])
    assert [len(list_data_files(lake.table(dataset))) for dataset in actions] == [3, 3]
