"""Tests for landing file ingestion, branch CSV exports, stored schemas and quarantine."""

from __future__ import annotations

import csv
import io
import json
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltlake import catalog
from smeltlake.bronze import schema_evolution
from smeltlake.bronze.backfill import backfill_event_files
from smeltlake.bronze.csv_exports import BRANCH_COLUMNS, csv_header_drift_ingest
from smeltlake.bronze.ingest import start_file_ingest
from smeltlake.bronze.json_lines import REJECTED_LINES, enforce_schema
from smeltlake.bronze.schema_inference import (
    PARTNER_SCHEMA,
    csv_schema_inference,
    infer_json_schema,
    load_or_infer_schema,
)
from smeltlake.plans.bronze_zone import run_bronze
from smeltlake.quality.gates import (
    get_failed_files_dataset,
    load_valid_files,
    load_with_quarantine,
    build_order_file_report,
    get_quarantine_dataset,
)
from smeltlake.quality.repair import get_order_repairs, replay_quarantine
from smeltlake.session import create_small_df
from smeltlake.sources.archive import Archive
from smeltlake.sources.bus import from_kafka
from smeltlake.sources.feeds import CDC_ORDERS
from smeltlake.storage.lake import Lake
from smeltlake.storage.table import Batch
from tests.support import assert_same_rows, list_data_files, records, rows

# All events, customers and malformed lines in this file are synthetic test data.


def write_landing_file(lake: Lake, name: str, *lines: str) -> None:
    path = Path(lake.path("landing", name))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), newline="")


def make_event_json(event_id: str | None, **extra_fields) -> str:
    return json.dumps({"event_id": event_id, "event_timestamp": "", **extra_fields})


def test_ingest_reads_each_file_once_with_initial_schema(lake):
    write_landing_file(
        lake, "events/first.json", make_event_json("007", app=3), make_event_json(None)
    )
    start_file_ingest(lake, catalog.RAW_EVENTS).awaitTermination()
    counts = lake.table(catalog.RAW_EVENTS).commit().counts
    assert counts == {
        "rows_read": 2,
        "rows_dropped": 1,
        "valid_event_id": 1,
        "valid_timestamp": 0,
    }

    write_landing_file(
        lake,
        "events/nested/second.json",
        make_event_json("007", app=4, added_later=True),
    )
    for _ in range(2):
        start_file_ingest(
            Lake(lake.spark, lake.root), catalog.RAW_EVENTS
        ).awaitTermination()
    stored_df = lake.read(catalog.RAW_EVENTS)
    actual_df = stored_df.selectExpr(
        "event_id",
        "app",
        "rescued.added_later",
        "substring_index(source_file, '/', -1) AS file",
    )
    assert_same_rows(
        actual_df, [("007", 3, None, "first.json"), ("007", 4, "true", "second.json")]
    )


def test_continuous_ingest_preserves_raw_csv_values(lake):
    query = start_file_ingest(lake, catalog.RAW_CUSTOMERS, every="1 second")
    try:
        header = "customer_id,email,phone,ssn,date_of_birth,signup_date,age,lifetime_value,country"
        write_landing_file(
            lake,
            "draft.csv",
            header,
            '#007, a@b.test ,"",,null,NA,041,1e2,"Korea, ""South""\nÅ\\"',
        )
        Path(lake.path("landing/draft.csv")).rename(
            lake.path("landing/crm/customers/export.csv")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    expected = (
        "#007",
        " a@b.test ",
        "",
        None,
        "null",
        "NA",
        "041",
        "1e2",
        'Korea, "South"\nÅ\\',
    )
    assert rows(lake.read(catalog.RAW_CUSTOMERS).select(*header.split(","))) == [
        expected
    ]


def test_backfill_limits_batch_size_and_resumes(lake):
    for number in range(5):
        write_landing_file(
            lake,
            f"events/{number}.json",
            make_event_json(str(number)),
            make_event_json(None),
        )
        if number == 2:
            backfill_event_files(lake, files_per_batch=2)
    ledger = records(backfill_event_files(lake, files_per_batch=2))
    assert Counter(entry["batch_no"] for entry in ledger) == {1: 2, 2: 1, 3: 2}
    assert {
        (entry["batch_count"], entry["rows_read"], entry["rows_kept"])
        for entry in ledger
    } == {(3, 2, 1)}
    assert lake.count(catalog.RAW_EVENTS) == 5


def test_blank_stream_name_fails_before_writing(lake):
    with pytest.raises(ValueError, match="message stream"):
        run_bronze(lake, " ")
    assert not Path(lake.root).exists()


def test_kafka_records_map_to_common_envelope(spark):
    messages = [(None, b"{}", 3, 42, datetime(2024, 1, 1, tzinfo=timezone.utc))]
    kafka_df = create_small_df(
        spark,
        messages,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert rows(from_kafka(kafka_df)) == [
        ("", "30000000000000000042", datetime(2024, 1, 1), b"{}")
    ]


def read_csv_files(data_dir: str) -> list[tuple[int, list[str], list[list[str]]]]:
    """Parse each non-empty file with Python's CSV reader and return its ID, header and records."""
    parsed = []
    for file in pq.read_table(f"{data_dir}/crm_csv_files.parquet").to_pylist():
        text = (file["file_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
        if lines := [
            fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
        ]:
            parsed.append((file["file_id"], lines[0], lines[1:]))
    return parsed


def first_value_by_column(header: list[str], fields: list[str]) -> dict[str, str]:
    return dict(reversed(list(zip(header, fields, strict=False))))


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_branch_exports_are_parsed_with_per_file_headers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (
            file_id,
            *(values.get(name) or None for name in BRANCH_COLUMNS),
            len(fields) != len(header),
        )
        for file_id, header, lines in read_csv_files(data_dir)
        for fields in lines
        for values in [first_value_by_column(header, fields)]
    ]
    assert_same_rows(csv_header_drift_ingest(spark, data_dir), expected)


def test_csv_schema_inference_picks_narrowest_type(spark, odd_dir):
    file_counts = Counter()
    value_counts = defaultdict(int)
    for _, header, lines in read_csv_files(odd_dir):
        file_counts.update(set(header))
        for fields in (fields for fields in lines if len(fields) == len(header)):
            for name, value in first_value_by_column(header, fields).items():
                value_counts[name] += value != ""
    types = {
        "age": "bigint",
        "Age": "bigint",
        "lifetime_value": "double",
        "signup_date": "date",
    }
    types["marketing_opt_in"] = "boolean"
    expected = [
        (name, types.get(name, "string"), count, value_counts[name])
        for name, count in file_counts.items()
    ]
    assert_same_rows(csv_schema_inference(spark, odd_dir), expected)


def test_dotted_name_and_nested_field_resolve_to_same_path(spark):
    lines_df = create_small_df(
        spark, [['{"a.b": 1, "a": {"b": "x"}}'], ['{"a.b": 2}']], "line_text string"
    )
    assert_same_rows(
        infer_json_schema(lines_df), [("a", "struct", 1), ("a.b", "string", 2)]
    )


def test_stored_schema_is_not_inferred_again(lake):
    load_or_infer_schema(lake, PARTNER_SCHEMA, lambda: lake.spark.range(1))
    reloaded_schema = load_or_infer_schema(
        Lake(lake.spark, lake.root),
        PARTNER_SCHEMA,
        lambda: pytest.fail("inferred twice"),
    )
    assert rows(reloaded_schema) == [(0,)]


def test_schema_evolution_adds_column_without_rewriting_files(lake):
    def append_and_list_files(day: int, line: str) -> set[str]:
        reopened_lake = Lake(lake.spark, lake.root)
        lines_df = create_small_df(lake.spark, [[line]], "line_text string")
        schema_evolution.append_delivery(reopened_lake, lines_df, date(2024, 1, day))
        return list_data_files(reopened_lake.table(schema_evolution.EVOLVING_EVENTS))

    assert append_and_list_files(
        1, make_event_json("a", event_value=1, load_id=7)
    ) < append_and_list_files(2, make_event_json("b", event_value="one", tags=[]))
    select_exprs = "to_json(event_value)", "to_json(tags)", "load_id::int"
    stored_df = lake.read(schema_evolution.EVOLVING_EVENTS).selectExpr(*select_exprs)
    assert_same_rows(stored_df, [("1", None, 7), ('"one"', "[]", None)])


def test_rejected_file_lines_are_quarantined_unchanged(lake):
    lines = [
        (1, "good", make_event_json("a")),
        (2, "bad", make_event_json("b")),
        (3, "bad", ' {"cut'),
        (4, "bad", None),
    ]
    enforce_schema(
        lake,
        create_small_df(
            lake.spark, lines, "arrival_no bigint, source_file string, line_text string"
        ),
    )
    assert_same_rows(lake.read(REJECTED_LINES), lines[1:])


def test_failed_order_files_are_recorded_with_first_bad_record(lake, odd_dir):
    source_df = Archive(lake.spark, odd_dir).read(CDC_ORDERS)
    load_valid_files(lake, source_df)
    report_df = build_order_file_report(lake, source_df).filter("outcome = 'failed'")
    failures_df = lake.read(get_failed_files_dataset(catalog.RAW_CDC_ORDERS))
    actual_df = failures_df.filter("failed_rules <> ''").select(
        "source_file", "arrival_no"
    )
    assert_same_rows(actual_df, report_df.select("source_file", "first_bad_arrival_no"))


def test_every_record_is_in_bronze_or_quarantine_after_reruns_and_repairs(
    lake, odd_dir
):
    dataset = catalog.RAW_CDC_ORDERS
    source_df = Archive(lake.spark, odd_dir).read(CDC_ORDERS)
    replayed_counts = []
    for _ in range(2):
        load_with_quarantine(lake, dataset, source_df, Batch("archive", 0))
        replayed_counts.append(
            replay_quarantine(lake, dataset, get_order_repairs())
            .filter("was_replayed")
            .count()
        )
    assert replayed_counts[0] > 0 == replayed_counts[1]
    bronze_df, quarantined_df = (
        lake.read(table).select("arrival_no")
        for table in (dataset, get_quarantine_dataset(dataset))
    )
    assert_same_rows(bronze_df.union(quarantined_df), source_df.select("arrival_no"))
