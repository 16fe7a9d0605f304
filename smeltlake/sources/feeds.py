"""Definitions and schemas of the shop's raw source feeds."""

from __future__ import annotations

from dataclasses import dataclass

# Ingestion metadata: the record's position in the feed, its source file, and the file's arrival time.
LANDING_COLUMNS = (
    ("arrival_no", "bigint"),
    ("source_file", "string"),
    ("landed_at", "timestamp"),
)

# Maximum number of files read from a folder per micro-batch.
FILES_PER_BATCH = 1000

# Each CSV batch runs many Spark jobs and the files are often tiny, so limit by size instead of file count.
CSV_BYTES_PER_BATCH = 256 * 1024 * 1024


@dataclass(frozen=True)
class Feed:
    """A source feed, with its fields as (name, type) pairs and its arrival timestamp column (`clock`)."""

    name: str
    fields: tuple[tuple[str, str], ...]
    clock: str = "landed_at"

    @property
    def field_names(self) -> list[str]:
        """The source field names, excluding the landing columns."""
        return [name for name, _ in self.fields]

    @property
    def ddl(self) -> str:
        """The record schema as a DDL string. File-based feeds start with the landing columns."""
        columns = (
            LANDING_COLUMNS + self.fields if self.clock == "landed_at" else self.fields
        )
        return ", ".join(f"{name} {data_type}" for name, data_type in columns)


def _string_fields(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((name, "string") for name in names)


# Fields are listed in the order each source system sends them.
LANDING_EVENTS = Feed(
    "landing_events",
    _string_fields(
        "event_id",
        "event_type",
        "event_timestamp",
        "event_value",
        "session_duration_seconds",
        "customer_id",
        "session_id",
        "page_url",
    ),
)
CDC_ORDERS = Feed(
    "cdc_orders",
    (
        *_string_fields("operation", "order_id", "customer_id", "product_id"),
        ("quantity", "bigint"),
        *_string_fields("unit_price", "status"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ),
)
CRM_CUSTOMERS = Feed(
    "crm_customers",
    _string_fields(
        "customer_id",
        "email",
        "phone",
        "ssn",
        "date_of_birth",
        "signup_date",
        "age",
        "lifetime_value",
        "country",
    ),
)
BUS_RECORDS = Feed(
    "bus_records",
    (
        *_string_fields("partition_key", "sequence_number"),
        ("arrival_timestamp", "timestamp"),
        ("data", "binary"),
    ),
    clock="arrival_timestamp",
)
EVENT_JSON_LINES = Feed("event_json_lines", _string_fields("line_text"))
CRM_CSV_FILES = Feed("crm_csv_files", (("file_id", "bigint"), ("file_text", "string")))
SERVED_SCORES = Feed(
    "served_scores",
    (
        ("request_id", "bigint"),
        ("customer_id", "string"),
        ("scored_at", "timestamp"),
        ("model_version", "string"),
        ("score", "double"),
        ("churned", "boolean"),
    ),
    clock="scored_at",
)
ERASURE_REQUESTS = Feed(
    "erasure_requests",
    (("ticket_id", "bigint"), ("customer_id", "string"), ("requested_at", "timestamp")),
    clock="requested_at",
)
