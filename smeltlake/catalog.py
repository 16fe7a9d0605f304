"""Definitions of the twelve lakehouse datasets, with their storage layout and data quality rules."""

from __future__ import annotations

from smeltlake.operators.expectations import Rule
from smeltlake.storage.lake import Dataset

# Allowed event types and CDC operations. Values must match exactly.
EVENT_TYPES = ("click", "view", "purchase", "search", "error")
OPERATIONS = ("INSERT", "UPDATE", "DELETE")

# Customer PII columns, which never leave the bronze zone.
PERSONAL_COLUMNS = ("email", "phone", "ssn", "date_of_birth")

# A non-empty local part, exactly one "@", and a domain with a dot that is neither first nor last.
EMAIL_FORMAT = r"\A[^@]++@[^@][^@.]*+\.[^@]++\z"

VALID_EVENT_TYPE = Rule("valid_event_type", f"event_type IN {EVENT_TYPES}")
POSITIVE_VALUE = Rule("positive_value", "event_value >= 0", "warn")
VALID_OPERATION = Rule("valid_operation", f"operation IN {OPERATIONS}")
VALID_ORDER_ID = Rule("valid_order_id", "order_id IS NOT NULL")
VALID_CUSTOMER_ID = Rule("valid_customer_id", "customer_id IS NOT NULL")

RAW_EVENTS = Dataset(
    "bronze",
    "raw_events",
    "Web events as they landed. Landing files expire, so this table is the only full history.",
    partition_by="ingest_date",
    rules=(
        Rule("valid_event_id", "event_id IS NOT NULL"),
        Rule("valid_timestamp", "event_timestamp IS NOT NULL"),
    ),
    append_only=True,
    protected=True,
)
RAW_BUS_RECORDS = Dataset(
    "bronze",
    "raw_bus_records",
    "Records of the message stream, with their payload as unparsed text.",
    rules=(Rule("valid_payload", "data IS NOT NULL"),),
    append_only=True,
)
RAW_CDC_ORDERS = Dataset(
    "bronze",
    "raw_cdc_orders",
    "The log of changes captured from the orders database.",
    partition_by="ingest_date",
    rules=(VALID_OPERATION, VALID_ORDER_ID),
    append_only=True,
)
RAW_CUSTOMERS = Dataset(
    "bronze",
    "raw_customers",
    "Every line of the CRM's customer exports, personal data included.",
    partition_by="ingest_date",
    rules=(
        VALID_CUSTOMER_ID,
        Rule("valid_email_format", f"email RLIKE r'{EMAIL_FORMAT}'"),
    ),
    append_only=True,
)

SILVER_EVENTS = Dataset(
    "silver",
    "silver_events",
    "The first copy of each web event, typed and with calendar columns.",
    partition_by="event_date",
    keys=("event_id",),
    rules=(VALID_EVENT_TYPE, POSITIVE_VALUE),
)
SILVER_ORDERS = Dataset(
    "silver",
    "silver_orders",
    "Every version of every order, valid from start_at until end_at.",
    partition_by="order_date",
    keys=("order_id", "start_at"),
    visible="operation <> 'DELETE'",
    hidden=("operation", "arrival_no"),
)
SILVER_CUSTOMERS = Dataset(
    "silver",
    "silver_customers",
    "The latest record of each customer, with contact data masked.",
    keys=("customer_id",),
    rules=(VALID_CUSTOMER_ID, Rule("valid_country", "country IS NOT NULL", "warn")),
    stamp="processed_timestamp",
)
SILVER_STREAM_EVENTS = Dataset(
    "silver",
    "silver_stream_events",
    "Parsed real-time events with their delivery latency.",
    partition_by="event_date",
    rules=(Rule("valid_payload", "user_id IS NOT NULL AND action IS NOT NULL"),),
)

GOLD_DAILY_REVENUE = Dataset(
    "gold",
    "gold_daily_revenue",
    "Revenue, orders, buyers and refunds per order date.",
    hidden=("exact_revenue", "exact_refunded"),
    partition_by="order_date",
    stamp="updated_at",
)
GOLD_CUSTOMER_360 = Dataset(
    "gold",
    "gold_customer_360",
    "One profile per customer: master data, order and activity totals, segment and churn flag.",
    stamp="updated_at",
)
GOLD_PRODUCT_PERFORMANCE = Dataset(
    "gold",
    "gold_product_performance",
    "Units, revenue, buyers and revenue rank per product and month.",
    partition_by="analysis_month",
    stamp="updated_at",
)
GOLD_ML_CUSTOMER_FEATURES = Dataset(
    "gold",
    "gold_ml_customer_features",
    "One row of model inputs per customer.",
    stamp="feature_timestamp",
)

BRONZE = (RAW_EVENTS, RAW_BUS_RECORDS, RAW_CDC_ORDERS, RAW_CUSTOMERS)
SILVER = (SILVER_EVENTS, SILVER_ORDERS, SILVER_CUSTOMERS, SILVER_STREAM_EVENTS)
GOLD = (
    GOLD_DAILY_REVENUE,
    GOLD_CUSTOMER_360,
    GOLD_PRODUCT_PERFORMANCE,
    GOLD_ML_CUSTOMER_FEATURES,
)
ZONES = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
