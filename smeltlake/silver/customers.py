"""Silver customers: the latest record for each customer, with typed columns and masked PII."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltlake.bronze import rows as bronze
from smeltlake.bronze.withdrawals import exclude_withdrawn
from smeltlake.catalog import RAW_CUSTOMERS, SILVER_CUSTOMERS
from smeltlake.functions import casts, masks
from smeltlake.operators.dedup import last_per_key
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Lake

TEXT_PARSERS = {
    "signup_date": casts.parse_date,
    "age": casts.parse_integer,
    "lifetime_value": casts.parse_double,
}
ATTRIBUTES = (*TEXT_PARSERS, "country", "email_masked", "phone_masked")


def build_attribute_columns() -> list[Column]:
    """Build the typed and masked attribute columns. No other bronze attributes may be published."""
    return [
        *(parse(name).alias(name) for name, parse in TEXT_PARSERS.items()),
        col("country"),
        masks.mask_email(col("email")).alias("email_masked"),
        masks.mask_phone(col("phone")).alias("phone_masked"),
    ]


def get_latest_records(raw: DataFrame) -> DataFrame:
    """Return the latest bronze record for each customer, by arrival order."""
    return last_per_key(raw, ["customer_id"], bronze.ARRIVAL_ORDER)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Build the customer master from bronze rows."""
    return get_latest_records(raw).select(
        "customer_id",
        *build_attribute_columns(),
        "ingest_timestamp",
        "ingest_date",
        "source_file",
    )


def read_archived_customers(archive: Archive) -> DataFrame:
    """Build the customer master from an archive without writing any tables."""
    return clean_customers(bronze.accepted(archive, RAW_CUSTOMERS))


def refresh_customers(lake: Lake) -> None:
    """Rebuild the customer master from the stored bronze table."""
    if lake.table(RAW_CUSTOMERS).exists():
        lake.replace(
            SILVER_CUSTOMERS,
            clean_customers(exclude_withdrawn(lake, lake.read(RAW_CUSTOMERS))),
        )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer master built from the archived CRM exports, and return it."""
    return Lake.scratch(spark).publish(
        SILVER_CUSTOMERS, read_archived_customers(Archive(spark, data_dir))
    )
