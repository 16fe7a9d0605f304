"""The analyst-facing customer table, with masking that also covers short emails and formatted phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import PERSONAL_COLUMNS, RAW_CUSTOMERS
from smeltlake.functions import masks
from smeltlake.silver.customers import build_attribute_columns, get_latest_records
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake

ANALYST_CUSTOMERS = Dataset(
    "silver", "analyst_customers", "The customer master under strict masks."
)


class PersonalDataError(ValueError):
    """Raised when an analyst-facing table contains unmasked PII columns."""


def build_strictly_masked_customers(raw: DataFrame) -> DataFrame:
    """Build the customer master with strict masking, and flag values that standard masking leaves exposed."""
    email, phone = col("email"), col("phone")
    customers = get_latest_records(raw).select(
        "customer_id", *build_attribute_columns(), email, phone
    )
    visible_digit_count = length(masks.digits(coalesce("phone_masked", lit(""))))
    flagged = customers.withColumns(
        {
            "email_was_exposed": masks.local_part_length(email)
            <= masks.VISIBLE_EMAIL_CHARS,
            "phone_was_exposed": visible_digit_count > masks.VISIBLE_PHONE_DIGITS,
        }
    )
    strict_masks = {
        "email_masked": masks.mask_email_strictly(email),
        "phone_masked": masks.mask_phone_strictly(phone),
    }
    return flagged.withColumns(strict_masks).drop("email", "phone")


def publish_for_analysts(lake: Lake, dataset: Dataset, df: DataFrame) -> DataFrame:
    """Publish a table, or raise `PersonalDataError` if it has any PII columns."""
    pii_cols = [name for name in df.columns if name.lower() in PERSONAL_COLUMNS]
    if pii_cols:
        raise PersonalDataError(f"{dataset.name} must not have the columns {pii_cols}")
    return lake.publish(dataset, df)


def analyst_customers_strict_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analyst-facing customer table from the archive and return it."""
    raw = bronze.accepted(Archive(spark, data_dir), RAW_CUSTOMERS)
    return publish_for_analysts(
        Lake.scratch(spark), ANALYST_CUSTOMERS, build_strictly_masked_customers(raw)
    )
