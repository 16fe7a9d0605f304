"""Identity resolution: group customer IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, explode

from smeltlake.bronze import rows as bronze
from smeltlake.catalog import RAW_CUSTOMERS
from smeltlake.functions import masks
from smeltlake.operators import running
from smeltlake.operators.components import connected_components
from smeltlake.operators.skew import find_hot_keys, join_dimension
from smeltlake.sources.archive import Archive
from smeltlake.storage.lake import Dataset, Lake

IDENTITY_MAP = Dataset(
    "silver",
    "customer_identities",
    "Each customer id with the lowest id of the same person.",
)


def build_contact_edges(raw: DataFrame) -> DataFrame:
    """Link each customer ID to the lowest ID with the same email or phone, avoiding an edge for every pair.

    Emails contain an `@` and phone numbers do not, so both can share one column without collisions.
    """
    normalized_contacts = array(
        masks.normalize_email(col("email")), masks.normalize_phone(col("phone"))
    )
    contacts = raw.select(
        "customer_id", explode(normalized_contacts).alias("contact")
    ).dropna()
    aggregates = {"lowest_id": running.least("customer_id", running.PRECEDING)}
    edges = running.scan(
        contacts.distinct(),
        ["contact"],
        ["customer_id"],
        aggregates,
        find_hot_keys(contacts, ["contact"]),
    )
    return edges.select("customer_id", "lowest_id").dropna()


def resolve_identities(raw: DataFrame) -> DataFrame:
    """Map each bronze customer ID to the lowest ID in its connected component of the shared-contact graph."""
    components = connected_components(build_contact_edges(raw)).toDF(
        "customer_id", "master_id"
    )
    group_sizes = components.groupBy("master_id").agg(
        (count("*") + 1).alias("group_size")
    )
    id_map = (
        raw.select("customer_id").distinct().join(components, "customer_id", "left")
    )
    id_map = id_map.withColumn("master_id", coalesce("master_id", "customer_id"))
    with_sizes = join_dimension(
        id_map, group_sizes, ["master_id"], hot=find_hot_keys(components, ["master_id"])
    )
    return with_sizes.select("customer_id", "master_id", "group_size").fillna(
        {"group_size": 1}
    )


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer identity map from the archive and return it."""
    raw = bronze.accepted(Archive(spark, data_dir), RAW_CUSTOMERS)
    return Lake.scratch(spark).publish(IDENTITY_MAP, resolve_identities(raw))
