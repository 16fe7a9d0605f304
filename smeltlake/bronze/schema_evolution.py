"""Schema evolution for a bronze table: add a column whenever producers send a new field.

Columns are VARIANTs, so no data is lost when a field changes type. Each commit stores the schema
of its version, and older files simply lack the newer columns.
"""

from __future__ import annotations

import hashlib
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    struct,
)

from smeltlake.bronze.json_lines import EVENT_SCHEMA
from smeltlake.functions import json_text
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import EVENT_JSON_LINES
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.table import Batch

EVOLVING_EVENTS = Dataset(
    "bronze",
    "partner_events_evolving",
    "Partner events with one column per field ever sent.",
)

REQUIRED_FIELDS = ("event_id", "event_timestamp")


def field_to_column_name(field_name: str) -> str:
    """Map a JSON field name to its column name.

    Spark column names are case-insensitive, so names that need normalizing get a hash suffix to avoid collisions.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]*", field_name):
        return field_name
    digest = hashlib.sha256(field_name.encode()).hexdigest()[:12]
    return f"{re.sub(r'[^a-z0-9]+', '_', field_name.lower())}_{digest}"


def get_known_fields(lake: Lake) -> dict[str, str | None]:
    """Map each table field to the ISO date of the delivery that added it, or None for initial fields."""
    if not lake.table(EVOLVING_EVENTS).exists():
        return dict.fromkeys(EVENT_SCHEMA)
    return {
        column.metadata["field"]: column.metadata["added_in"]
        for column in lake.read(EVOLVING_EVENTS).schema
    }


def append_delivery(lake: Lake, lines: DataFrame, delivery_date: date) -> None:
    """Append a delivery's valid lines, adding columns for any new fields.

    Delivery dates must increase from one call to the next.
    """
    events = json_text.with_members(lines, "line_text", "members")
    events = events.select(
        map_filter("members", lambda _, value: json_text.has_value(value)).alias(
            "members"
        )
    )
    for name in REQUIRED_FIELDS:
        events = events.filter(map_contains_key("members", name))

    fields = get_known_fields(lake)
    incoming_fields = events.select(explode(map_keys("members"))).distinct()
    for name in sorted(row[0] for row in incoming_fields.collect()):
        fields.setdefault(name, delivery_date.isoformat())

    columns = [
        col("members")[name].alias(
            field_to_column_name(name), metadata={"field": name, "added_in": added_in}
        )
        for name, added_in in fields.items()
    ]
    lake.table(EVOLVING_EVENTS).append(
        events.select(*columns), Batch("deliveries", delivery_date.toordinal())
    )


def build_column_report(lake: Lake) -> DataFrame:
    """Return one row per table column with the date it was added and its non-null and null counts."""
    fields = get_known_fields(lake)
    counts = lake.read(EVOLVING_EVENTS).agg(
        count("*").alias("row_count"),
        array(*(count(field_to_column_name(name)) for name in fields)).alias("filled"),
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(added_in).cast("date").alias("added_in"),
            col("filled")[index].alias("filled_rows"),
            (col("row_count") - col("filled")[index]).alias("null_rows"),
        )
        for index, (name, added_in) in enumerate(fields.items())
    ]
    return counts.select(inline(array(*column_stats)))


def schema_evolution_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archived partner lines one quarter at a time and report on the evolved schema."""
    lake = Lake.scratch(spark)
    for quarter_start, delivery in Archive(spark, data_dir).quarters(EVENT_JSON_LINES):
        append_delivery(lake, delivery.read(EVENT_JSON_LINES), quarter_start)
    return build_column_report(lake)
