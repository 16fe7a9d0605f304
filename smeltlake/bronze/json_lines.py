"""Ingest the partner's JSON Lines events, validating them against the declared schema without type coercion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    exists,
    greatest,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    sort_array,
    transform_values,
    trim,
    try_variant_get,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from smeltlake.functions import json_text
from smeltlake.operators.skew import join_dimension
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import EVENT_JSON_LINES
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.scratch import cached, stash
from smeltlake.storage.table import Batch
from smeltlake.streaming import runner

# The declared fields of a partner event, and their types.
EVENT_SCHEMA = {
    "event_id": "string",
    "event_type": "string",
    "event_timestamp": "string",
    "event_value": "double",
    "session_duration_seconds": "bigint",
    "customer_id": "string",
    "session_id": "string",
}

RESCUED_EVENTS = Dataset(
    "bronze",
    "raw_partner_events",
    "Every partner line, with the raw text of faulty ones.",
)
ENFORCED_EVENTS = Dataset(
    "bronze", "partner_events", "The lines of partner files that wholly fit the schema."
)
REJECTED_LINES = Dataset(
    "bronze",
    "partner_events_rejected",
    "The unchanged lines of rejected partner files.",
)


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add `is_blank`, `is_corrupt` and `misfits`.

    `misfits` lists the non-null fields that are not in the schema or have a mismatched JSON type.
    """
    declared_types = map_from_arrays(
        lit(list(EVENT_SCHEMA)), lit(list(EVENT_SCHEMA.values()))
    )

    def is_compatible(json_type: Column, declared_type: Column) -> Column:
        can_widen = (json_type == json_text.INTEGER) & declared_type.eqNullSafe(
            json_text.NUMBER
        )
        return json_type.eqNullSafe(declared_type) | can_widen

    def extract_field(name: str, data_type: str) -> Column:
        value = try_variant_get(col("_members")[name], "$", data_type)
        return when(is_compatible(col("_kinds")[name], lit(data_type)), value)

    invalid_fields = map_filter(
        "_kinds",
        lambda name, json_type: (json_type != json_text.NULL)
        & ~is_compatible(json_type, declared_types[name]),
    )
    return (
        json_text.with_members(lines, "line_text", "_members")
        .withColumn(
            "_kinds",
            transform_values("_members", lambda _, value: json_text.kind(value)),
        )
        .withColumns(
            {
                **{
                    name: extract_field(name, data_type)
                    for name, data_type in EVENT_SCHEMA.items()
                },
                "is_blank": coalesce(trim("line_text") == "", lit(True)),
                "is_corrupt": col("_members").isNull(),
                "misfits": sort_array(map_keys(invalid_fields)),
            }
        )
        .drop("_members", "_kinds")
    )


def parse_with_rescue(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming input into one row per non-blank line. Invalid lines keep their raw text for repair."""
    has_invalid_fields = size("misfits") > 0
    status = (
        when(col("is_corrupt"), "corrupt")
        .when(has_invalid_fields, "rescued")
        .otherwise("ok")
    )
    return (
        parse_and_validate_lines(lines)
        .filter(~col("is_blank"))
        .select(
            "arrival_no",
            *EVENT_SCHEMA,
            status.alias("status"),
            when(has_invalid_fields, array_join("misfits", ",")).alias(
                "rescued_fields"
            ),
            when(status != "ok", col("line_text")).alias("raw_line"),
        )
    )


def start_rescue_ingest(
    lake: Lake, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of lines to the bronze table, including those that are corrupt or violate the schema."""
    return runner.start(
        parse_with_rescue(lines), lake.table(RESCUED_EVENTS), every=every
    )


def enforce_schema(
    lake: Lake, lines: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Append files whose lines all match the schema, quarantine the rest, and return a per-file report."""
    is_non_blank = ~col("is_blank")
    violations = {
        "corrupt_lines": is_non_blank & col("is_corrupt"),
        "mistyped_lines": exists("misfits", lambda name: name.isin(*EVENT_SCHEMA)),
        "unknown_field_lines": exists(
            "misfits", lambda name: ~name.isin(*EVENT_SCHEMA)
        ),
    }
    with cached(parse_and_validate_lines(lines)) as parsed_lines:
        file_stats = parsed_lines.groupBy("source_file").agg(
            count_if(is_non_blank).alias("line_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        file_stats = stash(
            file_stats.withColumn("accepted", greatest(*violations) == 0)
        )
        flagged_lines = join_dimension(
            parsed_lines, file_stats.select("source_file", "accepted"), ["source_file"]
        )
        accepted_lines = flagged_lines.filter(col("accepted") & is_non_blank).select(
            "arrival_no", "source_file", *EVENT_SCHEMA
        )
        lake.table(REJECTED_LINES).append(
            flagged_lines.filter(~col("accepted")).select(*lines.columns), batch
        )
        lake.table(ENFORCED_EVENTS).append(accepted_lines, batch)
    written_counts = (
        lake.read(ENFORCED_EVENTS)
        .groupBy("source_file")
        .agg(count("*").alias("rows_written"))
    )
    return file_stats.join(written_counts, "source_file", "left").fillna(
        {"rows_written": 0}
    )


def json_rescue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived partner lines without losing corrupt lines, mistyped values or unknown fields."""
    lake = Lake.scratch(spark)
    start_rescue_ingest(
        lake, Archive(spark, data_dir).stream(EVENT_JSON_LINES)
    ).awaitTermination()
    return lake.read(RESCUED_EVENTS)


def schema_enforcement_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each archived partner file as a whole, and report its violation counts."""
    return enforce_schema(
        Lake.scratch(spark), Archive(spark, data_dir).read(EVENT_JSON_LINES)
    )
