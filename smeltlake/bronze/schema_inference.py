"""Infer schemas from every record of a feed, and store them for later runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    first,
    flatten,
    inline,
    lit,
    map_entries,
    monotonically_increasing_id,
    nullif,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
    zeroifnull,
)

from smeltlake.bronze.csv_exports import split_files, split_records
from smeltlake.functions import casts, json_text
from smeltlake.session import union_all
from smeltlake.sources.archive import Archive
from smeltlake.sources.feeds import CRM_CSV_FILES, EVENT_JSON_LINES
from smeltlake.storage.lake import Dataset, Lake
from smeltlake.storage.scratch import stash

PARTNER_SCHEMA = Dataset(
    "schemas",
    "partner_events",
    "The fields and types found in the partner's JSON lines.",
)
BRANCH_SCHEMA = Dataset(
    "schemas", "branch_customers", "The columns and types found in the branch exports."
)


def load_or_infer_schema(
    lake: Lake, dataset: Dataset, infer_schema: Callable[[], DataFrame]
) -> DataFrame:
    """Load the schema stored in `dataset`, or infer and store it. Only the first run scans the source data."""
    return (
        lake.read(dataset)
        if lake.table(dataset).exists()
        else lake.publish(dataset, infer_schema())
    )


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Return the inferred type and non-null count of each field in the well-formed JSON objects.

    The input is scanned once and reduced to one sample per distinct structure. Nested objects are
    then traversed breadth-first, descending only into fields whose non-null values are all objects.
    """
    objects = _sample_distinct_structures(lines).withColumn(
        "parent", array().cast("array<string>")
    )
    struct_paths = None
    levels = []
    path = array_append("parent", col("name")).alias("parent")
    while struct_paths is None or not struct_paths.isEmpty():
        current_objects = (
            objects
            if struct_paths is None
            else objects.join(struct_paths, "parent", "semi")
        )
        values = current_objects.select(
            "parent", "shape", "line_count", explode("members").alias("name", "value")
        )
        json_type = nullif(json_text.kind(col("value")), lit(json_text.NULL)).alias(
            "kind"
        )
        levels.append(stash(values.select(path, "shape", "line_count", json_type)))
        is_struct = bool_and(col("kind") == json_text.OBJECT).alias("is_struct")
        struct_paths = (
            levels[-1]
            .groupBy("parent")
            .agg(is_struct)
            .filter("is_struct")
            .select("parent")
        )
        objects = values.select(
            path,
            "shape",
            "line_count",
            json_text.members(col("value")).alias("members"),
        )
    return _infer_field_types(
        union_all(levels).withColumn("field_path", concat_ws(".", "parent"))
    )


def _sample_distinct_structures(lines: DataFrame) -> DataFrame:
    parsed = json_text.with_members(
        lines.select("line_text"), "line_text", "members"
    ).dropna(subset="members")
    structure = sort_array(
        map_entries(
            transform_values("members", lambda _, value: schema_of_variant(value))
        )
    )
    samples = parsed.groupBy(structure).agg(
        first("line_text").alias("line_text"), count("*").alias("line_count")
    )
    samples = stash(
        samples.select(
            "line_text", "line_count", monotonically_increasing_id().alias("shape")
        )
    )
    return json_text.with_members(samples, "line_text", "members")


def _infer_field_types(observed_types: DataFrame) -> DataFrame:
    """Resolve the observed JSON types to a single type per field path.

    A dotted field name and a nested field can have the same path. They are treated as one field,
    and each line is counted once.
    """
    types_by_structure = observed_types.groupBy(
        "field_path", "shape", "line_count"
    ).agg(collect_set("kind").alias("kinds"))
    fields = types_by_structure.groupBy("field_path").agg(
        sort_array(array_distinct(flatten(collect_set("kinds")))).alias("kinds"),
        F.sum(when(size("kinds") > 0, col("line_count")).otherwise(0)).alias(
            "value_count"
        ),
    )
    inferred_type = (
        when(size("kinds") == 1, col("kinds")[0])
        .when(
            col("kinds") == lit([json_text.INTEGER, json_text.NUMBER]), json_text.NUMBER
        )
        .otherwise(json_text.TEXT)
    )
    return fields.select(
        "field_path", inferred_type.alias("inferred_type"), "value_count"
    )


def infer_csv_schema(files: DataFrame) -> DataFrame:
    """Return one row per distinct header column, with the narrowest type that fits all its non-empty values."""
    value = col("value")
    type_checks = {
        "bigint": casts.matches(value, casts.INTEGER_FORMAT)
        & value.try_cast("bigint").isNotNull(),
        "double": casts.matches(value, casts.DECIMAL_FORMAT),
        "boolean": casts.matches(value, "(?i)true|false"),
        "date": casts.matches(value, casts.DATE_FORMAT)
        & value.try_cast("date").isNotNull(),
    }

    def with_first_position(name: Column) -> Column:
        return struct(
            name.alias("column_name"),
            array_position("header", name).cast("int").alias("position"),
        )

    parsed_files = split_files(files).withColumn(
        "columns", transform(array_distinct("header"), with_first_position)
    )
    file_counts = (
        parsed_files.select(inline("columns"))
        .groupBy("column_name")
        .agg(count("*").alias("file_count"))
    )
    cells = (
        split_records(parsed_files)
        .filter(~col("is_malformed"))
        .select("fields", inline("columns"))
    )
    column_stats = (
        cells.select(
            "column_name", element_at("fields", col("position")).alias("value")
        )
        .filter(value != "")
        .groupBy("column_name")
        .agg(
            count("*").alias("value_count"),
            *(bool_and(check).alias(name) for name, check in type_checks.items()),
        )
    )
    narrowest_type = coalesce(
        *(when(col(name), name) for name in type_checks), lit("string")
    )
    return file_counts.join(column_stats, "column_name", "left").select(
        "column_name",
        narrowest_type.alias("inferred_type"),
        "file_count",
        zeroifnull("value_count").alias("value_count"),
    )


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the schema of the archived partner lines."""
    lines = Archive(spark, data_dir).read(EVENT_JSON_LINES)
    return load_or_infer_schema(
        Lake.scratch(spark), PARTNER_SCHEMA, lambda: infer_json_schema(lines)
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the column types of the archived branch exports."""
    files = Archive(spark, data_dir).read(CRM_CSV_FILES)
    return load_or_infer_schema(
        Lake.scratch(spark), BRANCH_SCHEMA, lambda: infer_csv_schema(files)
    )
