"""Strict JSON parsing using Spark's VARIANT type, which preserves each value's JSON type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    reverse,
    schema_of_variant,
    size,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from smeltlake.functions.reuse import with_pushdown_barrier, let

MEMBERS_TYPE = "map<string,variant>"
STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_complaint",
}

# Matches nested values, floating-point numbers and very long integers. May give false positives inside strings.
NEEDS_VARIANT_PATTERN = r'"\s*+:\s*+(?:[\[{]|-?\d++[.eE]|-?\d{19})'

# JSON value types, named after the corresponding Spark types.
NULL = "null"
TEXT = "string"
INTEGER = "bigint"
NUMBER = "double"
BOOLEAN = "boolean"
OBJECT = "struct"
ARRAY = "array"

KIND_BY_VARIANT_TYPE = {
    "VOID": NULL,
    "STRING": TEXT,
    "BIGINT": INTEGER,
    "DECIMAL": NUMBER,
    "DOUBLE": NUMBER,
    "BOOLEAN": BOOLEAN,
    "OBJECT": OBJECT,
    "ARRAY": ARRAY,
}


def parse_strict_map(text: Column | str, map_type: str = MEMBERS_TYPE) -> Column:
    """Parse JSON into a map, returning null unless the input is exactly one well-formed object.

    Spark's parsers ignore trailing content after the first value. To detect it, the input is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed as the
    second element only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def extract_if_valid(pair: Column) -> Column:
        sentinel_matches = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(pair, "$[0]", map_type))

    return let(parsed, extract_if_valid)


def parse_string_map(text: Column) -> Column:
    """Parse JSON like `parse_strict_map`, but return the values as strings.

    `from_json` is faster than VARIANT, but rounds long numbers and keeps duplicate keys. It is used
    for objects that it parses losslessly and without errors; all others fall back to VARIANT.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"_pair":['), text, lit(',{"_end":"'), sentinel, lit('"}]}'))
    parsed = from_json(
        wrapped, "_pair array<map<string,string>>, _complaint string", STANDARD_JSON
    )

    def extract_if_valid(result: Column) -> Column:
        payload = get(result["_pair"], 0)
        is_well_formed = result["_complaint"].isNull() & (
            get(result["_pair"], 1)["_end"] == sentinel
        )
        return when(
            is_well_formed & (size(array_distinct(map_keys(payload))) == size(payload)),
            payload,
        )

    fast_path = when(~text.rlike(NEEDS_VARIANT_PATTERN), let(parsed, extract_if_valid))
    return coalesce(fast_path, parse_strict_map(text, "map<string,string>"))


def parse_strict_struct(text: Column | str, schema: str) -> Column:
    """Parse JSON like `from_json`, but return null unless the input is exactly one well-formed object.

    `from_json` flags both type mismatches and syntax errors as corrupt records, and returns partial
    results for both. Only the few flagged records are parsed again to distinguish the two cases.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"_pair":['), text, lit(',{"_end":'), sentinel.cast("string"), lit("}]}")
    )
    parsed = from_json(
        wrapped,
        f"_pair array<struct<{schema}, _end bigint>>, _complaint string",
        STANDARD_JSON,
    )

    def extract_if_valid(result: Column) -> Column:
        sentinel_matches = get(result["_pair"], 1)["_end"] == sentinel
        is_well_formed = (
            result["_complaint"].isNull() | parse_strict_map(text).isNotNull()
        )
        return when(
            sentinel_matches & is_well_formed,
            get(result["_pair"], 0).dropFields("_end"),
        )

    return let(parsed, extract_if_valid)


def deduplicate_map_keys(map_col: Column) -> Column:
    """Deduplicate the keys of a map parsed by `from_json`, keeping the last value for each key."""
    keys = map_keys(map_col)
    entries = reverse(map_entries(map_col))
    unique_entries = F.filter(
        entries,
        lambda entry, index: array_position(entries.key, entry.key) == index + 1,
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(reverse(unique_entries))).otherwise(
        map_col
    )


def with_members(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add a map column by parsing `json_col` with `parse_strict_map`."""
    return df.withColumn(output_col, with_pushdown_barrier(parse_strict_map(json_col)))


def members(value: Column) -> Column:
    """Convert a variant to a map keyed by exact field name, or return null if it is not an object."""
    return try_variant_get(value, "$", MEMBERS_TYPE)


def kind(value: Column) -> Column:
    """Return a variant's JSON value type. Integers must have no fraction or exponent and fit in 64 bits."""
    type_map = map_from_arrays(
        lit(list(KIND_BY_VARIANT_TYPE)), lit(list(KIND_BY_VARIANT_TYPE.values()))
    )
    return type_map[
        substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)
    ]


def has_value(value: Column) -> Column:
    """Return whether a field is present and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)
