"""Exact and approximate profiles of all columns of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    StringType,
    StructField,
    TimestampType,
)

from smeltlake.functions import utc

# 2^14 registers give a standard error of 0.8%, and near-exact counts at low cardinality.
SKETCH_BITS = 14
DIGEST_BYTES = 32


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def approximate_profile(rows: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column. Only sketches are shuffled."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(col(name))).alias("approx_distinct"),
        )
        for name in rows.columns
    ]
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def exact_profile(rows: DataFrame) -> DataFrame:
    """Compute each column's exact row, null and distinct counts, and its min and max as strings.

    Null counts, min and max come from one partial aggregation. Only distinct values are shuffled, and
    long values are replaced by their SHA-256 digest. Nested values are compared as JSON.
    """
    values = {
        field.name: (
            col(field.name)
            if isinstance(field.dataType, AtomicType)
            else to_json(field.name)
        )
        for field in rows.schema
    }

    def summarise_column(field: StructField) -> Column:
        value = values[field.name]
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            try_divide(count_if(value.isNull()), count("*")).alias("null_rate"),
            _as_text(F.min(value), _atomic_type(field)).alias("min_value"),
            _as_text(F.max(value), _atomic_type(field)).alias("max_value"),
        )

    def to_distinct_key(field: StructField) -> Column:
        value = values[field.name]
        text = (
            unix_micros(value) if isinstance(field.dataType, TimestampType) else value
        ).cast("string")
        return when(octet_length(text) < DIGEST_BYTES, text.cast("binary")).otherwise(
            unhex(sha2(text, 256))
        )

    stats_df = rows.agg(
        array(*map(summarise_column, rows.schema)).alias("columns")
    ).select(inline("columns"))
    distinct_df = rows.select(
        posexplode(array(*map(to_distinct_key, rows.schema))).alias("position", "key")
    ).distinct()
    column_name = lit(rows.columns)[col("position")].alias("column_name")
    counts_df = distinct_df.groupBy(column_name).agg(
        count("key").alias("distinct_count")
    )
    profiles_df = stats_df.join(counts_df, "column_name", "left").fillna(
        {"distinct_count": 0}
    )
    return profiles_df.select(
        *stats_df.columns[:4], "distinct_count", "min_value", "max_value"
    )


def _atomic_type(field: StructField) -> DataType:
    return field.dataType if isinstance(field.dataType, AtomicType) else StringType()


def _as_text(value: Column, data_type: DataType) -> Column:
    return (
        utc.format_timestamp(value)
        if isinstance(data_type, TimestampType)
        else value.cast("string")
    )
