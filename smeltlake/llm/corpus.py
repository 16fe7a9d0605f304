"""Corpus table helpers and input conventions shared by all corpus operators.

Every operator reads its input through `documents`, so edge cases are handled consistently:

- Rows with a null `doc_id` are dropped.
- Rows are deduplicated by `doc_id`. If duplicates differ, the one whose text sorts last is kept.
- Null text is treated as an empty string.
- Columns that an operator doesn't need are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    length,
    lit,
    lower,
    map_from_arrays,
    max_by,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from smeltlake.operators.skew import MAX_HOT_KEYS
from smeltlake.session import apply_defaults

# In Spark regular expressions, whitespace means the space character and ASCII codes 9 to 13.
WHITESPACE_TOKEN_PATTERN = r"\S+"
# All non-alphanumeric ASCII characters, listed individually because Java uses a lookup table for
# single characters but tests ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
PLAIN_WORD_PATTERN = f"[^{SEPARATORS}]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NUM_HASH_BUCKETS = 2**40
MAX_BROADCAST_IDS = 4_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null `text` and the requested columns."""
    text = coalesce(col("text"), lit("")).alias("text")
    return deduplicate_by_id(df.select(col("doc_id").cast("long"), text, *columns))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping all columns. Text is shuffled only if duplicates exist."""
    apply_defaults(df.sparkSession)
    valid_docs = df.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    canonical_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return valid_docs.groupBy("doc_id").agg(canonical_row.alias("row")).select("row.*")


def exclude_documents(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents against the materialized `excluded` table on `doc_id`, keeping all columns.

    Small ID sets are broadcast to avoid shuffling text. Larger ones use a shuffle join.
    """
    ids = excluded.select("doc_id")
    filtered = deduplicate_by_id(df).join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", "anti"
    )
    return filtered.select(*(col(f"`{name}`") for name in df.columns))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )


def words(text: Column | str, pattern: str) -> Column:
    """Extract all matches of a word pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a document belongs to `fold`, based on the CRC-32 of its ID cast to a string."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def bounded_sample(df: DataFrame, group: Column, limit: int) -> DataFrame:
    """Sample up to `limit` rows per group by lowest `doc_id` hash, independent of partitioning.

    Large groups are first downsampled by hash to about twice the limit, so no task has to rank one in full.
    """
    key = xxhash64(group)
    bucket = pmod(xxhash64("doc_id"), lit(NUM_HASH_BUCKETS))
    target_size = 2 * limit + 50
    hot_groups = (
        df.groupBy(key)
        .count()
        .filter(col("count") > target_size)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    keys = lit([row[0] for row in hot_groups])
    fractions = lit([target_size / row[1] for row in hot_groups])
    fraction = map_from_arrays(
        keys.cast("array<long>"), fractions.cast("array<double>")
    )[key]
    downsampled = df.filter(bucket < coalesce(fraction, lit(1.0)) * NUM_HASH_BUCKETS)
    row_number = F.row_number().over(
        Window.partitionBy(group).orderBy(bucket, "doc_id")
    )
    return (
        downsampled.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )
