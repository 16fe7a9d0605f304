"""Deduplicate rows by key.

Spark optimises `row_number() = 1` into a window group limit that runs both before and after the
shuffle. Each map task therefore emits one row per key, regardless of the number of duplicates.
Unlike aggregating over a struct, this also preserves column pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from smeltlake.storage.scratch import stash

# Maximum number of 64-bit words (one per row) in the duplicate-key bitmap, regardless of input size.
MAX_DUPLICATE_MARKERS = 1 << 19


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the SQL expressions in `order`. Nulls sort lowest."""
    return _top_row_per_key(
        rows, keys, [F.expr(expr).asc_nulls_first() for expr in order]
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by the SQL expressions in `order`. Nulls sort lowest."""
    return _top_row_per_key(
        rows, keys, [F.expr(expr).desc_nulls_last() for expr in order]
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into guaranteed-unique keys and possible duplicates. Only the latter need a shuffle to deduplicate.

    Only key hashes are shuffled here, and each duplicate hash sets a bit in a bitmap of bounded size.
    A collision marks a unique key as a possible duplicate, which does not affect correctness.
    The input is read three times, so it should be materialised.
    """
    key_hash = xxhash64(*keys)
    duplicate_hash = col("hash")

    def word_index(hash_col: Column) -> Column:
        return pmod(shiftright(hash_col, 6), lit(MAX_DUPLICATE_MARKERS))

    def bit_mask(hash_col: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(hash_col, lit(64)).cast("int")
        )

    duplicates_df = rows.groupBy(key_hash.alias("hash")).count().filter("count > 1")
    bitmap_df = stash(
        duplicates_df.groupBy(word_index(duplicate_hash).alias("_slot")).agg(
            bit_or(bit_mask(duplicate_hash)).alias("_bits")
        )
    )
    joined_df = rows.join(
        broadcast(bitmap_df), word_index(key_hash) == col("_slot"), "left"
    )
    is_unique = zeroifnull("_bits").bitwiseAND(bit_mask(key_hash)) == 0
    return tuple(
        joined_df.filter(condition).drop("_slot", "_bits")
        for condition in (is_unique, ~is_unique)
    )


def _top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )
