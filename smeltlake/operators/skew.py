"""Detect hot keys and mitigate join skew with salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType

HOT_KEY_ROWS_SETTING = "spark.smeltlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Any key outside the 4096 most frequent holds under 1/4096 of the rows, so it needs no splitting.
MAX_HOT_KEYS = 4096
SAMPLED_ROWS_PER_HOT_KEY = 50
MIN_SALTS = 64
MAX_BROADCAST_BYTES = 10 * 1024 * 1024
MAX_BROADCAST_ROWS = 200_000
SEED = 42


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot keys and their estimated combined row count.

    `all_rows` estimates the row count across all keys; it is 0 if that is below the hot key threshold.
    These estimates only affect partitioning, never query results.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    row_count: int = 0
    all_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def flag(self) -> Column:
        """Whether a row has a hot key."""
        return expr(f"{_key_hash(self.keys)} IN ({', '.join(map(str, self.hashes))})")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate the hot keys from a small sample of the key columns.

    This triggers a Spark job. To avoid computing an expensive lineage, pass a cheaper DataFrame with
    the same keys, such as the upstream source table.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    hashes_df = (
        df.select(*keys)
        .sample(fraction, SEED)
        .select(expr(_key_hash(keys)).alias("hash"))
    )
    counts_df = (
        hashes_df.rollup("hash").count().filter(col("count") >= threshold * fraction)
    )
    sample_counts = dict(
        counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    total_rows = round(sample_counts.pop(None, 0) / fraction)
    return HotKeys(
        tuple(keys),
        tuple(sample_counts),
        round(sum(sample_counts.values()) / fraction),
        total_rows,
    )


def join_dimension(
    facts_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key, salting hot keys to spread them across partitions.

    No broadcast hint is set: Spark broadcasts the dimension automatically if it is small enough.
    The salt is derived from a row's values and its input partition ID, so duplicate rows are spread
    too, and a retried task assigns every row to the same partition.
    """
    hot = find_hot_keys(facts_df, keys) if hot is None else hot
    if not hot:
        return facts_df.join(dim_df, list(keys), how)
    num_salts = max(
        MIN_SALTS, int(facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    hashable_cols = [
        field.name
        for field in facts_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    fact_salt = when(
        hot.flag, pmod(F.hash(spark_partition_id(), *hashable_cols), lit(num_salts))
    ).otherwise(0)
    dim_salts = explode(sequence(lit(0), when(hot.flag, num_salts - 1).otherwise(0)))
    salted_df = facts_df.withColumn("_salt", fact_salt)
    return salted_df.join(
        dim_df.withColumn("_salt", dim_salts), [*keys, "_salt"], how
    ).drop("_salt")


def join_stored_dimension(
    facts_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `join_dimension`, but broadcast a materialised dimension that is within the byte and row limits."""
    size_in_bytes = int(
        dim_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if size_in_bytes <= MAX_BROADCAST_BYTES and dim_df.count() <= MAX_BROADCAST_ROWS:
        return facts_df.join(broadcast(dim_df), list(keys), how)
    return join_dimension(facts_df, dim_df, keys, how)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"
