"""Row-level differences between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of changed rows, with the non-key columns in `old` and `new` structs.

    Keys must be unique in each snapshot. A struct is null if the row is missing. Comparisons are null-safe.
    """
    key = struct(*keys).alias("key")
    values = struct(*(name for name in new_df.columns if name not in keys))
    joined_df = old_df.select(key, values.alias("old")).join(
        new_df.select(key, values.alias("new")), "key", "full"
    )
    return joined_df.filter(~col("old").eqNullSafe(col("new"))).select(
        "key.*", "old", "new"
    )


def change_feed(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the change data feed between two snapshots.

    `change_type` is `insert`, `delete`, or the pair `update_preimage` and `update_postimage`.
    """

    def build_image(change_type: str, image_col: str) -> Column:
        return struct(
            lit(change_type).alias("change_type"), col(image_col).alias("image")
        )

    images = (
        when(col("old").isNull(), array(build_image("insert", "new")))
        .when(col("new").isNull(), array(build_image("delete", "old")))
        .otherwise(
            array(
                build_image("update_preimage", "old"),
                build_image("update_postimage", "new"),
            )
        )
    )
    return (
        diff_snapshots(old_df, new_df, keys)
        .select(*keys, inline(images))
        .select(*keys, "change_type", "image.*")
    )
