"""Deterministic train/test splits and fold assignment that preserve class balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

from smeltlake.operators import running

TEST_FRACTION = 0.2
N_FOLDS = 5
SEED = 42
TRAIN, TEST = "train", "test"


def stratified_split(
    df: DataFrame,
    label_col: str,
    id_col: str,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add `split_name`, and a 1-based `fold_no` for training rows.

    Within each label, rows are ordered by a seeded hash of their id and assigned by row number. Split and
    fold sizes are therefore accurate to within one row, and independent of input order and partitioning.
    """
    order_by = [f"xxhash64({seed}, {id_col})", id_col]
    numbered_df = running.scan(
        df,
        [label_col],
        order_by,
        {"_turn": running.total(lit(1), running.THROUGH_CURRENT_ROW)},
    )
    row_number = col("_turn")

    def count_test_rows(row_count: Column) -> Column:
        return floor(row_count * test_fraction + 0.5)

    is_test = count_test_rows(row_number) > count_test_rows(row_number - 1)
    fold_no = (
        pmod(row_number - count_test_rows(row_number) - 1, lit(num_folds)).cast("int")
        + 1
    )
    split_columns = {
        "split_name": when(is_test, TEST).otherwise(TRAIN),
        "fold_no": when(~is_test, fold_no),
    }
    return numbered_df.withColumns(split_columns).drop("_turn")


def hash_split(
    id_col: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign `train` or `test` by a seeded hash of the id alone, so assignments are stable as the table grows."""
    uniform = xxhash64(lit(seed), id_col) / 2.0**64 + 0.5
    return when(uniform < test_fraction, TEST).otherwise(TRAIN)


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split_name") == split_name)
