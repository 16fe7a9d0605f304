"""Order totals as signed ledger entries, so an order's contribution can be retracted exactly.

Each sum has a matching non-null count to distinguish an empty sum from a sum of zero.
Balances are grouped by magnitude `band`; there is only one band unless an amount is an extreme outlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from smeltlake.functions import money
from smeltlake.silver.orders import with_revenue

BALANCE_COLUMNS = ("orders", "quantities", "quantity_sum", "amounts", "amount_sum")


def explode_version_boundaries(start: Column, end: Column, output_col: str) -> Column:
    """Generate two rows per version: its start with `sign` 1, and its end with `sign` -1."""
    bounds = ((start, 1), (end, -1))
    return inline(
        array(
            *(
                struct(bound.alias(output_col), lit(sign).alias("sign"))
                for bound, sign in bounds
            )
        )
    )


def build_entries(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one signed ledger entry per order. A `sign` of -1 retracts the order from the balances."""
    sign, (band, amount) = col("sign"), money.to_band(col("revenue"))
    return with_revenue(orders).select(
        *keys,
        band.alias("band"),
        sign.alias("orders"),
        when(col("quantity").isNotNull(), sign).alias("quantities"),
        (sign * col("quantity").cast("decimal(28,0)")).alias("quantity_sum"),
        when(col("revenue.excess").isNotNull(), sign).alias("amounts"),
        (amount * sign.cast("decimal(1,0)")).alias("amount_sum"),
    )


def aggregate_balances(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum entries by key and band. The resulting balances can be re-aggregated as entries."""
    return entries.groupBy(*keys, "band").agg(
        *(F.sum(name).alias(name) for name in BALANCE_COLUMNS)
    )


def summarize_balances(
    balances: DataFrame, keys: Sequence[str], revenue_col: str
) -> DataFrame:
    """Return `order_count`, `units`, revenue and up to 134 `balances` for each key that still has orders."""

    def sum_non_empty(count_col: str, value: Column) -> Column:
        return F.sum(when(col(count_col) > 0, value))

    return (
        balances.filter(col("orders") > 0)
        .groupBy(*keys)
        .agg(
            F.sum("orders").alias("order_count"),
            sum_non_empty("quantities", col("quantity_sum"))
            .try_cast("bigint")
            .alias("units"),
            sum_non_empty(
                "amounts", money.from_band(col("band"), col("amount_sum"))
            ).alias(revenue_col),
            sort_array(collect_list(struct("band", *BALANCE_COLUMNS))).alias(
                "balances"
            ),
        )
    )
