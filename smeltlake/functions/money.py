"""Exact monetary arithmetic, independent of summation order and executor count.

An amount is a struct with two fields. `exact` is a decimal with scale 18, parsed from the price string.
`excess` is a double that is zero unless the decimal cannot represent the amount: it is a trillion or
more, its quantity has over seven digits, or its price needs more than 18 decimal places. Outliers
therefore neither fail a job nor get dropped from a total. Both fields are null for a missing amount.
Totals are cast to double only when published, so rounding errors do not affect thresholds or ties.

Floating-point addition is not reversible, so ledgers store amounts in the form returned by `to_band`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

# Their product has exactly Spark's maximum precision of 38, and a sum of amounts has eight digits of headroom.
AMOUNT_TYPE = "decimal(30,18)"
QUANTITY_TYPE = "decimal(7,0)"
LEAST_PRICE, PRICE_LIMIT = 1e-18, 1e12

# Each band covers 16 binary orders of magnitude. Positive and negative infinity each have a dedicated band.
BAND_BITS = 16
LOWEST_BAND, HIGHEST_BAND = -67, 63
INFINITE_BAND = 1000

# Subtraction needs one extra digit of precision. With a wider type, Spark would reduce the scale to fit it.
SUBTRACTION_TYPE = "decimal(37,18)"


def from_parts(exact: Column, excess: Column) -> Column:
    """Build an amount struct from its `exact` and `excess` fields."""
    return struct(exact.alias("exact"), excess.alias("excess"))


def multiply_price(quantity: Column, raw_price: Column, price: Column) -> Column:
    """Return the amount for an integer quantity at a price, given both in raw form and as a double."""
    decimal_price = when(
        F.abs(price).between(LEAST_PRICE, PRICE_LIMIT), raw_price.try_cast(AMOUNT_TYPE)
    )
    product = (decimal_price * quantity.try_cast(QUANTITY_TYPE)).try_cast(AMOUNT_TYPE)
    exact = when(decimal_price.cast("double") == price, product)
    approx = nanvl(price * quantity, lit(0.0))
    zero_or_null = when(approx.isNotNull(), lit(0).cast(AMOUNT_TYPE))
    return from_parts(
        coalesce(exact, zero_or_null), when(exact.isNull(), approx).otherwise(0.0)
    )


def from_double(value: Column) -> Column:
    """Convert a published double back to an amount struct."""
    return multiply_price(lit(1), value, value)


def to_double(amount: Column) -> Column:
    """Convert an amount struct to a double."""
    return amount["exact"].cast("double") + amount["excess"]


def zero_if_null(amount: Column) -> Column:
    """Replace a null amount with zero."""
    return from_parts(zeroifnull(amount["exact"]), zeroifnull(amount["excess"]))


def difference(new: Column, old: Column) -> Column:
    """Return `new - old` as a double, rounding only after the subtraction."""
    exact = new["exact"].try_cast(SUBTRACTION_TYPE) - old["exact"].try_cast(
        SUBTRACTION_TYPE
    )
    excess = when(
        new["excess"] != old["excess"], new["excess"] - old["excess"]
    ).otherwise(0.0)
    return coalesce(exact.cast("double") + excess, to_double(new) - to_double(old))


def to_band(amount: Column) -> tuple[Column, Column]:
    """Split one order's amount into a magnitude band (null if exact) and a decimal in that band's unit.

    Amounts add and cancel exactly within a band, and a large sum in one band causes no precision loss in another.
    """
    excess = amount["excess"]
    is_infinite = F.abs(excess) == math.inf
    magnitude = floor(log2(F.abs(excess)) / BAND_BITS)
    finite_band = greatest(lit(LOWEST_BAND), least(lit(HIGHEST_BAND), magnitude))
    band = (
        when(is_infinite, signum(excess) * INFINITE_BAND)
        .when(excess != 0, finite_band)
        .cast("int")
    )
    units = when(is_infinite, 1.0).otherwise(excess / F.pow(2, BAND_BITS * finite_band))
    return band, when(excess != 0, units.cast(AMOUNT_TYPE)).otherwise(amount["exact"])


def from_band(band: Column, units: Column) -> Column:
    """Convert a sum expressed in a band's unit to a double."""
    scale = when(F.abs(band) == INFINITE_BAND, band * math.inf).otherwise(
        F.pow(2, BAND_BITS * zeroifnull(band))
    )
    return when(units == 0, 0.0).otherwise(units.cast("double") * scale)


def sum_amounts(amount: Column) -> Column:
    """Aggregate function: return the sum as an amount struct, for further aggregation or ranking."""
    return from_parts(F.sum(amount["exact"]), F.sum(amount["excess"]))


def total(amount: Column) -> Column:
    """Aggregate function: return the sum as a double, or null if there are no amounts."""
    return to_double(sum_amounts(amount))


def count(amount: Column) -> Column:
    """Aggregate function: return the number of non-null amounts."""
    return F.count(amount["excess"])


def mean(amount: Column) -> Column:
    """Aggregate function: return the mean as a double, or null if there are no amounts."""
    return try_divide(total(amount), count(amount))
