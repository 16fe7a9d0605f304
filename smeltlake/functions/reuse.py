"""Helpers that prevent the optimizer from inlining an expensive expression at every reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a column in a generator to block predicate pushdown, so downstream filters do not recompute it."""
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, which may reference it multiple times."""
    return transform(array(value), func)[0]
