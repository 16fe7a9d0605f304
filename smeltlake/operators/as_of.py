"""Point-in-time lookups without a range join."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from smeltlake.operators import running
from smeltlake.operators.skew import HotKeys


def as_of_join(
    facts_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    measures: Mapping[str, Callable[[str, running.Frame], running.RunningAggregate]],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Enrich each fact with the accumulated updates for its key as of the fact's timestamp.

    Facts and updates are unioned and sorted by time per key, so the work is linear, whereas a range
    join would pair every fact of a hot key with every update. Null keys and timestamps never match.

    Args:
        time_col: The timestamp column on both sides. Updates at exactly a fact's timestamp are included.
        id_col: A unique row identifier, so that many rows with the same timestamp can be split
            across tasks. Updates only need it if a key can have many updates at one timestamp.
        measures: The running aggregate for each column of `updates_df`, such as `running.total` or
            `running.nearest`.
    """
    valid_updates_df = updates_df.dropna(subset=[*keys, time_col]).withColumn(
        "_is_fact", lit(False)
    )
    timeline_df = facts_df.withColumn("_is_fact", lit(True)).unionByName(
        valid_updates_df, allowMissingColumns=True
    )
    aggregates = {
        name: agg_fn(name, running.THROUGH_CURRENT_ROW)
        for name, agg_fn in measures.items()
    }
    return (
        running.scan(
            timeline_df, keys, [time_col, "_is_fact", id_col], aggregates, hot_keys
        )
        .filter("_is_fact")
        .drop("_is_fact")
    )
