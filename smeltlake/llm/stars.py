"""Connected components of a document graph, computed by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbour lists are
never collected: each step computes the minimum neighbour with a partial aggregation and joins it back,
salting hot keys. A single component can therefore contain any fraction of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from smeltlake.llm.runtime import materialize, materialize_result
from smeltlake.operators.skew import HotKeys, get_hot_key_threshold, join_dimension


def find_components(links: DataFrame) -> DataFrame:
    """Map each linked `doc_id` to its `component_id`, the smallest reachable id. That root id gets no row of its own.

    Args:
        links: Two columns holding the endpoints of each edge, in either order.
    """

    def build() -> DataFrame:
        endpoints = links.select(
            greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
        )
        edges = materialize(endpoints.filter(col("high") != col("low")).distinct())
        while max_degree := _max_degree_unless_converged(edges):
            hot_keys = (
                None
                if max_degree >= get_hot_key_threshold(links.sparkSession)
                else HotKeys(())
            )
            edges = materialize(
                _small_star(materialize(_large_star(edges, hot_keys)), hot_keys)
            )
        return edges.toDF("doc_id", "component_id")

    return materialize_result(links.sparkSession, build)


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_dimension(
        edges, _min_neighbours(edges, "low"), ["low"], "left", hot_keys
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(
        edges, _min_neighbours(edges, "high"), ["high"], "inner", hot_keys
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _max_degree_unless_converged(edges: DataFrame) -> int | None:
    """Return the maximum node degree, used to decide whether to check for hot keys, or None if converged.

    The graph has converged once every node with a smaller neighbour has no other neighbours.
    """
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    not_converged = bool_or((col("is_high") == 1) & (col("degree") > 1))
    return nodes.agg(when(not_converged, F.max("degree"))).first()[0]
