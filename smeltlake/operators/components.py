"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of edges never grows, and the number of iterations is polylogarithmic even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from smeltlake.operators import running
from smeltlake.operators.skew import HotKeys, find_hot_keys
from smeltlake.storage.scratch import repeat_until


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Roots have no row of their own.

    Args:
        edges_df: An undirected edge list with one column for each of the two endpoints.
    """
    endpoint_cols = edges_df.columns
    links = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    return repeat_until(
        links.filter(col("node") != col("root")).distinct(),
        _run_star_iteration,
        _has_converged,
    )


def _run_star_iteration(links: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(_symmetrize_edges(links), ["node"])
    return _small_star(_large_star(links, hot_keys), hot_keys)


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.unionByName(
        links.select(col("root").alias("node"), col("node").alias("root"))
    )


def _with_min_neighbour(links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    return running.scan(
        links,
        ["node"],
        ["root"],
        {"least": running.least("root", running.THROUGH_CURRENT_ROW)},
        hot_keys,
    )


def _large_star(links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Link each node's larger neighbours to its neighbourhood minimum. Hot nodes may get many duplicate edges."""
    larger_df = _with_min_neighbour(_symmetrize_edges(links), hot_keys).filter(
        col("root") > col("node")
    )
    relinked_df = larger_df.select(
        col("root").alias("node"), least("node", "least").alias("root")
    )
    return relinked_df.distinct() if hot_keys else relinked_df


def _small_star(links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        _with_min_neighbour(links, hot_keys)
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(links).groupBy("node")
    degrees_df = by_node.agg(
        count("*").alias("degree"), bool_or(col("root") < col("node")).alias("has_root")
    )
    return degrees_df.filter(col("has_root") & (col("degree") > 1)).isEmpty()
