"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) using aggregations and joins.

Each byte is decomposed into eight binary decisions, identified by the preceding bits. Every decision has
its own tree of byte contexts. Each node averages its Krichevsky-Trofimov estimate with the product of
its children's probabilities, so the root is a mixture over all context depths.

The probabilities depend only on counts, not on data order. The trees are therefore built level by
level from byte n-gram counts, and each task holds only its own partition of a level.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    exp,
    explode,
    getbit,
    greatest,
    lit,
    log,
    log10,
    log1p,
    shiftright,
    when,
)

from smeltlake.llm.arrays import MEBIBYTE, Terms, to_byte_buffer, expand_ranges
from smeltlake.llm.runtime import materialize
from smeltlake.llm.term_tables import TermSplitter

DEPTH = 3
MAX_DEPTH = 6
# This byte never occurs in UTF-8, so it serves as both start-of-text padding and the end-of-text marker.
BOUNDARY = 0xFF

NODE_KEYS = ["context", "decision"]


def make_byte_ngram_splitter(depth: int) -> TermSplitter:
    """Create a splitter that turns lowercased text into byte n-grams.

    Each byte, including the end-of-text marker, is packed with the preceding `depth` bytes into a big-endian integer.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}")
    return TermSplitter(partial(_split_byte_ngrams, depth=depth), "long", 2 * MEBIBYTE)


def compute_ngram_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return each `term` with its `uses` and `log10_p`, the log probability of its last byte given the preceding ones.

    Args:
        ngrams: The `term`, `uses` and training `count` of every n-gram. This DataFrame is read twice.
    """
    byte = col("term").bitwiseAND(255)
    shift = col("shift")
    decisions = ngrams.withColumn("shift", explode(lit(list(range(8))))).withColumns(
        {
            "context": shiftright("term", 8),
            "decision": call_function("shiftright", byte + 256, shift + 1).cast(
                "short"
            ),
            "bit": getbit(byte, shift),
        }
    )
    predictions = _compute_predictions(_build_tree_levels(decisions, depth))
    bit_prob = when(col("bit") == 1, col("p_one")).otherwise(col("p_zero"))
    return (
        decisions.join(predictions, NODE_KEYS)
        .groupBy("term", "uses")
        .agg(F.sum(log10(bit_prob)).alias("log10_p"))
    )


def _split_byte_ngrams(texts: pa.Array, depth: int) -> Terms:
    text_bytes, offsets = to_byte_buffer(pc.ascii_lower(texts))
    sizes = np.diff(offsets)
    text_indices = np.arange(len(offsets))
    padded = np.insert(text_bytes, np.repeat(offsets, depth + 1), BOUNDARY)
    ngrams = np.zeros(len(padded) - depth, np.int64)
    for i in range(depth + 1):
        ngrams <<= 8
        ngrams |= padded[i : i + len(ngrams)]
    starts = (offsets + text_indices * (depth + 1) + 1)[:-1]
    return Terms.of(
        pa.array(ngrams[expand_ranges(starts, sizes + 1)]), offsets + text_indices
    )


def _context_suffix(depth: int) -> Column:
    """Return the last `depth` bytes of the context."""
    return col("context").bitwiseAND((1 << 8 * depth) - 1)


def _build_tree_levels(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Build one DataFrame of nodes per depth, root first.

    `weight` is the posterior probability of stopping at a node. Log probabilities use the natural logarithm.
    """
    ones = col("count") * col("bit")
    leaves = decisions.groupBy(*NODE_KEYS).agg(
        F.sum(col("count") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )
    levels = [
        materialize(
            leaves.withColumns({"log_mixed": _log_kt_estimate(), "weight": lit(1.0)})
        )
    ]
    for parent_depth in reversed(range(depth)):
        sums = (F.sum(name).alias(name) for name in ("zeros", "ones"))
        parents = levels[0].groupBy(
            _context_suffix(parent_depth).alias("context"), "decision"
        )
        nodes = parents.agg(*sums, F.sum("log_mixed").alias("log_children")).withColumn(
            "log_own", _log_kt_estimate()
        )
        log_ratio = col("log_children") - col("log_own")
        log_mixed = (
            greatest("log_own", "log_children")
            + log1p(exp(-F.abs(log_ratio)))
            - math.log(2)
        )
        weight = (1 / (1 + exp(log_ratio))).alias("weight")
        levels.insert(
            0,
            materialize(
                nodes.select(
                    *NODE_KEYS, "zeros", "ones", log_mixed.alias("log_mixed"), weight
                )
            ),
        )
    return levels


def _compute_predictions(levels: list[DataFrame]) -> DataFrame:
    """Accumulate bit probabilities from root to leaf.

    Each node's estimate is scaled by its `weight` and by `share`, the probability mass left by its ancestors.
    """
    predictions = None
    for depth, nodes in enumerate(levels):
        if predictions is None:
            nodes = nodes.withColumns(
                {"p_zero": lit(0.0), "p_one": lit(0.0), "share": lit(1.0)}
            )
        else:
            parents = predictions.withColumnRenamed("context", "parent")
            nodes = nodes.withColumn("parent", _context_suffix(depth - 1)).join(
                parents, ["parent", "decision"]
            )
        scale = col("share") * col("weight") / (col("zeros") + col("ones") + 1)
        predictions = nodes.select(
            *NODE_KEYS,
            (col("p_zero") + scale * (col("zeros") + 0.5)).alias("p_zero"),
            (col("p_one") + scale * (col("ones") + 0.5)).alias("p_one"),
            (col("share") * (1 - col("weight"))).alias("share"),
        )
    return predictions


def _log_kt_estimate() -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with the node's zero and one counts."""
    zeros, ones = col("zeros"), col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument by 8 to keep the error below 1e-11."""
    z = value + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = reduce(mul, (value + i for i in range(8)))
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
