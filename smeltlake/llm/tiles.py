"""Compare documents pairwise within each group, in fixed-size tiles, without materializing all pairs.

Members of a group's largest connected component (`settled`) need no comparison with each other. All
other members are "open". The two sets are hashed into separate blocks, with open blocks numbered
first. A tile pairs an open block with itself or a later block, and emits only a spanning forest of
the edges it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from smeltlake.llm.arrays import (
    Terms,
    sizes_to_offsets,
    to_byte_buffer,
    expand_ranges,
    segment_sums,
)
from smeltlake.llm.minhash import MINHASH_DTYPE, MinHash
from smeltlake.llm.runtime import Columns, map_batches, materialize
from smeltlake.operators.skew import join_dimension

ROWS_PER_COMPARISON = 32


def find_edges_within_groups(
    members_df: DataFrame, profiles_df: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Return edges (`doc_id`, `other`) that connect all similar documents across components within each group.

    Args:
        members_df: Materialized rows of `group`, `doc_id`, `component`, and a `weight` used to size the blocks.
        profiles_df: Each document's `n_shingles` and `signature`. Similarity is determined by
            signature agreement, then verified against `shingles` if that column is present.
    """
    components_df = members_df.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups_df = components_df.groupBy("group").agg(
        max_by("component", struct("weight", "component")).alias("settled"),
        ceil(F.max("weight") / block_weight).alias("settled_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("open_blocks"),
    )
    joined_df = join_dimension(
        members_df, materialize(groups_df.filter("open_blocks > 0")), ["group"], "inner"
    ).join(profiles_df, "doc_id")

    is_open = col("component") != col("settled")
    doc_hash = xxhash64("doc_id")
    block = when(is_open, pmod(doc_hash, "open_blocks")).otherwise(
        pmod(doc_hash, "settled_blocks") + col("open_blocks")
    )
    n_partners = col("open_blocks") + when(is_open, col("settled_blocks")).otherwise(0)
    replicated_df = joined_df.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    tile_keys = least("block", "partner").alias("left"), greatest(
        "block", "partner"
    ).alias("right")
    member = struct("component", "block", *profiles_df.columns)
    tiles_df = replicated_df.groupBy("group", *tile_keys).agg(
        collect_list(member).alias("members")
    )
    return map_batches(
        tiles_df, partial(_compare_tiles, minhash=minhash), "doc_id long, other long"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[Columns]:
    """Yield each tile's spanning forest. Members are sorted by `doc_id` so that task retries are deterministic."""
    for batch in batches:
        members, counts = (
            batch["members"].flatten(),
            batch["members"].value_lengths().to_numpy(),
        )
        members = members.take(
            np.lexsort(
                (members.field("doc_id"), np.repeat(np.arange(len(counts)), counts))
            )
        )
        doc_ids, components, blocks, sizes = (
            members.field(name).to_numpy()
            for name in ("doc_id", "component", "block", "n_shingles")
        )
        signatures = (
            to_byte_buffer(members.field("signature"))[0]
            .view(MINHASH_DTYPE)
            .reshape(-1, minhash.size)
        )
        roots = np.arange(len(members))
        has_shingles = "shingles" in members.type.names
        for (start, stop), *block_pair in zip(
            pairwise(sizes_to_offsets(counts)),
            batch["left"].tolist(),
            batch["right"].tolist(),
        ):
            left_rows, right_rows = (
                start + np.flatnonzero(blocks[start:stop] == block)
                for block in block_pair
            )
            shingle_sets = has_shingles and Terms.of(
                members.field("shingles")[start:stop].flatten(),
                sizes_to_offsets(sizes[start:stop]),
            )
            for a, b in _find_candidate_pairs(
                signatures, left_rows, right_rows, minhash.least_agreement
            ):
                is_candidate = (
                    components[a] < components[b]
                    if block_pair[0] == block_pair[1]
                    else components[a] != components[b]
                )
                is_candidate &= (roots[a] != roots[b]) & minhash.reaches(
                    np.minimum(sizes[a], sizes[b]), sizes[a] + sizes[b]
                )
                a, b = a[is_candidate], b[is_candidate]
                if shingle_sets:
                    is_similar = minhash.reaches(
                        _intersection_sizes(shingle_sets, a - start, b - start),
                        sizes[a] + sizes[b],
                    )
                    a, b = a[is_similar], b[is_similar]
                _union_roots(roots[start:stop], start, a - start, b - start)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield {"doc_id": doc_ids[non_roots], "other": doc_ids[roots[non_roots]]}


def _find_candidate_pairs(
    signatures: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    min_matches: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    right_signatures = np.ascontiguousarray(signatures[right_rows].T)[:, None, :]
    for start in range(0, len(left_rows), ROWS_PER_COMPARISON):
        left_chunk = left_rows[start : start + ROWS_PER_COMPARISON]
        matches = (
            np.ascontiguousarray(signatures[left_chunk].T)[:, :, None]
            == right_signatures
        )
        a, b = np.nonzero(matches.sum(0, dtype=np.uint16) >= min_matches)
        yield left_chunk[a], right_rows[b]


def _intersection_sizes(
    shingle_sets: Terms, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of sets. Each left set's mask is built once and reused for all its pairs."""
    shared_counts = np.zeros(len(left_rows), np.int64)
    for left_row in np.unique(left_rows):
        mask = np.zeros(len(shingle_sets.distinct), bool)
        mask[
            shingle_sets.codes[
                shingle_sets.bounds[left_row] : shingle_sets.bounds[left_row + 1]
            ]
        ] = True
        paired_rows = right_rows[left_rows == left_row]
        sizes = shingle_sets.bounds[paired_rows + 1] - shingle_sets.bounds[paired_rows]
        shared_counts[left_rows == left_row] = segment_sums(
            mask[
                shingle_sets.codes[
                    expand_ranges(shingle_sets.bounds[paired_rows], sizes)
                ]
            ],
            sizes_to_offsets(sizes),
        )
    return shared_counts


def _union_roots(
    roots: np.ndarray, offset: int, left_rows: np.ndarray, right_rows: np.ndarray
) -> None:
    """Run union-find on the row pairs in place, keeping the smallest root. Values in `roots` include `offset`."""
    while (roots_differ := roots[left_rows] != roots[right_rows]).any():
        left_rows = left_rows[roots_differ]
        right_rows = right_rows[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[left_rows], roots[right_rows]) - offset,
            np.minimum(roots[left_rows], roots[right_rows]),
        )
        while not np.array_equal(roots, grandparents := roots[roots - offset]):
            roots[:] = grandparents
