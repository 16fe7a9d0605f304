"""Suffix arrays and longest common prefix (LCP) arrays for one shard of text, vectorized with NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from smeltlake.llm.arrays import sliding_uint64

# Symbols are byte + 1, which takes 9 bits and reserves 0 as the end-of-text sentinel. Seven fit in a sort key.
SYMBOL_BITS = 9
INITIAL_DEPTH = 7
LANE_LENGTH = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a byte array by prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007).

    Suffixes with the same prefix so far form a group, whose rank is its last slot. Each pass sorts only
    groups with multiple suffixes, by the rank of the suffix `depth` bytes ahead, which doubles the depth.
    """
    size = len(text)
    symbols = np.concatenate(
        [text.astype(np.int64) + 1, np.zeros(INITIAL_DEPTH, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(INITIAL_DEPTH):
        keys = keys << SYMBOL_BITS | symbols[offset : offset + size]

    order = np.arange(size)
    ranks = np.full(size + 1, -1)
    slots, depth = np.arange(size), INITIAL_DEPTH
    while len(slots):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = order[slots][key_order]
        group_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        group_sizes = np.diff(group_ends, prepend=-1)
        order[slots], ranks[suffixes] = suffixes, np.repeat(
            slots[group_ends], group_sizes
        )

        unsorted = np.repeat(group_sizes > 1, group_sizes)
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = ranks[suffixes] << 32 | ranks[suffixes + depth] + 1
        depth = depth * 2
    return order


def lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array (Kasai et al., 2001).

    In text order, the LCP drops by at most one from one suffix to the next, so each comparison starts
    from that lower bound. The text is split into short lanes, and the scan is vectorized across them.
    """
    size, words = len(text), sliding_uint64(text)
    predecessors = np.full(size, size)
    lcp = np.zeros(size, np.int64)
    predecessors[order[1:]] = order[:-1]
    lower_bounds = np.zeros(-(-size // LANE_LENGTH), np.int64)
    for step in range(LANE_LENGTH):
        starts = np.arange(step, size, LANE_LENGTH)
        prev_starts = predecessors[step::LANE_LENGTH]
        max_lengths = size - np.maximum(starts, prev_starts)
        lengths = np.minimum(lower_bounds[: len(starts)], max_lengths)
        lanes = np.arange(len(starts))
        while len(lanes):
            n_matched = lengths[lanes]
            difference = (
                words[starts[lanes] + n_matched] ^ words[prev_starts[lanes] + n_matched]
            )
            equal_bytes = np.bitwise_count(~difference & difference - 1) >> 3
            lengths[lanes] = n_matched = np.minimum(
                n_matched + equal_bytes, max_lengths[lanes]
            )
            lanes = lanes[(difference == 0) & (n_matched < max_lengths[lanes])]
        lcp[step::LANE_LENGTH], lower_bounds = lengths, np.maximum(lengths - 1, 0)
    return lcp[order]


def merge_runs(
    runs: Sequence[np.ndarray], start_index: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Recursively merge sorted runs by binary search. Return the merged items and their indices in the concatenated runs."""
    if len(runs) == 1:
        return runs[0], start_index + np.arange(len(runs[0]))
    left, left_indices = merge_runs(runs[: len(runs) // 2], start_index)
    right, right_indices = merge_runs(runs[len(runs) // 2 :], start_index + len(left))
    insertion_points = np.searchsorted(left, right)
    return np.insert(left, insertion_points, right), np.insert(
        left_indices, insertion_points, right_indices
    )
