"""Executor-side steps of `repeats`: extracting excerpts, searching a shard, and merging shards."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from smeltlake.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    sliding_uint64,
    mixed,
    slice_batches,
    expand_ranges,
)
from smeltlake.llm.runtime import Columns
from smeltlake.llm.suffix_array import lcp_array, merge_runs, suffix_array

NGRAM_BYTES = 32
CHUNK_WINDOWS = 1 << 17
MAX_EXCERPT_WINDOWS = 256
POSITION_MASK = np.uint64((1 << 24) - 1)
ALREADY_FOUND = -1


def extract_excerpts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Group all windows of each text into runs that share an anchor (the window's minimum n-gram hash).

    `echoes` is true if the anchor n-gram occurs at multiple positions in the run, so the run may repeat internally.
    """
    for batch in batches:
        content, bounds = to_byte_buffer(batch["text"])
        for offset in range(0, len(content) - width + 1, CHUNK_WINDOWS):
            hashes = _ngram_hashes(content[offset : offset + CHUNK_WINDOWS + width - 1])
            anchor_positions = _sliding_argmin(hashes, width - NGRAM_BYTES + 1)
            windows = np.flatnonzero(
                _is_within_text(bounds - offset, len(anchor_positions), width)
            )
            if not len(windows):
                continue
            anchor_positions = anchor_positions[windows]
            anchors = hashes[anchor_positions]
            run_starts = np.flatnonzero(
                np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(windows) > 1))
            )
            has_repeated_anchor = (
                np.append(anchor_positions[run_starts[1:] - 1], anchor_positions[-1])
                != anchor_positions[run_starts]
            )

            n_excerpts = -(
                -np.diff(run_starts, append=len(windows)) // MAX_EXCERPT_WINDOWS
            )
            excerpt_starts = (
                np.repeat(run_starts, n_excerpts)
                + expand_ranges(np.zeros_like(n_excerpts), n_excerpts)
                * MAX_EXCERPT_WINDOWS
            )
            rows = (
                np.searchsorted(bounds, offset + windows[excerpt_starts], "right") - 1
            )
            yield {
                "doc_id": batch["doc_id"].to_numpy()[rows],
                "start": offset + windows[excerpt_starts] - bounds[rows],
                "n_bytes": np.diff(excerpt_starts, append=len(windows)) + width - 1,
                "anchor": anchors[excerpt_starts].view(np.int64),
                "echoes": np.repeat(has_repeated_anchor, n_excerpts),
            }


def search_shards(
    batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int
) -> Iterator[Columns]:
    """Yield each shard's repeated spans, plus sorted runs for anchors that also occur in other shards."""
    for excerpts in slice_batches(batches, shard_bytes, "excerpt"):
        shard = _Shard(excerpts, width)
        yield shard.repeated_spans()
        anchors, rows, counts = np.unique(
            excerpts["anchor"].to_numpy(), return_index=True, return_counts=True
        )
        is_cross_shard = counts < excerpts["uses"].to_numpy()[rows]
        for anchor, n_partitions in zip(
            anchors[is_cross_shard], excerpts["parts"].to_numpy()[rows[is_cross_shard]]
        ):
            yield from shard.sorted_runs(anchor, n_partitions)


def merge_shards(runs: pa.Table, width: int) -> Columns:
    """Merge sorted runs from multiple shards and return the windows that occur in more than one."""
    sorted_windows = [
        sliding_window_view(np.frombuffer(text.as_py(), np.uint8), width)[
            positions.values.to_numpy()
        ]
        for text, positions in zip(runs["text"], runs["places"])
    ]
    merged, source_indices = merge_runs(
        [windows.view(f"S{width}").ravel() for windows in sorted_windows]
    )
    is_duplicate = merged[1:] == merged[:-1]
    doc_ids, starts = (
        runs[name].combine_chunks().flatten().to_numpy()
        for name in ("doc_ids", "starts")
    )
    duplicates = source_indices[
        np.append(is_duplicate, False) | np.append(False, is_duplicate)
    ]
    duplicates = duplicates[starts[duplicates] != ALREADY_FOUND]
    return {
        "doc_id": doc_ids[duplicates],
        "start": starts[duplicates],
        "stop": starts[duplicates] + width,
    }


class _Shard:
    """Concatenated excerpts with their windows in suffix order. Duplicates are stored once and weighted by count."""

    def __init__(self, excerpts: pa.RecordBatch, width: int):
        self.width = width
        self.doc_ids, self.starts, self.anchors = (
            excerpts[name].to_numpy() for name in ("doc_id", "start", "anchor")
        )
        encoded = excerpts["excerpt"].dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.text, self.bounds = to_byte_buffer(encoded.dictionary)

        order = suffix_array(self.text)
        classes = np.cumsum(lcp_array(self.text, order) < width)
        is_window = _is_within_text(self.bounds, len(self.text), width)[order]
        self.windows = order[is_window]
        self.classes = classes[is_window]
        self.owners = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))[
            self.windows
        ]
        self.is_repeated = (
            np.bincount(self.classes, np.bincount(self.codes)[self.owners])[
                self.classes
            ]
            > 1
        )

    def repeated_spans(self) -> Columns:
        """Return a span for each run of repeated windows, at every occurrence of its excerpt."""
        repeat_mask = np.zeros(len(self.text) + 2, bool)
        repeat_mask[self.windows[self.is_repeated] + 1] = True
        run_starts, run_ends = (
            np.flatnonzero(repeat_mask[1:] != repeat_mask[:-1]).reshape(-1, 2).T
        )
        run_offsets = np.searchsorted(run_starts, self.bounds)
        n_runs = np.diff(run_offsets)[self.codes]
        runs = expand_ranges(run_offsets[self.codes], n_runs)
        shifts = np.repeat(self.starts - self.bounds[self.codes], n_runs)
        return {
            "doc_id": np.repeat(self.doc_ids, n_runs),
            "start": run_starts[runs] + shifts,
            "stop": run_ends[runs] + shifts + self.width - 1,
        }

    def sorted_runs(self, anchor: int, n_partitions: int) -> Iterator[Columns]:
        """Partition an anchor's distinct windows by content hash, and yield each partition in suffix order with its bytes."""
        rows = np.unique(self.codes, return_index=True)[1][self.owners]
        selected = np.flatnonzero(
            (self.anchors[rows] == anchor) & (np.diff(self.classes, prepend=-1) > 0)
        )
        windows = self.windows[selected]
        rows = rows[selected]
        starts = self.starts[rows] + windows - self.bounds[self.owners[selected]]
        starts[self.is_repeated[selected]] = ALREADY_FOUND

        prefix_sums = np.cumsum(np.append(np.uint64(0), _ngram_hashes(self.text)))
        partition_ids = (
            prefix_sums[windows + self.width - NGRAM_BYTES + 1] - prefix_sums[windows]
        ) % np.uint64(n_partitions)
        partition_order = np.argsort(partition_ids, kind="stable")
        for start, end in pairwise(
            sizes_to_offsets(np.unique(partition_ids, return_counts=True)[1])
        ):
            run = partition_order[start:end]
            text, positions = self._covered_by(windows[run])
            yield {
                "anchor": [anchor],
                "part": [int(partition_ids[run[0]])],
                "text": [text],
                "places": [positions],
                "doc_ids": [self.doc_ids[rows[run]]],
                "starts": [starts[run]],
            }

    def _covered_by(self, windows: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the bytes covered by the windows, with overlaps stored once, and each window's offset into them."""
        sorted_starts = np.sort(windows)
        lengths = np.minimum(
            np.diff(sorted_starts, append=sorted_starts[-1] + self.width), self.width
        )
        return (
            self.text[expand_ranges(sorted_starts, lengths)].tobytes(),
            sizes_to_offsets(lengths)[sorted_starts.searchsorted(windows)],
        )


def _ngram_hashes(content: np.ndarray) -> np.ndarray:
    hashes = mixed(sliding_uint64(content)[: len(content) - 7])
    hashed_bytes = 8
    while hashed_bytes < NGRAM_BYTES:
        hashes = mixed(hashes[:-hashed_bytes] * np.uint64(3) + hashes[hashed_bytes:])
        hashed_bytes = hashed_bytes * 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window. Ties resolve to the leftmost position."""
    minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & POSITION_MASK).astype(np.int64)


def _is_within_text(bounds: np.ndarray, n_windows: int, width: int) -> np.ndarray:
    """Return a mask of the windows that don't cross a text boundary."""
    bounds_in_range = bounds[(bounds > 0) & (bounds < n_windows + width)]
    n_crossing = np.minimum(np.diff(bounds_in_range, prepend=0), width - 1)
    mask = np.ones(n_windows + width, bool)
    mask[expand_ranges(bounds_in_range - n_crossing, n_crossing)] = False
    return mask[:n_windows]
