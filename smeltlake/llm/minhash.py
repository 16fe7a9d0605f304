"""Compute word shingle sets and their MinHash signatures (Broder, 1997)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from smeltlake.llm.arrays import sizes_to_offsets, mixed, split_words

MINHASH_DTYPE = np.dtype("<u2")
VERIFICATION_FALSE_NEGATIVE_RATE = 1e-7

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class MinHash:
    """Shingle size, similarity threshold and LSH banding parameters for near-duplicate detection.

    A pair with Jaccard similarity `s` shares no band with probability `(1 - s ** band_rows) ** bands`. With
    the defaults, this false negative rate is one in eight million at the threshold and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5

    @property
    def size(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values, chosen so that a pair at the threshold almost always passes."""
        n, p = self.size, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > VERIFICATION_FALSE_NEGATIVE_RATE
        )

    def reaches(self, intersection_size: Counts, size_sum: Counts) -> Counts:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, along with the per-text offsets."""
        terms = split_words(pc.ascii_lower(texts))
        vocabulary = terms.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        shingles = word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )[terms.codes]
        n_words = np.diff(terms.bounds)
        remaining_words = np.repeat(terms.bounds[1:], n_words) - np.arange(
            len(word_hashes)
        )
        for shift in range(1, self.shingle_words):
            shingles = np.where(
                remaining_words > shift,
                mixed(shingles) + np.roll(word_hashes, -shift),
                shingles,
            )

        n_shingles = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        sets = [
            _distinct(shingles[start : start + count])
            for start, count in zip(terms.bounds, n_shingles)
        ]
        return np.concatenate(sets), sizes_to_offsets(
            [len(shingle_set) for shingle_set in sets]
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's signature, keeping 16 bits of the minimum under each multiply-shift hash function."""
        multipliers = mixed(np.arange(1, self.size + 1, dtype=np.uint64)) | np.uint64(1)
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((self.size, len(offsets) - 1), np.uint64)
        starts = offsets[nonempty_indices]
        for row, multiplier in zip(min_hashes, multipliers):
            row[nonempty_indices] = np.minimum.reduceat(shingles * multiplier, starts)
        # Use the middle bits because the high bits of a minimum are mostly zero.
        return np.ascontiguousarray((min_hashes.T >> 24).astype(MINHASH_DTYPE))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
