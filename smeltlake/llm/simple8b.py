"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each 64-bit word select how the other sixty are divided among ids. Each id is
encoded as id + 1. Code 0 is an escape: the id is the next entry in a list of raw 32-bit values, so a
rare large id doesn't increase its neighbours' bit width. Words never cross block boundaries, and an
index stores each block's offsets, so encoding is vectorized across blocks and any range can be
decoded independently.

A stream is little-endian and consists of:

    header   "S8B1", ids per block (u32), number of ids (u64)
    index    for each block and for the end of the stream: word offset (u32), escape offset (u32)
    words    u64 each
    escapes  u32 each
"""

from __future__ import annotations

import struct

import numpy as np

from smeltlake.llm.arrays import sizes_to_offsets

MAGIC = b"S8B1"
HEADER = struct.Struct("<4sIQ")
IDS_PER_BLOCK = 512

# Codes per word and bits per code, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60

# Wider codes are escaped, so that every word can hold at least four ids.
MAX_CODE_BITS = 15


def encode(
    ids: np.ndarray,
    max_code_bits: int = MAX_CODE_BITS,
    ids_per_block: int = IDS_PER_BLOCK,
) -> bytes:
    """Encode unsigned 32-bit ids as a Simple-8b stream."""
    is_escaped = ids >= (1 << min(max_code_bits, 32)) - 1
    n_blocks = -(-len(ids) // ids_per_block)
    block_sizes = np.minimum(
        ids_per_block, len(ids) - np.arange(n_blocks) * ids_per_block
    )

    # Zero-pad each block so that its last word can be partially filled.
    codes = np.zeros((n_blocks, ids_per_block + SELECTOR_COUNTS.max()), np.uint32)
    padded = np.pad((ids + 1) * ~is_escaped, (0, n_blocks * ids_per_block - len(ids)))
    codes[:, :ids_per_block] = padded.reshape(n_blocks, ids_per_block)

    selectors = _densest_selectors(codes, ids_per_block)
    blocks, positions = np.nonzero(_word_starts(selectors, block_sizes))
    words = _pack_words(
        codes.ravel(), blocks * codes.shape[1] + positions, selectors[blocks, positions]
    )

    escapes = np.flatnonzero(is_escaped)
    block_numbers = np.arange(n_blocks + 1)
    index = np.stack(
        [
            np.searchsorted(blocks, block_numbers),
            np.searchsorted(escapes, block_numbers * ids_per_block),
        ],
        1,
    )
    sections = index.astype("<u4"), words.astype("<u8"), ids[escapes].astype("<u4")
    return HEADER.pack(MAGIC, ids_per_block, len(ids)) + b"".join(
        section.tobytes() for section in sections
    )


def decode(stream: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids at positions `[start, stop)`, reading only the blocks that contain them."""
    ids_per_block, n_ids, index, words, escapes = _parse_sections(stream)
    stop = n_ids if stop is None else min(stop, n_ids)
    if start >= stop:
        return np.zeros(0, "<u4")
    first_block = start // ids_per_block
    word_bounds, escape_bounds = index[first_block : (stop - 1) // ids_per_block + 2].T
    words = words[word_bounds[0] : word_bounds[-1]]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)

    codes = np.zeros(
        (len(word_bounds) - 1, ids_per_block + SELECTOR_COUNTS.max()), "<u4"
    )
    positions = sizes_to_offsets(SELECTOR_COUNTS[selectors])[:-1]
    block_shifts = (
        np.arange(len(codes)) * codes.shape[1]
        - positions[word_bounds[:-1] - word_bounds[0]]
    )
    _unpack_words(
        words,
        selectors,
        positions + np.repeat(block_shifts, np.diff(word_bounds)),
        codes.ravel(),
    )

    n_skipped = first_block * ids_per_block
    codes = codes[:, :ids_per_block].ravel()[: n_ids - n_skipped]
    ids = codes - 1
    ids[codes == 0] = escapes[escape_bounds[0] : escape_bounds[-1]]
    return ids[start - n_skipped : stop - n_skipped]


def _parse_sections(
    stream: bytes,
) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    if len(stream) < HEADER.size or stream[: len(MAGIC)] != MAGIC:
        raise ValueError("this is no Simple-8b stream")
    _, ids_per_block, n_ids = HEADER.unpack_from(stream)
    index = np.frombuffer(
        stream, "<u4", 2 * (-(-n_ids // ids_per_block) + 1), HEADER.size
    ).reshape(-1, 2)
    words = np.frombuffer(stream, "<u8", index[-1, 0], HEADER.size + index.nbytes)
    escapes = np.frombuffer(
        stream, "<u4", index[-1, 1], HEADER.size + index.nbytes + words.nbytes
    )
    return ids_per_block, n_ids, index.astype(np.int64), words, escapes


def _densest_selectors(codes: np.ndarray, ids_per_block: int) -> np.ndarray:
    """Return the selector that packs the most codes at each position. A denser selector fits only if sparser ones do."""
    selectors = np.full((len(codes), ids_per_block), len(SELECTOR_COUNTS) - 1, np.uint8)
    bits_used = codes[:, :ids_per_block].copy()
    covered = 1
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1].tolist(), SELECTOR_BIT_WIDTHS[-2::-1].tolist()
    ):
        for offset in range(covered, count):
            bits_used |= codes[:, offset : offset + ids_per_block]
        fits, covered = bits_used < 1 << width, count
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _word_starts(selectors: np.ndarray, block_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of word start positions, greedily taking the densest selector. Vectorized across blocks."""
    starts = np.zeros(selectors.shape, bool)
    blocks = np.arange(len(selectors))
    positions = np.zeros(len(selectors), np.int64)
    while len(blocks):
        starts[blocks, positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[blocks, positions]]
        is_active = positions < block_sizes[blocks]
        blocks = blocks[is_active]
        positions = positions[is_active]
    return starts


def _pack_words(
    codes: np.ndarray, positions: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        selected_words = words[indices]
        starts = positions[indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            selected_words |= codes[starts + slot].astype(np.uint64) << slot * int(
                SELECTOR_BIT_WIDTHS[selector]
            )
        words[indices] = selected_words
    return words


def _unpack_words(
    words: np.ndarray, selectors: np.ndarray, positions: np.ndarray, codes: np.ndarray
) -> None:
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        width = int(SELECTOR_BIT_WIDTHS[selector])
        selected_words = words[indices]
        starts = positions[indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            codes[starts + slot] = selected_words >> slot * width & (1 << width) - 1
