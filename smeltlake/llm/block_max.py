"""Block-max inverted index (Ding and Suel, 2011) for exact top-k dot product search over sparse vectors.

Examples are grouped into blocks by ID. The index stores the maximum weight per term and block, so the
weighted sum over a query's terms is an upper bound on every score in the block. Blocks are scored in
descending order of that bound, and those that can't improve the current top k are skipped.
"""

from __future__ import annotations

import numpy as np

from smeltlake.llm.arrays import expand_ranges

BLOCK_EXAMPLES = 64
INITIAL_BATCH_BLOCKS = 4


class BlockMaxIndex:
    """Index of sparse vectors with positive weights, given in CSR layout.

    Example `i` has the `terms` and `weights` from `offsets[i]` to `offsets[i + 1]`.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        n_terms: int,
        block_size: int = BLOCK_EXAMPLES,
    ):
        term_order = np.argsort(terms, kind="stable")
        self._block = block_size
        self._examples = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )[term_order]
        self._weights = weights[term_order]

        # A cell holds the postings of one term in one block.
        cells, starts = np.unique(
            terms[term_order].astype(np.int64) << 32 | self._examples // block_size,
            return_index=True,
        )
        self._cell_blocks = cells & 0xFFFFFFFF
        self._cell_bounds = np.append(starts, len(terms))
        self._cell_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_bounds = np.searchsorted(cells >> 32, np.arange(n_terms + 1))

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the example IDs and scores of the `top_k` largest positive dot products. Ties go to the lowest ID."""
        n_cells = self._term_bounds[terms + 1] - self._term_bounds[terms]
        cells = expand_ranges(self._term_bounds[terms], n_cells)
        query_weights = np.repeat(weights, n_cells)
        upper_bounds = np.bincount(
            self._cell_blocks[cells], query_weights * self._cell_maxima[cells]
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        batch_size = INITIAL_BATCH_BLOCKS

        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        while len(pending):
            batch_ids, batch_scores = self._scores_in(
                pending[:batch_size], len(upper_bounds), cells, query_weights
            )
            ids = np.append(ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top = np.lexsort((ids, -scores))[:top_k]
            ids = ids[top]
            scores = scores[top]
            pending = pending[batch_size:]
            batch_size = batch_size * 2
            if len(ids) == top_k:
                may_win_tie = (upper_bounds[pending] == scores[-1]) & (
                    pending * self._block < ids[-1]
                )
                pending = pending[(upper_bounds[pending] > scores[-1]) | may_win_tie]
        return ids, scores

    def _scores_in(
        self,
        blocks: np.ndarray,
        n_blocks: int,
        cells: np.ndarray,
        query_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        slots = np.full(n_blocks, -1)
        slots[blocks] = np.arange(len(blocks))
        is_selected = slots[self._cell_blocks[cells]] >= 0
        cells = cells[is_selected]
        query_weights = query_weights[is_selected]
        sizes = self._cell_bounds[cells + 1] - self._cell_bounds[cells]
        postings = expand_ranges(self._cell_bounds[cells], sizes)
        block_ids, offsets = np.divmod(self._examples[postings], self._block)
        products = np.repeat(query_weights, sizes) * self._weights[postings]
        scores = np.bincount(slots[block_ids] * self._block + offsets, products)
        hits = np.flatnonzero(scores)
        return (
            blocks[hits // self._block] * self._block + hits % self._block,
            scores[hits],
        )
