"""Exact top-k inner product search over a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from tierforge.llm.words import concat_ranges

BLOCK_ROWS = 64


class BlockMaxIndex:
    """An inverted index of sparse rows with positive weights, with one posting list per term.

    Posting lists are split into segments every ``BLOCK_ROWS`` rows, and each segment stores its maximum weight. Summing
    these over the query terms gives an upper bound on the score of any row in a block. Bounds are tight when similar
    rows have nearby indices.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_rows: int,
        n_terms: int,
    ):
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        self._n_blocks = n_rows // BLOCK_ROWS + 1
        segments = terms[order] * self._n_blocks + self._rows // BLOCK_ROWS
        segments, self._starts, self._sizes = np.unique(
            segments, return_index=True, return_counts=True
        )
        self._blocks = segments % self._n_blocks
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._term_offsets = np.searchsorted(
            segments // self._n_blocks, np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product with the query, and their scores.

        Ties go to the lower row index. Blocks are scored in batches, in descending order of upper bound, until no
        remaining block can reach the k-th best score.
        """
        lengths = self._term_offsets[terms + 1] - self._term_offsets[terms]
        segments = concat_ranges(self._term_offsets[terms], lengths)
        query_weights = np.repeat(weights, lengths)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments], self._n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            batch_rows, batch_scores = self._score(
                pending[:batch_size], segments, blocks, query_weights
            )
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores

    def _score(
        self,
        batch_blocks: np.ndarray,
        segments: np.ndarray,
        blocks: np.ndarray,
        query_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``batch_blocks`` that share a term with the query, and their inner products."""
        block_positions = np.full(self._n_blocks, -1)
        block_positions[batch_blocks] = np.arange(len(batch_blocks))
        in_batch = block_positions[blocks] >= 0
        sizes = self._sizes[segments[in_batch]]
        postings = concat_ranges(self._starts[segments[in_batch]], sizes)
        bins = (
            np.repeat(block_positions[blocks[in_batch]] * BLOCK_ROWS, sizes)
            + self._rows[postings] % BLOCK_ROWS
        )
        scores = np.bincount(
            bins, np.repeat(query_weights[in_batch], sizes) * self._weights[postings]
        )
        bins = np.flatnonzero(scores)
        return (
            batch_blocks[bins // BLOCK_ROWS] * BLOCK_ROWS + bins % BLOCK_ROWS,
            scores[bins],
        )
