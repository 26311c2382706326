"""Exact nearest-neighbour search over sparse vectors with a block-max inverted index (Ding and Suel, SIGIR 2011)."""

import numpy as np

from consensa.llm.ragged import SparseRows, offsets_to_row_indices, concat_ranges


class BlockMaxIndex:
    """An inverted index of non-negative vectors that stores each term's maximum weight per block of consecutive rows.

    The maxima give an upper bound on the score of any row in a block. A search scores blocks in descending order of
    bound and stops once no remaining block can reach the k-th best score, so the result matches an exhaustive search.
    Pruning is most effective when similar rows are adjacent.
    """

    def __init__(self, vectors: SparseRows, block_size: int = 32):
        term_order = np.argsort(vectors.terms, kind="stable")
        self._rows = offsets_to_row_indices(vectors.bounds)[term_order]
        self._weights = vectors.weights[term_order]
        # A segment is the part of one term's posting list that falls in one block.
        segment_keys = (
            vectors.terms[term_order].astype(np.int64) << 32 | self._rows // block_size
        )
        segments, self._starts, self._lengths = np.unique(
            segment_keys, return_index=True, return_counts=True
        )
        self._terms = segments >> 32
        self._blocks = segments & 0xFFFFFFFF
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by inner product and their scores, among rows that share a term with the query.

        Results are sorted by descending score, with ties broken by row index.
        """
        starts = np.searchsorted(self._terms, terms)
        counts = np.searchsorted(self._terms, terms, "right") - starts
        segments = concat_ranges(starts, counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(blocks, query_weights * self._maxima[segments])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 8
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_rows, batch_scores = self._score(
                segments[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
            batch_size *= 4
        return rows, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[segments]
        postings = concat_ranges(self._starts[segments], lengths)
        rows, inverse = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, np.repeat(query_weights, lengths) * self._weights[postings]
        )
