"""Exact top-k inner product search over sparse vectors with a block-max index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from thermcast.llm.arrays import lengths_to_offsets, ranges, find_runs

BLOCK_ROWS = 64

# Posting lists with at least one in this many rows are stored dense and scored by matrix product.
_LONG_POSTING_LIST_SIZE = 32
_CELLS_PER_BATCH = 1 << 17

# Floating-point sums depend on summation order. Scores are therefore ranked in single precision,
# so that identical rows tie, and upper bounds are scaled by this safety margin.
_ROUNDING_FACTOR = 1 + 1e-6

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Posting lists split into one chunk per ``BLOCK_ROWS`` rows, each with its maximum weight.

    Chunks are aligned across lists, so their maxima give an upper bound on every score in a block.
    Term ids must be in ``[0, n_terms)``, and weights must be positive.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        blocks, offsets = np.divmod(rows.astype(np.int64), BLOCK_ROWS)
        self._n_blocks = blocks.max(initial=0) + 1
        is_dense_term = (
            np.bincount(terms, minlength=n_terms) * _LONG_POSTING_LIST_SIZE
            >= self._n_blocks * BLOCK_ROWS
        )
        self._places = np.where(is_dense_term, is_dense_term.cumsum() - 1, -1)

        is_dense = is_dense_term[terms]
        self._long = np.zeros((self._n_blocks, is_dense_term.sum(), BLOCK_ROWS))
        self._long[
            blocks[is_dense], self._places[terms[is_dense]], offsets[is_dense]
        ] = weights[is_dense]
        self._long_maxima = self._long.max(axis=2).T

        sparse_idx = np.flatnonzero(~is_dense)
        sparse_idx = sparse_idx[
            np.argsort(
                terms[sparse_idx] * self._n_blocks + blocks[sparse_idx], kind="stable"
            )
        ]
        self._offsets = offsets[sparse_idx]
        self._weights = weights[sparse_idx]
        self._starts, self._lengths = find_runs(
            terms[sparse_idx] * self._n_blocks + blocks[sparse_idx]
        )
        self._blocks = blocks[sparse_idx[self._starts]]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_pieces = lengths_to_offsets(
            np.bincount(terms[sparse_idx[self._starts]], minlength=n_terms)
        )

    def top(
        self, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> Matches:
        """Return (query, row, score) for the top ``k`` rows that share a term with each query.

        The input is (query, term, weight) entries sorted by query id. Each query's results are
        ordered by descending score, with ties broken by row.
        """
        batch_size = max(
            1, _CELLS_PER_BATCH // max(self._n_blocks * BLOCK_ROWS, self._long.shape[1])
        )
        results = [(queries[:0], queries[:0], np.empty(0))]
        for start, size in zip(*find_runs(queries // batch_size)):
            batch = slice(start, start + size)
            first_query = queries[start]
            scores = self._scores(
                queries[batch] - first_query, terms[batch], weights[batch], k
            )
            scores_f32 = scores.astype(np.float32)
            query, row = np.nonzero(
                (scores_f32 >= _kth_highest(scores_f32, k)) & (scores > 0)
            )
            top_k = np.lexsort((-scores_f32[query, row], query))[
                ranges(0, find_runs(query)[1]) < k
            ]
            results.append(
                (
                    query[top_k] + first_query,
                    row[top_k],
                    scores[query[top_k], row[top_k]],
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _scores(
        self, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the query-by-row score matrix, with zeros in pruned blocks.

        Each query scores blocks in descending order of upper bound, until no remaining block can
        reach its k-th highest score.
        """
        dense_idx = self._places[terms]
        is_dense = dense_idx >= 0
        dense_queries = np.zeros((queries[-1] + 1, self._long.shape[1]))
        dense_queries[queries[is_dense], dense_idx[is_dense]] = weights[is_dense]

        first_chunks = self._first_pieces[terms]
        chunk_counts = self._first_pieces[terms + 1] - first_chunks
        chunks = ranges(first_chunks, chunk_counts)
        weights = weights.repeat(chunk_counts)
        query_blocks = (queries * self._n_blocks).repeat(chunk_counts) + self._blocks[
            chunks
        ]
        upper_bounds = dense_queries @ self._long_maxima
        np.add.at(
            upper_bounds.reshape(-1), query_blocks, weights * self._maxima[chunks]
        )
        block_ranks = (-upper_bounds).argsort(axis=1).argsort(axis=1)

        scores = np.zeros((*upper_bounds.shape, BLOCK_ROWS))
        rank_limit = 0
        scores_by_query = scores.reshape(len(scores), -1)
        is_candidate = upper_bounds > 0
        while is_candidate.any():
            rank_limit = 3 * rank_limit + 4
            to_score = is_candidate & (block_ranks < rank_limit)
            for block in np.flatnonzero(to_score.any(axis=0)):
                scores[to_score[:, block], block] = (
                    dense_queries[to_score[:, block]] @ self._long[block]
                )
            active_idx = np.flatnonzero(to_score.reshape(-1)[query_blocks])
            lengths = self._lengths[chunks[active_idx]]
            postings = ranges(self._starts[chunks[active_idx]], lengths)
            score_idx = (query_blocks[active_idx] * BLOCK_ROWS).repeat(
                lengths
            ) + self._offsets[postings]
            products = weights[active_idx].repeat(lengths) * self._weights[postings]
            np.add.at(scores.reshape(-1), score_idx, products)
            is_candidate &= ~to_score & (
                upper_bounds * _ROUNDING_FACTOR >= _kth_highest(scores_by_query, k)
            )
        return scores_by_query


def _kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th highest score as a column vector, or its minimum if it has fewer."""
    kth_idx = max(0, scores.shape[1] - k)
    return np.partition(scores, kth_idx, axis=1)[:, kth_idx, None]
