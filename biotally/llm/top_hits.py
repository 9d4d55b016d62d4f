"""Running top-k inner product results for each query within a single task."""

import numpy as np
import pyarrow as pa

HITS_SCHEMA = "query_id long, vec_id long, score double"

# Maximum number of queries and vectors per matrix multiplication.
_PRODUCT_QUERIES = 256
_PRODUCT_VECTORS = 1024

# An array of ids and a matrix with one row vector per id.
VectorBlock = tuple[np.ndarray, np.ndarray]


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


class TopHits:
    """Tracks the top ``k`` distinct ids per query, excluding self-matches; smaller ids win ties.

    Once a query has ``k`` hits, the lowest score becomes a threshold that prunes most later
    candidates. Memory is proportional to the number of queries, however many vectors are scored.
    """

    def __init__(self, queries: VectorBlock, k: int):
        self._query_ids, self._asked = queries
        self._k = k
        self._floors = np.full(len(self._asked), -np.inf)
        self._hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._unsorted = 0

    def offer(self, candidates: VectorBlock, rows: np.ndarray | None = None) -> None:
        """Score ``candidates`` against the queries indexed by ``rows`` (all by default)."""
        rows = np.arange(len(self._asked)) if rows is None else rows
        for vec_start in range(0, len(candidates[0]), _PRODUCT_VECTORS):
            ids, vectors = (
                array[vec_start : vec_start + _PRODUCT_VECTORS] for array in candidates
            )
            for query_start in range(0, len(rows), _PRODUCT_QUERIES):
                self._score(
                    rows[query_start : query_start + _PRODUCT_QUERIES], ids, vectors
                )
                if self._unsorted >= self._k * len(self._asked):
                    self._reduce()

    def table(self) -> pa.Table:
        """Return the top hits as a table matching ``HITS_SCHEMA``."""
        self._reduce()
        rows, vec_ids, scores = self._hits[0]
        return pa.table(
            {"query_id": self._query_ids[rows], "vec_id": vec_ids, "score": scores}
        )

    def _score(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Buffer the query-vector pairs that may be in the top ``k``.

        A matrix product selects the candidates. Its rounding depends on a vector's position in the
        matrix, so their scores are recomputed in component order to make equal vectors tie exactly.
        """
        queries = self._asked[rows]
        is_not_self = self._query_ids[rows, None] != ids
        approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        threshold = self._floors[rows]
        limit = min(self._k + len(ids) - len(np.unique(ids)), len(ids))
        exceeds_limit = (approx_scores > threshold[:, None]).sum(axis=1) > limit
        threshold[exceeds_limit] = np.partition(approx_scores[exceeds_limit], -limit)[
            :, -limit
        ]
        query_idx, vec_idx = np.nonzero(
            is_not_self & ~(approx_scores < (threshold - tolerance)[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_component, vec_component in zip(queries.T, vectors.T):
            scores += query_component[query_idx] * vec_component[vec_idx]
        self._hits.append((rows[query_idx], ids[vec_idx], scores))
        self._unsorted += len(scores)

    def _reduce(self) -> None:
        rows, vec_ids, scores = map(np.concatenate, zip(*self._hits))
        order = np.lexsort((-scores, vec_ids, rows))
        is_duplicate = (np.diff(rows[order]) == 0) & (np.diff(vec_ids[order]) == 0)
        order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
        order = order[np.lexsort((-scores[order], rows[order]))]
        ranks = _rank_within_groups(rows[order])
        top_idx = order[ranks < self._k]
        kth_idx = order[ranks == self._k - 1]
        self._floors[rows[kth_idx]] = scores[kth_idx]
        self._hits, self._unsorted = [
            (rows[top_idx], vec_ids[top_idx], scores[top_idx])
        ], 0
