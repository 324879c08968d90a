"""Block-max index for top-k search over one shard of vectors.

The method follows Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max
Pruning" (2024). Components can be negative, so each dimension is split into a positive and a
negated term, and a query weights the term that matches its sign.
"""

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


class BlockIndex:
    """Integer vectors split into id-ordered blocks, each with a forward index and term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = np.argsort(ids, kind="stable")
        starts = np.arange(0, len(ids), block_rows)
        vectors = vectors[order]
        self._ids = np.split(ids[order], starts[1:])
        self._forward = np.split(vectors, starts[1:])
        extrema = np.maximum.reduceat(vectors, starts), -np.minimum.reduceat(
            vectors, starts
        )
        self._term_maxima = np.hstack(extrema).astype(float)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k scores and ids, padded with NO_SCORE. Ties go to the lower id.

        A query visits blocks by descending upper bound and stops at the first bound below its kth
        score. All queries advance together in growing batches, so queries that need the same
        block share one matrix multiplication.
        """
        weights = np.maximum(np.hstack([queries, -queries]), 0).astype(float)
        max_score = weights.sum(axis=1).max() * self._term_maxima.max(initial=0)
        # Doubles multiply faster and represent integers exactly up to 2^53.
        dtype, tolerance = (
            (float, 0) if max_score < 2**53 else (np.int64, max_score * 2**-30)
        )
        bounds = weights @ self._term_maxima.T + tolerance
        queries = queries.astype(dtype)
        block_order = np.argsort(-bounds, axis=1)
        top_k = np.full((len(queries), k), NO_SCORE), np.zeros(
            (len(queries), k), np.int64
        )
        threshold = top_k[0][:, -1]

        num_visited = 0
        while (batch := block_order[:, num_visited : 4 * num_visited + 1]).size:
            rows, cols = np.nonzero(
                np.take_along_axis(bounds, batch, axis=1) >= threshold[:, None]
            )
            if not len(rows):
                break
            for block, active in _group_by_key(batch[rows, cols], rows):
                active = active[bounds[active, block] >= threshold[active]]
                scores = (
                    queries[active] @ self._forward[block].T.astype(dtype)
                ).astype(np.int64)
                if exclude_ids is not None:
                    scores[exclude_ids[active, None] == self._ids[block]] = NO_SCORE
                _update_top_k(top_k, active, scores, self._ids[block])
                self.blocks_scored += len(active)
            num_visited += batch.shape[1]
        return top_k


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> zip:
    order = np.argsort(keys)
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys, np.split(values[order], starts[1:]), strict=True)


def _update_top_k(
    top_k: tuple[np.ndarray, np.ndarray],
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    top_scores, top_ids = top_k
    has_candidate = scores.max(axis=1) >= top_scores[rows, -1]
    rows = rows[has_candidate]
    scores = scores[has_candidate]
    ids = np.hstack([top_ids[rows], np.broadcast_to(ids, scores.shape)])
    scores = np.hstack([top_scores[rows], scores])
    # Sort descending with bitwise NOT, because negation overflows on the minimum integer.
    top_indices = np.lexsort((ids, ~scores))[:, : top_scores.shape[1]]
    top_scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
    top_ids[rows] = np.take_along_axis(ids, top_indices, axis=1)
