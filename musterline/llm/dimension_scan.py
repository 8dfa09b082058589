"""Nearest-neighbour search within a block of vectors, scanning only as many dimensions as needed.

Based on Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and
efficient distance comparison operations" (2023). After a random rotation, the distance over the
first d of D dimensions estimates the full distance. A candidate is pruned as soon as that estimate
rejects the hypothesis that it lies within the query's distance bound.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

COLUMN_BLOCK = 16
# The probability of wrongly pruning a candidate within the bound decays as exp(-c * TOLERANCE**2).
TOLERANCE = 2.1
# Maximum storage rounding error of a rotated vector, relative to its norm. Pruning allows for it.
ROUNDING = 1e-7


def random_rotation(dimensions: int, rng: np.random.Generator) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def column_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    """Split vectors into contiguous blocks of ``COLUMN_BLOCK`` columns."""
    split_points = range(COLUMN_BLOCK, vectors.shape[1], COLUMN_BLOCK)
    return [
        np.ascontiguousarray(block) for block in np.split(vectors, split_points, axis=1)
    ]


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def downcast_vectors(vectors: np.ndarray, rtol: float = 0.0) -> np.ndarray:
    """Downcast vectors to float32 unless any component's relative error would exceed ``rtol``."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return (
        downcast
        if (np.abs(downcast - vectors) <= rtol * np.abs(vectors)).all()
        else vectors
    )


def squared_distance_lower_bounds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows of ``a`` and ``b``, minus a rounding margin."""
    return (squared_lengths(a)[:, None] + squared_lengths(b)) * (
        1 - 1e-12
    ) - 2 * a @ b.T


def prune_candidate_pairs(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    bounds: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs left after pruning, given rotated column blocks."""
    total_dims = sum(block.shape[1] for block in queries)
    rounding_margin = (
        10 * ROUNDING * (bounds + np.sqrt(sum(map(squared_lengths, queries))))
    )
    squared_bounds = (bounds + rounding_margin) ** 2
    dims_read = 0
    query_idx = candidate_idx = partial_dist = None
    for query_block, candidate_block in zip(queries, candidates):
        dims_read += query_block.shape[1]
        thresholds = squared_bounds * min(
            dims_read / total_dims * (1 + tolerance / np.sqrt(dims_read)) ** 2, 1
        )
        if partial_dist is None:
            distances = squared_distance_lower_bounds(query_block, candidate_block)
            query_idx, candidate_idx = np.nonzero(~(distances > thresholds[:, None]))
            partial_dist = distances[query_idx, candidate_idx]
        else:
            partial_dist += squared_lengths(
                query_block.take(query_idx, axis=0)
                - candidate_block.take(candidate_idx, axis=0)
            )
            mask = ~(partial_dist > thresholds[query_idx])
            query_idx = query_idx[mask]
            candidate_idx = candidate_idx[mask]
            partial_dist = partial_dist[mask]
    return query_idx, candidate_idx


class NeighbourMatches(NamedTuple):
    """Neighbour matches as parallel arrays of ``query`` index, vector id, distance and inverted list."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray
    in_list: np.ndarray

    @classmethod
    def nothing(cls) -> NeighbourMatches:
        """Return an empty set of matches."""
        return cls(
            *(
                np.empty(0, dtype)
                for dtype in (np.int64, np.int64, np.float64, np.int64)
            )
        )

    def take(self, indices: np.ndarray) -> NeighbourMatches:
        """Select matches by index array or boolean mask."""
        return NeighbourMatches(*(column[indices] for column in self))

    def ranks(self) -> np.ndarray:
        """Return each match's one-based rank within its query. Matches must be sorted by query."""
        return np.arange(1, len(self.query) + 1) - self.query.searchsorted(self.query)

    def nearest(self, k: int) -> NeighbourMatches:
        """Return each query's ``k`` lowest-scoring matches, deduplicated by id, in (score, id) order."""
        ordered = self.take(np.lexsort((self.vec_id, self.score, self.query)))
        dense_ids = np.unique(ordered.vec_id, return_inverse=True)[1]
        first_indices = np.unique(
            ordered.query * len(dense_ids) + dense_ids, return_index=True
        )[1]
        deduplicated = ordered.take(np.sort(first_indices))
        return deduplicated.take(deduplicated.ranks() <= k)
