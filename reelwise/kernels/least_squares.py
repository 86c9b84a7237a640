"""Batched ridge regression for user or movie factors.

The sufficient statistics of each regression are stored in one flat *moments* vector: the rating
count, the sum of rating * y, and the upper triangle of the Gram matrix (the sum of y * y^T), where y
is the fixed side's factor vector. Moments are additive, so each task can compute a partial sum.
"""

import numpy as np

from reelwise.kernels.arrays import list_offsets

# Number of vector elements gathered per chunk.
CHUNK_VALUES = 2**17
# Minimum penalty, relative to the trace of the Gram matrix. With an extremely large rating, a smaller
# penalty would be lost to rounding and leave the system singular.
MIN_PENALTY = 1e-13


def moments_length(rank: int) -> int:
    """Return the length of a moments vector for the given rank."""
    return 1 + rank + rank * (rank + 1) // 2


def compute_list_moments(
    vectors: np.ndarray,
    vector_indices: np.ndarray,
    rating_counts: np.ndarray,
    rating_sums: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute the moments of consecutive, non-empty lists of rating matrix entries.

    Each entry indexes a row of `vectors` and aggregates `rating_counts` ratings totalling `rating_sums`.
    Lists are bucketed by length and padded to a common width, then summed with a batched matrix product.
    """
    rank = vectors.shape[1]
    upper_indices = np.triu_indices(rank)
    offsets = list_offsets(lengths)
    moments = np.empty((len(lengths), moments_length(rank)))
    moments[:, 0] = np.add.reduceat(rating_counts, offsets)
    length_buckets = np.ceil(3 * np.log2(lengths))
    for bucket_indices in (
        np.flatnonzero(length_buckets == bucket) for bucket in np.unique(length_buckets)
    ):
        positions = np.arange(lengths[bucket_indices].max())
        num_chunks = min(
            len(bucket_indices),
            1 + len(bucket_indices) * len(positions) * rank // CHUNK_VALUES,
        )
        for chunk in np.array_split(bucket_indices, num_chunks):
            is_valid = positions < lengths[chunk, None]
            entries = offsets[chunk, None] + positions * is_valid
            gathered = vectors.take(vector_indices[entries], axis=0)
            weighted = gathered * (rating_counts[entries] * is_valid)[:, :, None]
            moments[chunk, 1 : 1 + rank] = (
                (rating_sums[entries] * is_valid)[:, None, :] @ gathered
            )[:, 0]
            moments[chunk, 1 + rank :] = (weighted.mT @ gathered)[
                :, upper_indices[0], upper_indices[1]
            ]
    return moments


def compute_gravity_moments(vectors: np.ndarray, gravity: float) -> np.ndarray:
    """Compute the moments of the gravity regulariser, which shrinks scores against `vectors` towards zero."""
    rank = vectors.shape[1]
    return np.append(
        np.zeros(1 + rank), gravity * (vectors.T @ vectors)[np.triu_indices(rank)]
    )


def solve_least_squares(moments: np.ndarray, rank: int, reg: float) -> np.ndarray:
    """Solve for the vectors x that minimise the sum over ratings of (rating - x.y)^2 + reg * |x|^2."""
    rating_counts, rhs, gram = _unpack_moments(moments, rank)
    diagonal = np.arange(rank)
    penalty = np.maximum(
        reg * rating_counts, MIN_PENALTY * np.trace(gram, axis1=1, axis2=2)
    )
    gram[:, diagonal, diagonal] += penalty[:, None]
    return np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]


def compute_loss_terms(
    moments: np.ndarray, factors: np.ndarray, reg: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained sum of squares and the regularisation penalty for each solved factor vector.

    The penalty covers both sides, since the trace of the Gram matrix sums the fixed side's squared norms.
    """
    rating_counts, rhs, gram = _unpack_moments(moments, factors.shape[1])
    factor_penalty = reg * rating_counts * (factors**2).sum(axis=1)
    explained = (factors * rhs).sum(axis=1) + factor_penalty
    return explained, factor_penalty + reg * np.trace(gram, axis1=1, axis2=2)


def _unpack_moments(
    moments: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed_indices = np.zeros((rank, rank), int)
    packed_indices[np.triu_indices(rank)] = np.arange(1 + rank, moments_length(rank))
    gram = moments.take(np.maximum(packed_indices, packed_indices.T), axis=1)
    return moments[:, 0], moments[:, 1 : 1 + rank], gram
