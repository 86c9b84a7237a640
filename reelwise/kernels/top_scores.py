"""Top-k maximum inner product search between two sets of vectors.

Matrix multiplication is fast, but its rounding error depends on a vector's position, which would break
ties between equal vectors arbitrarily. It is only used to select candidates, which are rescored exactly.
"""

from collections.abc import Iterator

import numpy as np

# Number of scores computed per chunk; 2 MB fits in a core's cache.
CHUNK_SCORES = 2**18
# Number of largest-norm targets that every query is scored against in the first pass.
FIRST_SHELF = 400
# Conservative bound on matrix multiplication error, relative to the product of the two norms.
DOT_PRODUCT_TOLERANCE = 1e-12

Pairs = tuple[np.ndarray, np.ndarray]
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, accumulating strictly from left to right."""
    return np.cumsum(left * right, axis=1)[:, -1]


def iter_score_chunks(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the query-by-target score matrix in chunks of rows, as (query slice, scores)."""
    chunk_size = max(CHUNK_SCORES // len(targets), 4)
    targets_t = np.ascontiguousarray(targets.T)
    for start in range(0, len(queries), chunk_size):
        query_slice = slice(start, start + chunk_size)
        yield query_slice, queries[query_slice] @ targets_t


def first_per_group(groups: np.ndarray, k: int, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the indices of each group's first `k` entries, ordered by group and ascending `sort_keys`."""
    order = np.lexsort((*reversed(sort_keys), groups))
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


def top_k_targets(
    queries: np.ndarray,
    targets: np.ndarray,
    k: int,
    excluded: Pairs | None = None,
    decimals: int | None = None,
) -> ScoredPairs:
    """Return each query's top `k` targets as (query, target, score), sorted by query and descending score.

    Ties are broken by the lower target index. `excluded` holds (query, target) index pairs to skip.
    If `decimals` is given, scores are rounded for comparison but returned at full precision.

    A score is bounded by the product of the two norms (Teflioudi et al., 2015), so the largest-norm
    targets are searched first. A query's search expands only while a remaining target could enter its top k.
    """
    target_norms = np.linalg.norm(targets, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    norm_order = np.argsort(-target_norms)
    tolerance = _score_tolerance(queries, targets, decimals)
    num_candidates = (
        FIRST_SHELF
        if target_norms.max() > 1.1 * np.median(target_norms)
        else len(targets)
    )
    pending, results = np.arange(len(queries)), []
    while len(pending):
        candidates = np.sort(norm_order[:num_candidates])
        local_excluded = excluded and _restrict_pairs(excluded, pending, candidates)
        rows, columns, scores = _brute_force_top_k(
            queries[pending], targets[candidates], k, local_excluded, decimals
        )
        is_complete = np.ones(len(pending), bool)
        if num_candidates < len(targets):
            upper_bounds = (
                query_norms[pending] * target_norms[norm_order[num_candidates]]
                + tolerance[pending]
            )
            is_complete = (
                np.bincount(rows, scores > upper_bounds[rows], len(pending)) == k
            )
        is_final = is_complete[rows]
        results.append(
            (pending[rows[is_final]], candidates[columns[is_final]], scores[is_final])
        )
        pending = pending[~is_complete]
        num_candidates = 4 * num_candidates
    rows, columns, scores = map(np.concatenate, zip(*results))
    query_order = np.argsort(rows, kind="stable")
    return rows[query_order], columns[query_order], scores[query_order]


def _restrict_pairs(pairs: Pairs, rows: np.ndarray, columns: np.ndarray) -> Pairs:
    """Filter pairs to the sorted `rows` and `columns`, reindexed relative to those arrays."""
    mask = np.isin(pairs[0], rows) & np.isin(pairs[1], columns)
    return np.searchsorted(rows, pairs[0][mask]), np.searchsorted(
        columns, pairs[1][mask]
    )


def _brute_force_top_k(
    queries: np.ndarray,
    targets: np.ndarray,
    k: int,
    excluded: Pairs | None,
    decimals: int | None,
) -> ScoredPairs:
    tolerance = _score_tolerance(queries, targets, decimals)
    is_zero_query = ~queries.any(axis=1)
    excluded_indices = (
        np.sort(excluded[0] * len(targets) + excluded[1])
        if excluded
        else np.empty(0, int)
    )
    results = []
    for query_slice, approx_scores in iter_score_chunks(queries, targets):
        # All targets tie for a zero vector; break the tie by index here to keep the candidate set small.
        approx_scores[is_zero_query[query_slice]] = -np.arange(len(targets))
        offset = query_slice.start * len(targets)
        low, high = np.searchsorted(
            excluded_indices, (offset, offset + approx_scores.size)
        )
        approx_scores.flat[excluded_indices[low:high] - offset] = -np.inf
        rows, columns = select_top_k_candidates(
            approx_scores, k, tolerance[query_slice]
        )
        rows += query_slice.start
        scores = rowwise_dot(queries[rows], targets[columns])
        top_indices = first_per_group(
            rows, k, -(scores if decimals is None else scores.round(decimals))
        )
        results.append((rows[top_indices], columns[top_indices], scores[top_indices]))
    return tuple(map(np.concatenate, zip(*results)))


def count_scores_at_least(
    queries: np.ndarray, targets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the exact number of targets scoring at least `threshold` for each query."""
    tolerance = _score_tolerance(queries, targets)[:, None]
    counts = np.zeros(len(queries), np.int64)
    for query_slice, approx_scores in iter_score_chunks(queries, targets):
        is_above = approx_scores > threshold + tolerance[query_slice]
        counts[query_slice] = np.bitwise_count(np.packbits(is_above, axis=1)).sum(
            axis=1
        )
        rows, columns = _cells(
            (approx_scores >= threshold - tolerance[query_slice]) ^ is_above
        )
        rows += query_slice.start
        np.add.at(
            counts, rows, rowwise_dot(queries[rows], targets[columns]) >= threshold
        )
    return counts


def _score_tolerance(
    queries: np.ndarray, targets: np.ndarray, decimals: int | None = None
) -> np.ndarray:
    """Return, per query, the gap two scores need for their order to be unaffected by rounding."""
    score_bounds = (
        np.linalg.norm(queries, axis=1) * np.linalg.norm(targets, axis=1).max()
    )
    return DOT_PRODUCT_TOLERANCE * score_bounds + (
        0 if decimals is None else 10.0**-decimals
    )


def select_top_k_candidates(
    approx_scores: np.ndarray, k: int, tolerance: np.ndarray | float
) -> Pairs:
    """Return the (row, column) indices that could be in a row's top `k` within `tolerance`, excluding -inf.

    The k-th largest maximum over a few column blocks is a cheap lower bound on the k-th largest score.
    """
    num_columns = approx_scores.shape[1]
    block_maxima = np.maximum.reduceat(
        approx_scores, np.arange(0, num_columns, max(num_columns // (4 * k), 1)), axis=1
    )
    lower_bounds = np.sort(block_maxima, axis=1)[:, -min(k, num_columns)] - tolerance
    return _cells(
        approx_scores >= np.maximum(lower_bounds, np.finfo(float).min)[:, None]
    )


def _cells(mask: np.ndarray) -> Pairs:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])
