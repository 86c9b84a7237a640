"""Test the NumPy kernels against brute-force references on generated input."""

from collections import defaultdict
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from reelwise.kernels.arrays import words_to_binary, binary_to_words
from reelwise.kernels.least_squares import (
    compute_loss_terms,
    compute_list_moments,
    solve_least_squares,
)
from reelwise.kernels.set_keys import (
    difference_lower_bounds,
    minhash_band_keys,
    parity_sketches,
    partition_keys,
    wide_sketches,
)
from reelwise.kernels.top_scores import top_k_targets, count_scores_at_least

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")

# Sample from a few distinct values to get many duplicate vectors and tied scores.
VECTORS = arrays(
    float,
    st.tuples(st.integers(1, 60), st.just(3)),
    elements=st.sampled_from([0.0, 0.1, 0.3, -0.7, 1.0, 2.0, 1e15]),
)
IDS = st.sets(
    st.integers(-(2**63), 2**63 - 1) | st.integers(0, 80), min_size=1, max_size=70
)


def sequential_dot(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += a * b
    return total


def to_ragged_array(*sets):
    return np.array([i for ids in sets for i in ids]), np.array(
        [len(ids) for ids in sets]
    )


def group_keys_by_set(set_indices, keys):
    keys_by_set = defaultdict(set)
    for set_index, key in zip(set_indices, keys):
        keys_by_set[set_index].add(key)
    return keys_by_set


@given(VECTORS, VECTORS, st.integers(1, 7), st.sampled_from([0, 0.3, 0.95]))
def test_top_k_targets_is_exact_and_breaks_ties_by_index(
    queries, targets, k, excluded_fraction
):
    excluded = (
        np.random.default_rng(0).random((len(queries), len(targets)))
        < excluded_fraction
    )
    expected = []
    for row, query in enumerate(queries):
        candidates = [
            (-sequential_dot(query, targets[c]), c)
            for c in np.flatnonzero(~excluded[row])
        ]
        expected += [(row, column, -score) for score, column in sorted(candidates)[:k]]
    for first_block_size in (2, len(targets)):
        with patch("reelwise.kernels.top_scores.FIRST_SHELF", first_block_size):
            assert (
                list(zip(*top_k_targets(queries, targets, k, excluded.nonzero())))
                == expected
            )


def test_top_k_targets_across_multiple_chunks():
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(300, 10))
    targets = rng.normal(size=(5000, 10))
    scores = queries @ targets.T
    excluded = (np.arange(300), scores.argmax(axis=1))
    _, columns, _ = top_k_targets(queries, targets, 5, excluded)
    assert (columns.reshape(300, 5) == np.argsort(-scores)[:, 1:6]).all()


@given(VECTORS, VECTORS, st.sampled_from([0.0, 0.4, 4.0]))
def test_score_count_threshold_is_inclusive(queries, targets, threshold):
    expected = [
        sum(sequential_dot(q, t) >= threshold for t in targets) for q in queries
    ]
    assert count_scores_at_least(queries, targets, threshold).tolist() == expected


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12), st.integers(1, 6))
def test_least_squares_on_aggregated_ratings_matches_raw_ratings(lengths, rank):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(9, rank))
    indices = rng.integers(9, size=sum(lengths))
    counts = rng.integers(1, 4, sum(lengths))
    ratings = rng.normal(3, 1, sum(lengths))
    moments = compute_list_moments(
        vectors, indices, 1.0 * counts, counts * ratings, np.array(lengths)
    )
    solutions = solve_least_squares(moments, rank, 0.05)
    explained, penalty = compute_loss_terms(moments, solutions, 0.05)
    for n, entries in enumerate(
        np.split(np.arange(sum(lengths)), np.cumsum(lengths)[:-1])
    ):
        rows = np.repeat(entries, counts[entries])
        factors = vectors[indices[rows]]
        values = ratings[rows]
        x = solutions[n]
        gradient = factors.T @ (factors @ x - values) + 0.05 * len(rows) * x
        assert np.abs(gradient).max() < 1e-8
        assert values @ values - explained[n] == pytest.approx(
            ((values - factors @ x) ** 2).sum()
        )
        assert penalty[n] == pytest.approx(
            0.05 * (len(rows) * x @ x + (factors**2).sum())
        )


@settings(max_examples=400)
@given(
    IDS, st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)]), st.data()
)
def test_partition_keys_have_no_false_negatives_at_threshold(union, threshold, data):
    ids = data.draw(st.permutations(sorted(union)))
    num_differing = int(len(ids) * (1 - threshold))
    split = data.draw(st.integers(0, num_differing))
    values, sizes = to_ragged_array(
        ids[split:], ids[:split] + ids[num_differing:], range(200)
    )
    keys = group_keys_by_set(*partition_keys(values, sizes, 1 + values % 7, threshold))
    assert keys[0] & keys[1]


@given(IDS, IDS)
def test_parity_sketches_lower_bound_symmetric_difference(left, right):
    sketches = parity_sketches(*to_ragged_array(left, right), words=4).view(np.uint64)
    assert np.bitwise_count(sketches[:, 0] ^ sketches[:, 1]).sum() <= len(left ^ right)


def test_minhash_band_collision_rate_matches_theory():
    keys = group_keys_by_set(
        *minhash_band_keys(
            *to_ragged_array(range(30), range(10, 40)), bands=2000, width=2
        )
    )
    assert len(keys[0] & keys[1]) / 2000 == pytest.approx(0.5**2, abs=0.03)


@given(IDS, IDS, IDS, arrays(np.int64, 2, elements=st.sampled_from([0, 1, 2, 16])))
def test_wide_sketches_lower_bound_symmetric_difference_at_any_width(
    shared, left_extra, right_extra, word_counts
):
    def compute_lower_bound(widths):
        packed = words_to_binary(*wide_sketches(ids, sizes, widths))
        return difference_lower_bounds(
            binary_to_words(packed[:1]), binary_to_words(packed[1:])
        )[0]

    left = shared | left_extra
    right = shared | right_extra
    ids = np.array([*left, *right])
    sizes = np.array([len(left), len(right)])
    assert (
        compute_lower_bound(word_counts)
        == compute_lower_bound(np.full(2, word_counts.min()))
        <= len(left ^ right)
    )
