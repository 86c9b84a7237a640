"""Tests that approximate queries stay within their documented error bounds."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from reelwise.model import FactorModel
from reelwise.operators import audiences as audience_operators
from reelwise.operators.shortlists import recommend_approximately
from reelwise.plans import audiences, audits, similar_users, sql
from reelwise.session import BROADCAST_ROWS, create_small_dataframe
from tests.support import connect_duckdb, reference_top_movies, collect_vectors


@pytest.fixture(scope="module")
def shapeless(spark):
    """Return a model with random Gaussian factors, the worst case for approximation."""
    rng = np.random.default_rng(4)

    def make_factors(name, count):
        rows = list(enumerate(rng.normal(size=(count, 10)).tolist()))
        return create_small_dataframe(
            spark, rows, f"{name}_id long, features array<float>"
        )

    return FactorModel(make_factors("user", 4000), make_factors("movie", 300))


def check_top_k_recall(rows, queries, targets, exclude_own=False):
    """Validate (id, rank, target id, score) rows and return recall@5 against exact scores."""
    rows_by_query = defaultdict(list)
    for row in sorted(rows):
        rows_by_query[row[0]].append(row)
    assert rows_by_query.keys() == queries.keys()
    ids = np.array(list(targets))
    matrix = np.array(list(targets.values()))
    hits = []
    for key, entries in rows_by_query.items():
        _, ranks, result_ids, scores = zip(*entries)
        assert ranks == (1, 2, 3, 4, 5)
        assert len(set(result_ids) - ({key} if exclude_own else set())) == 5
        assert list(scores) == sorted(scores, reverse=True)
        assert np.allclose(
            scores,
            [queries[key] @ targets[target_id] for target_id in result_ids],
            atol=1e-9,
        )
        exact_scores = (matrix @ queries[key])[(ids != key) | (not exclude_own)]
        hits += [score >= np.partition(exact_scores, -5)[-5] - 1e-6 for score in scores]
    return np.mean(hits)


def recommendation_recall(df, model):
    return check_top_k_recall(
        df.collect(), collect_vectors(model.users), collect_vectors(model.movies)
    )


def neighbour_recall(df, model):
    users = {
        key: v / np.linalg.norm(v)
        for key, v in collect_vectors(model.users).items()
        if v.any()
    }
    return check_top_k_recall(df.collect(), users, users, exclude_own=True)


def test_approximate_recommendation_recall_on_random_model(shapeless):
    assert (
        recommendation_recall(recommend_approximately(shapeless).rows, shapeless)
        >= 0.95
    )


def test_recommendations_and_cutoffs_are_independent_of_partitioning_and_broadcast_limit(
    shapeless, configure
):
    results = []
    for partitions, broadcast_rows in ((1, 1_000), (64, 1_000), (8, 160)):
        configure(BROADCAST_ROWS.setting, broadcast_rows)
        model = replace(shapeless, users=shapeless.users.repartition(partitions))
        recommendations = recommend_approximately(model)
        cutoffs_df = audience_operators.score_quantiles(
            model, {"a": 0.5, "b": 0.99}, rank_error=0.05
        )
        rows = sorted(recommendations.rows.collect())
        results.append(
            (rows, recommendations.scored_share, sorted(cutoffs_df.collect()))
        )
    assert results[0] == results[1] == results[2]


def test_neighbour_recall_on_sample_tables(spark, sample):
    neighbours_df = similar_users.similar_users_by_taste(spark, sample.folder)
    assert neighbour_recall(neighbours_df, sample.model) >= 0.95


def test_neighbour_recall_with_duplicate_and_zero_vectors(spark, odd, either_plan):
    neighbours_df = similar_users.similar_users_by_taste(spark, odd.folder)
    assert neighbour_recall(neighbours_df, odd.model) >= 0.95


def assert_quantiles(rows, model, error=0.005):
    users = np.array(list(collect_vectors(model.users).values()))
    movies = collect_vectors(model.movies)
    assert sorted(row.movie_id for row in rows) == sorted(movies)
    for movie, *values in rows:
        scores = users @ movies[movie]
        assert (
            scores.min() - 1e-9
            <= values[0]
            <= values[1]
            <= values[2]
            <= scores.max() + 1e-9
        )
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert (scores < value - 1e-9).sum() <= (quantile + error) * len(users) + 1
            assert (scores <= value + 1e-9).sum() >= (quantile - error) * len(users) - 1


def test_cutoffs_on_sample_tables(spark, sample):
    rows = audiences.approx_audience_cutoffs(spark, sample.folder).collect()
    assert_quantiles(rows, sample.model)


def test_cutoffs_with_duplicate_and_zero_vectors(spark, odd):
    assert_quantiles(
        audiences.approx_audience_cutoffs(spark, odd.folder).collect(), odd.model
    )


def test_cutoffs_merged_from_multiple_user_batches(shapeless, monkeypatch, either_plan):
    monkeypatch.setattr(audience_operators, "RUN_USERS", 1500)
    cutoffs_df = audience_operators.score_quantiles(
        shapeless, {"a": 0.5, "b": 0.9, "c": 0.99}
    )
    assert_quantiles(cutoffs_df.collect(), shapeless)


def test_cutoffs_meet_error_bound_when_users_far_exceed_sketch_size(shapeless):
    cutoffs_df = audience_operators.score_quantiles(
        shapeless, {"a": 0.5, "b": 0.9, "c": 0.99}, 0.05
    )
    assert_quantiles(cutoffs_df.collect(), shapeless, error=0.05)


def test_growth_estimates_are_within_five_percent(spark, sample, odd):
    query = f"""
    WITH {sql.VALID_RATINGS_CTE},
    dated AS (SELECT *, date_trunc('month', loaded_on)::DATE AS month FROM usable)
    SELECT start, count(*) FILTER (month = start), count(DISTINCT user_id) FILTER (month = start),
           count(DISTINCT user_id), count(DISTINCT movie_id), count(DISTINCT (user_id, movie_id))
    FROM (SELECT DISTINCT month AS start FROM dated) JOIN dated ON month <= start GROUP BY start
    """
    for tables in (sample, odd):
        rows = sorted(audits.approx_matrix_growth(spark, tables.folder).collect())
        for row, exact in zip(
            rows, sorted(connect_duckdb(tables).sql(query).fetchall()), strict=True
        ):
            assert row[:2] == exact[:2]
            assert row[2:] == pytest.approx(exact[2:], rel=0.05, abs=3)


def test_segments_are_compact_and_consistent_with_centroids(spark, sample):
    users = collect_vectors(sample.model.users)
    movies = collect_vectors(sample.model.movies)
    rows = audiences.taste_segments(spark, sample.folder).collect()
    assert sorted(row.user_id for row in rows) == sorted(users)
    points = np.array([users[row.user_id] for row in rows])
    segments = np.array([row.segment for row in rows])
    centroids = {
        segment: points[segments == segment].mean(axis=0) for segment in set(segments)
    }
    assert centroids.keys() <= set(range(20))
    distances = np.linalg.norm(
        points - [centroids[segment] for segment in segments], axis=1
    )
    assert [row.distance for row in rows] == pytest.approx(distances)
    min_distances = np.linalg.norm(
        points[:, None] - list(centroids.values()), axis=2
    ).min(axis=1)
    assert np.mean(distances <= min_distances + 1e-9) >= 0.95
    assert (distances**2).sum() < 0.65 * ((points - points.mean(axis=0)) ** 2).sum()
    top_movies = {
        key: [movie for _, movie, _ in reference_top_movies(centroids[key], movies)]
        for key in centroids
    }
    assert all(row.segment_movies == top_movies[row.segment] for row in rows)


@pytest.mark.parametrize(
    ("last_user", "sizes"), [(6, [1]), (7, [1, 1]), (16, [1, 1, 9])]
)
def test_fewer_distinct_users_than_segments(spark, odd, tmp_path, last_user, sizes):
    small_model = FactorModel(
        odd.model.users.filter(f"user_id BETWEEN 6 AND {last_user}"), odd.model.movies
    )
    centroids_table = audiences.open_centroids_table(spark, str(tmp_path))
    rows = audiences.build_segments(small_model, centroids_table).collect()
    assert len(rows) == sum(sizes)
    assert max(row.distance for row in rows) < 1e-9
    assert sorted(row.users for row in centroids_table.read().collect()) == sizes
