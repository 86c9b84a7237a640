from collections import Counter

import numpy as np
import pytest
from pyspark import Broadcast
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from reelwise.model import FactorModel, Settings
from reelwise.operators import factorization
from reelwise.operators.factorization import (
    NoRatingsError,
    RatingMatrix,
    factorize,
    factorize_implicit,
)
from reelwise.plans import pages, training
from reelwise.session import BROADCAST_BYTES, create_small_dataframe
from reelwise.sources.models import load_model
from reelwise.sources.quarantine import BadLinesError
from reelwise.streaming.ingest import INGEST_RATING_FILES_SQL
from tests.odd_tables import RATING_HEADER
from tests.support import (
    assert_beats_movie_means,
    assert_same_rows,
    assert_same_vectors,
    transpose_ratings,
    connect_duckdb,
    get_file_mtimes,
    build_user_histories,
    solve_ridge,
    compute_rmse,
    collect_user_and_movie_vectors,
    reference_top_movies,
    fetch_valid_ratings,
    collect_vectors,
)

RATINGS_SCHEMA = "user_id long, movie_id long, rating double"


def reference_iterations(tables):
    """Yield user and movie vectors after each ALS iteration, starting from the saved movie vectors."""
    ratings = fetch_valid_ratings(tables)
    saved_movies = collect_vectors(tables.model.movies)
    movies = {movie: saved_movies.get(movie, np.zeros(10)) for _, movie, _ in ratings}
    while True:
        users = solve_ridge(ratings, movies)
        movies = solve_ridge(transpose_ratings(ratings), users)
        yield users, movies


def reference_fit(tables, iterations):
    return [fit for fit, _ in zip(reference_iterations(tables), range(iterations))][-1]


def test_trained_model_covers_all_valid_lines(spark, odd):
    ratings = [
        row[1:4] for row in connect_duckdb(odd).sql(INGEST_RATING_FILES_SQL).fetchall()
    ]
    rows = training.train_model(spark, odd.folder).collect()
    users, movies = collect_user_and_movie_vectors(rows)
    assert_same_vectors(movies, solve_ridge(transpose_ratings(ratings), users))
    expected_counts = Counter(
        key for row in ratings for key in zip(("user", "movie"), row)
    )
    assert {(row.side, row.id): row.rating_rows for row in rows} == expected_counts
    assert compute_rmse(ratings, users, movies) < 0.5
    assert_beats_movie_means(ratings, users, movies)


def test_warm_start_matches_reference_als(spark, odd):
    rows = training.warm_start_retrain(spark, odd.folder).collect()
    for actual, expected in zip(
        collect_user_and_movie_vectors(rows), reference_fit(odd, 10)
    ):
        assert_same_vectors(actual, expected)


def test_join_based_training_matches_reference_als(odd, tight_limits):
    fit = RatingMatrix(odd.ratings).fit(Settings(iterations=2), odd.model.movie_vectors)
    users, movies = reference_fit(odd, 2)
    assert_same_vectors(collect_vectors(fit.model().users), users)
    assert_same_vectors(collect_vectors(fit.model().movies), movies)
    assert fit.rmse == pytest.approx(
        compute_rmse(fetch_valid_ratings(odd), users, movies)
    )


def test_partitioning_does_not_change_seeded_fit(odd, configure):
    expected_users = collect_vectors(
        factorize(odd.ratings, Settings(iterations=2)).users
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    repartitioned_model = factorize(odd.ratings.repartition(5), Settings(iterations=2))
    assert_same_vectors(collect_vectors(repartitioned_model.users), expected_users)


def test_recovers_low_rank_matrix_as_accurately_as_mllib(spark):
    rng = np.random.default_rng(42)
    true_ratings = rng.uniform(0.4, 1.3, (200, 3)) @ rng.uniform(0.4, 1.3, (100, 3)).T
    draws = rng.random(true_ratings.shape)

    def select_ratings(mask):
        return [
            (user, movie, true_ratings[user, movie])
            for user, movie in np.argwhere(mask).tolist()
        ]

    train_df = create_small_dataframe(
        spark, select_ratings(draws < 0.4), RATINGS_SCHEMA
    )
    held_out = select_ratings(draws > 0.9)
    als = ALS(regParam=0.01, userCol="user_id", itemCol="movie_id", seed=1)
    mllib_model = als.setNumBlocks(2).fit(train_df)
    reelwise_rmse, mllib_rmse = (
        compute_rmse(
            held_out, collect_vectors(model.users), collect_vectors(model.movies)
        )
        for model in (
            factorize(train_df),
            FactorModel(mllib_model.userFactors, mllib_model.itemFactors),
        )
    )
    assert reelwise_rmse < min(0.1, 1.1 * mllib_rmse)


def test_convergence_report_stops_at_first_improvement_below_tolerance(odd):
    ratings, expected = fetch_valid_ratings(odd), []
    for iteration, (users, movies) in enumerate(reference_iterations(odd), 1):
        rmse = compute_rmse(ratings, users, movies)
        penalty = sum(
            users[u] @ users[u] + movies[m] @ movies[m] for u, m, _ in ratings
        )
        objective = float(len(ratings) * rmse**2 + 0.01 * penalty)
        converged = iteration > 1 and objective > 0.98 * expected[-1][1]
        expected.append((iteration, objective, rmse, converged))
        if converged:
            break
    report_df = training.build_convergence_report(
        odd.ratings, odd.model.movie_vectors, tolerance=0.02
    )
    assert_same_rows(report_df, expected)


def test_objective_never_increases(spark, odd):
    report_df = training.training_convergence(spark, odd.folder)
    objectives = [row.objective for row in report_df.orderBy("iteration").collect()]
    assert 2 <= len(objectives) <= 20
    assert objectives == sorted(objectives, reverse=True)


def test_interrupted_warm_start_resumes_only_on_same_input(odd, tmp_path, monkeypatch):
    calls = []
    original_step = factorization.solve_users_then_movies

    def fail_on_third_call(*args):
        calls.append(args)
        if len(calls) == 3:
            raise InterruptedError
        return original_step(*args)

    def run_training(ratings_df):
        initial_vectors = odd.model.movie_vectors
        settings = Settings(iterations=3)
        return training.continue_training(
            ratings_df, initial_vectors, str(tmp_path), settings, save_every=2
        )

    monkeypatch.setattr(factorization, "solve_users_then_movies", fail_on_third_call)
    with pytest.raises(InterruptedError):
        run_training(odd.ratings)
    assert_same_vectors(
        collect_vectors(run_training(odd.ratings).users), reference_fit(odd, 3)[0]
    )
    assert len(calls) == 3 + 1
    run_training(odd.ratings.withColumn("rating", F.col("rating") + 1))
    assert len(calls) == 3 + 1 + 3


def evaluate_implicit_fit(tables, users, movies):
    """Return the objective over all pairs, its value for zero vectors, and the exact movie vectors."""
    histories = build_user_histories(tables.ratings)
    x = np.array([users[user] for user in histories])
    y = np.array(list(movies.values()))
    watched = np.array(
        [[movie in seen for movie in movies] for seen in histories.values()]
    )
    weights = 1 + 9 * watched
    penalties = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1)
    objective = (weights * (watched - x @ y.T) ** 2 + 0.01 * watched * penalties).sum()
    exact_movies = {
        movie: np.linalg.solve(
            x.T * w @ x + 0.01 * seen.sum() * np.eye(10), x.T @ (w * seen)
        )
        for movie, w, seen in zip(movies, weights.T, watched.T)
    }
    return objective, 10 * watched.sum(), exact_movies


def test_implicit_model_minimises_objective_over_all_pairs(spark, odd):
    users, movies = collect_user_and_movie_vectors(
        training.train_watch_model(spark, odd.folder).collect()
    )
    objective, objective_at_zero, exact_movies = evaluate_implicit_fit(
        odd, users, movies
    )
    assert_same_vectors(movies, exact_movies)
    assert objective < 0.55 * objective_at_zero


def test_join_based_implicit_training_matches_exact_solution(odd, tight_limits):
    model = factorize_implicit(odd.ratings, Settings(iterations=1))
    movies = collect_vectors(model.movies)
    assert_same_vectors(
        movies, evaluate_implicit_fit(odd, collect_vectors(model.users), movies)[2]
    )


def test_fold_in_fits_new_users_and_movies_against_saved_vectors_only(
    spark, odd, tmp_path
):
    ratings = fetch_valid_ratings(odd)
    users = collect_vectors(odd.model.users)
    movies = collect_vectors(odd.model.movies)
    new_users = solve_ridge([row for row in ratings if row[0] not in users], movies)
    new_movies = solve_ridge(
        [row for row in transpose_ratings(ratings) if row[0] not in movies], users
    )
    assert new_users and new_movies
    actual = collect_user_and_movie_vectors(
        training.fold_in_newcomers(spark, odd.folder).collect()
    )
    assert_same_vectors(actual[0], new_users)
    assert_same_vectors(actual[1], new_movies)
    training.extend_model(odd.ratings, odd.model, str(tmp_path))
    saved_model = load_model(spark, str(tmp_path))
    assert_same_vectors(collect_vectors(saved_model.users), users | new_users)
    assert_same_vectors(collect_vectors(saved_model.movies), movies | new_movies)


def test_train_and_recommend_returns_top_movies_from_accurate_model(spark, odd):
    ratings = fetch_valid_ratings(odd)
    users, movies = collect_user_and_movie_vectors(
        factorize(odd.ratings).as_table().collect()
    )
    assert_beats_movie_means(ratings, users, movies)
    titles = odd.movies.select("movie_id", "title").collect()
    expected = [
        (user, rank, movie, title, score)
        for user in {user for user, _, _ in ratings}
        for rank, movie, score in reference_top_movies(users[user], movies)
        for catalogue_movie, title in titles
        if catalogue_movie == movie
    ]
    assert_same_rows(pages.train_and_recommend(spark, odd.folder), expected)


def test_vector_rank_counts_against_broadcast_limit(odd, configure, monkeypatch):
    configure(BROADCAST_BYTES.setting, 100_000)
    user_blocks_calls = []
    monkeypatch.setattr(
        factorization, "user_blocks", lambda *args: user_blocks_calls.append(args)
    )
    RatingMatrix(odd.ratings, max_rank=100)
    assert not user_blocks_calls
    matrix = RatingMatrix(odd.ratings, max_rank=10)
    assert user_blocks_calls
    with pytest.raises(ValueError, match="ranks up to 10"):
        matrix.fit(Settings(rank=11))


def test_invalid_input_does_not_overwrite_existing_model(spark, tmp_path):
    ratings_path = tmp_path / "ratings.csv"
    model_dir = tmp_path / "model"

    def train(lines, strict):
        ratings_path.write_text("\n".join([RATING_HEADER, *lines]))
        training.train_from_files(
            spark, str(ratings_path), str(model_dir), Settings(iterations=1), strict
        )

    train(["1,2,3.0"], strict=True)
    mtimes_before = get_file_mtimes(model_dir)
    with pytest.raises(BadLinesError, match="line 3: short"):
        train(["5,6,3.0", "7"], strict=True)
    assert get_file_mtimes(model_dir) == mtimes_before
    with pytest.raises(NoRatingsError):
        train(["7"], strict=False)
    assert list(collect_vectors(load_model(spark, str(model_dir)).users)) == [1]


def test_extreme_ratings_produce_finite_vectors(spark):
    rows = [(user, movie, 3.0) for user in range(9) for movie in range(9)]
    rows += [(user, user, 1e18) for user in range(5, 30)]
    model = factorize(
        create_small_dataframe(spark, rows, RATINGS_SCHEMA), Settings(iterations=3)
    )
    assert np.isfinite([row.features for row in model.as_table().collect()]).all()


def test_settings_reject_zero_regularization():
    with pytest.raises(ValueError, match="positive"):
        Settings(reg=0)


def test_model_does_not_read_unpersisted_broadcast_vectors(spark, monkeypatch):
    # Unpersisting removes the broadcast file only on remote executors; destroying does so locally too.
    monkeypatch.setattr(Broadcast, "unpersist", Broadcast.destroy)
    ratings = [(1, 10, 4.0), (1, 20, 2.0), (2, 10, 5.0)]
    initial_vectors = create_small_dataframe(
        spark, [(10, [1.0]), (20, [2.0])], "movie_id long, features array<double>"
    )
    fit = RatingMatrix(create_small_dataframe(spark, ratings, RATINGS_SCHEMA)).fit(
        Settings(1, 1), initial_vectors
    )
    for _ in range(2):
        assert_same_vectors(
            collect_vectors(fit.model().users),
            solve_ridge(ratings, collect_vectors(initial_vectors)),
        )
