from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.model import Settings
from reelwise.operators.baseline import fit_biases
from reelwise.plans import evaluation
from reelwise.sources.models import load_model, load_model_metadata
from reelwise.sources.versions import Versions
from tests.support import (
    assert_same_rows,
    assert_same_vectors,
    compute_rmse,
    fetch_valid_ratings,
    collect_vectors,
)

HOLDOUT_PREDICATE = "(user_id::HUGEINT - movie_id) % 5 = 0"
FAST_SETTINGS = Settings(iterations=2)


def reference_biases(ratings, iterations):
    mean = np.mean([rating for _, _, rating in ratings])
    rows, bias = defaultdict(list), defaultdict(float)
    for user, movie, rating in ratings:
        rows["movie", movie].append((("user", user), rating - mean))
        rows["user", user].append((("movie", movie), rating - mean))
    for _ in range(iterations):
        for key in sorted(rows):
            bias[key] = sum(residual - bias[other] for other, residual in rows[key]) / (
                len(rows[key]) + 10
            )
    errors_by_key = {
        key: [bias[key] + bias[other] - residual for other, residual in rows[key]]
        for key in rows
    }
    return [
        (*key, len(errors), bias[key], np.sqrt(np.mean(np.square(errors))))
        for key, errors in errors_by_key.items()
    ]


def test_biases_match_reference(spark, odd):
    biases_df = evaluation.bias_baseline(spark, odd.folder)
    assert_same_rows(biases_df, reference_biases(fetch_valid_ratings(odd), 10))


def test_biases_match_reference_above_size_limits(odd, tight_limits):
    assert_same_rows(
        fit_biases(odd.ratings, sweeps=2), reference_biases(fetch_valid_ratings(odd), 2)
    )


def test_holdout_predictions_correlate_with_ratings(spark, sample):
    predictions_df = evaluation.holdout_predictions(spark, sample.folder)
    rows = predictions_df.collect()
    train_ratings = fetch_valid_ratings(sample, f"NOT {HOLDOUT_PREDICATE}")
    assert_same_rows(
        [row[:3] for row in rows], fetch_valid_ratings(sample, HOLDOUT_PREDICATE)
    )
    users = {row[0] for row in train_ratings}
    movies = {row[1] for row in train_ratings}
    for row in rows:
        assert (row.prediction is not None) == (
            row.user_id in users and row.movie_id in movies
        )
    actual, predicted = np.array(
        [row[2:] for row in rows if row.prediction is not None]
    ).T
    assert np.corrcoef(actual, predicted)[0, 1] > 0.5
    assert predictions_df.schema["prediction"].metadata == pytest.approx(
        {
            "rmse": np.sqrt(np.mean((actual - predicted) ** 2)),
            "unpredicted_share": 1 - len(actual) / len(rows),
        }
    )


def test_holdout_ratings_do_not_leak_into_predictions(odd):
    shift = F.when(F.pmod("user_id", 5) == F.pmod("movie_id", 5), 100).otherwise(0)
    original_df, shifted_df = (
        evaluation.predict_holdout(ratings_df, FAST_SETTINGS)[0].drop("rating")
        for ratings_df in (
            odd.ratings,
            odd.ratings.withColumn("rating", F.col("rating") + shift),
        )
    )
    assert_same_rows(shifted_df, original_df)


def test_tuning_saves_model_with_lowest_holdout_rmse(spark, odd, tmp_path):
    trials = evaluation.tune(odd.ratings, str(tmp_path)).collect()
    train_rmse = {(row.vector_length, row.reg): row.train_rmse for row in trials}
    assert all(train_rmse[rank, 0.01] < train_rmse[rank, 0.1] for rank in (5, 10, 20))
    (best,) = [row for row in trials if row.best]
    assert best.holdout_rmse == min(row.holdout_rmse for row in trials)
    metadata = load_model_metadata(spark, str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert (metadata["rank"], metadata["reg"]) == (best.vector_length, best.reg)
    users = collect_vectors(model.users)
    movies = collect_vectors(model.movies)
    train_ratings = fetch_valid_ratings(odd, f"NOT {HOLDOUT_PREDICATE}")
    test_ratings = [
        row
        for row in fetch_valid_ratings(odd, HOLDOUT_PREDICATE)
        if row[0] in users and row[1] in movies
    ]
    assert (best.train_rows, best.scored_rows) == (
        len(train_ratings),
        len(test_ratings),
    )
    assert best.train_rmse == pytest.approx(compute_rmse(train_ratings, users, movies))
    assert best.holdout_rmse == pytest.approx(compute_rmse(test_ratings, users, movies))


def test_models_are_compared_on_rows_both_can_score(spark, odd):
    new, saved = sorted(evaluation.promote_better_model(spark, odd.folder).collect())
    users = collect_vectors(odd.model.users)
    movies = collect_vectors(odd.model.movies)
    train_users, train_movies, _ = map(
        set, zip(*fetch_valid_ratings(odd, "loaded_on < '2023-12-01'"))
    )
    test_ratings = [
        (user, movie, rating)
        for user, movie, rating in fetch_valid_ratings(odd, "loaded_on >= '2023-12-01'")
        if user in train_users & users.keys() and movie in train_movies & movies.keys()
    ]
    assert (saved.model, new.model) == ("saved", "new")
    assert saved.test_rows == new.test_rows == len(test_ratings)
    assert saved.rmse == pytest.approx(compute_rmse(test_ratings, users, movies))
    assert (saved.promoted, new.promoted) == (
        saved.rmse <= new.rmse,
        new.rmse < saved.rmse,
    )


def test_challenger_is_promoted_only_if_better_and_committed(
    spark, odd, tmp_path, monkeypatch
):
    registry = evaluation.ModelRegistry(spark, str(tmp_path))
    saved_vectors = collect_vectors(odd.model.users)
    registry.install(odd.model)
    registry.challenge(odd.ratings, odd.ratings.limit(0), FAST_SETTINGS)
    assert registry.record["in_service"] == "saved"
    assert registry.record["rmse"] == {"saved": None, "new": None}
    original_commit = Versions.commit

    def fail_on_promotion(version_store, *args, **kwargs):
        if "in_service" in kwargs:
            raise InterruptedError
        return original_commit(version_store, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Versions, "commit", fail_on_promotion)
        registry.challenge(odd.ratings, odd.ratings, FAST_SETTINGS)
    assert_same_vectors(collect_vectors(registry.model.users), saved_vectors)
    registry.challenge(odd.ratings, odd.ratings, FAST_SETTINGS)
    assert registry.record["in_service"] == "new"
    assert collect_vectors(registry.model.users).keys() == {
        row[0] for row in fetch_valid_ratings(odd)
    }


def test_production_grid_search_selects_by_holdout_rmse(spark, odd):
    trials = evaluation.tune_model(spark, odd.folder).collect()
    trials_by_params = {(row.vector_length, row.reg): row for row in trials}
    assert sorted(trials_by_params) == [
        (rank, reg) for rank in (5, 10, 20) for reg in (0.01, 0.1)
    ]
    assert {row.train_rows for row in trials_by_params.values()} == {
        len(fetch_valid_ratings(odd, f"NOT {HOLDOUT_PREDICATE}"))
    }
    assert all(
        trials_by_params[rank, 0.01].train_rmse < trials_by_params[rank, 0.1].train_rmse
        for rank, _ in trials_by_params
    )
    best_trial = min(trials_by_params.values(), key=lambda row: row.holdout_rmse)
    assert [row for row in trials_by_params.values() if row.best] == [best_trial]
