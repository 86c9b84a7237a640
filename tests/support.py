"""Assertion helpers and single-machine reference implementations of the jobs."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.tables import SCHEMAS, Tables

Vectors = dict[int, np.ndarray]
Rating = tuple[int, int, float]


def connect_duckdb(tables: Tables) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(tables.path(name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def _flatten(value) -> list:
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, list | tuple):
        return ["(", *(leaf for item in value for leaf in _flatten(item)), ")"]
    return [value]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, counting duplicates, with a float tolerance of 1e-8."""

    def sort_key(row: list) -> list[str]:
        return [
            f"{value:z.5f}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    actual_rows, expected_rows = (
        sorted(
            map(_flatten, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = [
            pytest.approx(v, 1e-8, 1e-8) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert actual_row == approx_row
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under `folder`."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def fetch_valid_ratings(tables: Tables, condition: str = "true") -> list[Rating]:
    valid_predicate = (
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"
    )
    query = f"SELECT user_id, movie_id, rating FROM ratings WHERE {valid_predicate} AND {condition}"
    return connect_duckdb(tables).sql(query).fetchall()


def collect_vectors(factors_df: DataFrame) -> Vectors:
    """Collect the feature vectors, keyed by the id in the first column."""
    return {row[0]: np.array(row.features) for row in factors_df.collect()}


def collect_user_and_movie_vectors(rows: list) -> tuple[Vectors, Vectors]:
    """Split (side, id, features) rows into user vectors and movie vectors."""
    return tuple(
        {row.id: np.array(row.features) for row in rows if row.side == side}
        for side in ("user", "movie")
    )


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-7
) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(actual[key], vector, atol=tolerance)


def transpose_ratings(ratings: list[Rating]) -> list[Rating]:
    """Swap the user and movie ids in each rating."""
    return [(movie, user, rating) for user, movie, rating in ratings]


def solve_ridge(
    ratings: list[Rating], fixed_factors: Vectors, reg: float = 0.01
) -> Vectors:
    """Solve a ridge regression for each id in the first column.

    `fixed_factors` holds the vectors for the ids in the second column.
    """
    rows_by_key = defaultdict(list)
    for key, other_id, rating in ratings:
        if other_id in fixed_factors:
            rows_by_key[key].append([*fixed_factors[other_id], rating])
    solutions = {}
    for key, rows in rows_by_key.items():
        features = np.array(rows)[:, :-1]
        targets = np.array(rows)[:, -1]
        penalty = reg * len(rows) * np.eye(features.shape[1])
        solutions[key] = np.linalg.solve(
            features.T @ features + penalty, features.T @ targets
        )
    return solutions


def compute_rmse(ratings: list[Rating], users: Vectors, movies: Vectors) -> float:
    return float(
        np.sqrt(np.mean([(r - users[u] @ movies[m]) ** 2 for u, m, r in ratings]))
    )


def assert_beats_movie_means(
    ratings: list[Rating], users: Vectors, movies: Vectors
) -> None:
    """Assert that the training RMSE is below 0.8 times that of a per-movie mean baseline."""
    ratings_by_movie = defaultdict(list)
    for _, movie, rating in ratings:
        ratings_by_movie[movie].append(rating)
    baseline_rmse = np.sqrt(
        sum(len(values) * np.var(values) for values in ratings_by_movie.values())
        / len(ratings)
    )
    assert compute_rmse(ratings, users, movies) < 0.8 * baseline_rmse


def get_scanned_buckets(df: DataFrame) -> set[str]:
    """Return the bucket directories that evaluating `df` would scan."""
    return {path.split("/")[-2] for path in df.inputFiles() if "/bucket=" in path}


def reference_top_movies(
    vector: np.ndarray, movies: Vectors, k: int = 5
) -> list[tuple[int, int, float]]:
    """Return the top k (rank, movie_id, score) rows by score rounded to nine decimals, then by id."""
    scores = {movie: float(vector @ features) for movie, features in movies.items()}
    top_movies = sorted(scores, key=lambda movie: (-round(scores[movie], 9), movie))[:k]
    return [(rank, movie, scores[movie]) for rank, movie in enumerate(top_movies, 1)]


def build_user_histories(ratings_df: DataFrame) -> dict[int, set[int]]:
    histories = defaultdict(set)
    for user, movie in ratings_df.select("user_id", "movie_id").dropna().collect():
        histories[user].add(movie)
    return dict(histories)


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def exact_similar_pairs(
    histories: dict[int, set[int]], threshold: float
) -> dict[tuple[int, int], float]:
    pairs = combinations(sorted(histories), 2)
    return {
        (a, b): j
        for a, b in pairs
        if (j := jaccard(histories[a], histories[b])) >= threshold
    }
