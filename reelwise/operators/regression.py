"""Least-squares fitting of user or movie factors while the other side's stay fixed.

Spark sums each regression's moments with map-side partial aggregation, so even a user or movie
with a third of all ratings reaches the solver as a single small row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import Batches, from_matrix, to_matrix
from reelwise.kernels.least_squares import compute_loss_terms, solve_least_squares
from reelwise.model import PRODUCTION_SETTINGS, FactorModel
from reelwise.operators.joins import join_lookup
from reelwise.operators.ratings import aggregate_matrix_cells
from reelwise.session import run_concurrently
from reelwise.sources.scratch import materialize

SOLUTION_COLUMNS = (
    "rating_rows long, features array<double>, explained double, penalty double"
)


def build_gram_matrix_exprs(rank: int, weight_expr: str) -> list[str]:
    """Build SQL aggregates for the upper triangle of the weighted sum of features * features^T."""
    return [
        f"sum(double({weight_expr}) * features[{i}] * features[{j}])"
        for i in range(rank)
        for j in range(i, rank)
    ]


def aggregate_moments(rank: int) -> Column:
    """Aggregate rows of (rating_rows, rating_sum, features) into `moments`."""
    rhs_exprs = [f"sum(rating_sum * features[{i}])" for i in range(rank)]
    moment_exprs = [
        "double(sum(rating_rows))",
        *rhs_exprs,
        *build_gram_matrix_exprs(rank, "rating_rows"),
    ]
    return F.expr(f"array({', '.join(moment_exprs)})").alias("moments")


def solve_moments_batch(
    key_col: str, ids: pa.Array, moments: np.ndarray, rank: int, reg: float
) -> pa.RecordBatch:
    """Solve one regression per row of `moments` and return the ids with `SOLUTION_COLUMNS`."""
    vectors = solve_least_squares(moments, rank, reg)
    explained, penalty = compute_loss_terms(moments, vectors, reg)
    return pa.record_batch(
        {
            key_col: ids,
            "rating_rows": moments[:, 0].astype("int64"),
            "features": from_matrix(vectors),
            "explained": explained,
            "penalty": penalty,
        }
    )


def solve_moments(moments: DataFrame, key_col: str, rank: int, reg: float) -> DataFrame:
    """Solve each (key, moments) row and return the key with `SOLUTION_COLUMNS`."""

    def solve_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield solve_moments_batch(
                key_col, batch[key_col], to_matrix(batch["moments"]), rank, reg
            )

    return moments.mapInArrow(solve_batches, f"{key_col} long, {SOLUTION_COLUMNS}")


def compute_moments_by_key(
    cells: DataFrame, key_col: str, fixed_factors: DataFrame, rank: int
) -> DataFrame:
    """Compute `moments` per key over the matrix cells whose other id is in `fixed_factors`."""
    if key_col == "user_id":
        joined = join_lookup(
            cells, fixed_factors.select("movie_id", "features"), ["movie_id"]
        )
    else:
        joined = cells.join(fixed_factors.select("user_id", "features"), "user_id")
    return joined.groupBy(key_col).agg(aggregate_moments(rank))


def fit_factors(
    cells: DataFrame,
    key_col: str,
    fixed_factors: DataFrame,
    rank: int,
    reg: float = PRODUCTION_SETTINGS.reg,
) -> DataFrame:
    """Fit a vector for each key against `fixed_factors`, returning (key, rating_rows, features)."""
    solutions = solve_moments(
        compute_moments_by_key(cells, key_col, fixed_factors, rank), key_col, rank, reg
    )
    return solutions.select(key_col, "rating_rows", "features")


def fit_new_users_and_movies(
    ratings: DataFrame, model: FactorModel, reg: float = PRODUCTION_SETTINGS.reg
) -> FactorModel:
    """Fit vectors for users and movies missing from `model`, against its existing vectors only."""
    cells = aggregate_matrix_cells(ratings)
    new_user_cells = cells.join(model.users.select("user_id"), "user_id", "left_anti")
    new_movie_cells = join_lookup(
        cells, model.movies.select("movie_id"), ["movie_id"], "left_anti"
    )
    user_factors, movie_factors = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(
            fit_factors(new_user_cells, "user_id", model.movies, model.rank, reg)
        ),
        lambda: materialize(
            fit_factors(new_movie_cells, "movie_id", model.users, model.rank, reg)
        ),
    )
    return FactorModel(user_factors, movie_factors, model.rank)
