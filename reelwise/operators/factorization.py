"""Alternating least squares with weighted regularisation (Zhou et al., 2008).

MLlib's ALS minimises the same objective, but it supports only 32-bit ids, keeps all of a user's
rows in one task, cannot weight repeated ratings, and offers neither warm starts nor progress
reporting. These jobs need all of those features.

Users far outnumber movies, so ratings are grouped by user once and never reshuffled. In each
iteration the movie factors are broadcast, every task solves for its own users, and only per-movie
sums are shuffled. If there are too many movies to broadcast, both sides are fitted using joins.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.sizes import SLOT_BYTES
from reelwise.functions.vectors import with_unit_vectors
from reelwise.kernels.least_squares import moments_length
from reelwise.model import PRODUCTION_SETTINGS, FactorModel, Settings
from reelwise.operators.joins import collect_if_small
from reelwise.operators.ratings import (
    get_partial_cell_aggregates,
    aggregate_matrix_cells,
    usable,
    get_watched_pairs,
)
from reelwise.operators.regression import (
    compute_moments_by_key,
    solve_moments,
    build_gram_matrix_exprs,
)
from reelwise.operators.user_blocks import (
    solve_user_factors,
    solve_users_then_movies,
    user_blocks,
)
from reelwise.session import BROADCAST_BYTES
from reelwise.sources.scratch import materialize, written_copy

# Weight of a watched pair relative to an unwatched one in implicit-feedback training.
WATCH_CONFIDENCE = 10.0


class NoRatingsError(ValueError):
    """Raised when there are no usable ratings to train on."""


@dataclass(frozen=True)
class Iteration:
    """Training metrics at the end of an iteration. The model is built lazily by calling `model`."""

    objective: float
    rmse: float
    model: Callable[[], FactorModel]


class RatingMatrix:
    """Usable ratings prepared for training, reusable across fits of any rank up to `max_rank`."""

    def __init__(self, ratings: DataFrame, max_rank: int = PRODUCTION_SETTINGS.rank):
        self._spark = ratings.sparkSession
        self._max_rank = max_rank
        movies = (
            usable(ratings)
            .groupBy("movie_id")
            .agg(
                F.count("*").alias("rows"), F.sum(F.col("rating") ** 2).alias("squares")
            )
        )
        movie_table = collect_if_small(movies)
        # In broadcast mode each task holds all movies' moments, which are larger than their factors.
        max_broadcast_movies = BROADCAST_BYTES.get(self._spark) // (
            SLOT_BYTES * moments_length(max_rank)
        )
        self._few_movies = (
            movie_table is not None and movie_table.num_rows <= max_broadcast_movies
        )
        if not self._few_movies:
            self._movies = materialize(movies)
            totals = self._movies.agg(F.sum("rows"), F.sum("squares")).first()
            self._cells = written_copy(aggregate_matrix_cells(ratings))
        elif movie_table.num_rows:
            self._movies = self._spark.createDataFrame(movie_table, movies.schema)
            totals = _column_sums(movie_table, "rows", "squares")
            self._cells = user_blocks(
                get_partial_cell_aggregates(ratings), movie_table["movie_id"].sort()
            )
        else:
            raise NoRatingsError(
                "nothing to train on: no good line or usable rating is left"
            )
        self.rating_rows, self._squares = totals

    def iterate(
        self,
        settings: Settings = PRODUCTION_SETTINGS,
        initial_factors: DataFrame | None = None,
    ) -> Iterator[Iteration]:
        """Yield ALS iterations indefinitely, each solving exactly for all users, then all movies.

        Movie vectors are initialised from `initial_factors`, with zeros for missing movies. If it
        is None, they are initialised randomly from the seed. Results do not depend on partitioning
        or row order.
        """
        if settings.rank > self._max_rank:
            raise ValueError(
                f"this matrix was laid out for ranks up to {self._max_rank}"
            )
        if initial_factors is None:
            movies = _init_random_vectors(self._movies, settings)
        else:
            zeros = F.array_repeat(F.lit(0.0), settings.rank)
            movies = self._movies.join(initial_factors, "movie_id", "left").select(
                "movie_id", F.coalesce("features", zeros).alias("features")
            )
        iterate_fn = (
            self._iterate_in_place if self._few_movies else self._iterate_by_joins
        )
        return iterate_fn(movies, settings)

    def fit(
        self,
        settings: Settings = PRODUCTION_SETTINGS,
        initial_factors: DataFrame | None = None,
    ) -> Iteration:
        """Run `settings.iterations` iterations and return the last one."""
        return next(
            islice(
                self.iterate(settings, initial_factors), settings.iterations - 1, None
            )
        )

    def _iterate_in_place(
        self, initial_factors: DataFrame, settings: Settings
    ) -> Iterator[Iteration]:
        def broadcast_factors(movies: pa.Table) -> Broadcast:
            vectors = movies.select(["movie_id", "features"]).sort_by("movie_id")
            return self._spark.sparkContext.broadcast(vectors)

        def build_model(
            fixed_factors: pa.Table, updated_factors: pa.Table
        ) -> FactorModel:
            movies = self._spark.createDataFrame(
                updated_factors.drop_columns(["explained", "penalty"])
            )
            users = solve_user_factors(
                self._cells, broadcast_factors(fixed_factors), settings
            )
            return FactorModel(users, movies.coalesce(1), settings.rank)

        # Safe to collect: one row per movie, and __init__ checked the count against the limit.
        fixed_factors = initial_factors.toArrow()
        while True:
            factors_broadcast = broadcast_factors(fixed_factors)
            updated_factors = solve_users_then_movies(
                self._cells, factors_broadcast, settings
            ).toArrow()
            # Never reuse this broadcast: executors delete its file but may still cache the path.
            factors_broadcast.unpersist()
            explained, penalty = _column_sums(updated_factors, "explained", "penalty")
            yield self._iteration(
                explained, penalty, partial(build_model, fixed_factors, updated_factors)
            )
            fixed_factors = updated_factors

    def _iterate_by_joins(
        self, movies: DataFrame, settings: Settings
    ) -> Iterator[Iteration]:
        while True:
            users = _solve_by_join(self._cells, "user_id", movies, settings)
            movies = _solve_by_join(self._cells, "movie_id", users, settings)
            explained, penalty = movies.agg(
                F.sum("explained"), F.sum("penalty")
            ).first()
            factors = (df.drop("explained", "penalty") for df in (users, movies))
            yield self._iteration(
                explained, penalty, partial(FactorModel, *factors, settings.rank)
            )

    def _iteration(
        self, explained: float, penalty: float, model: Callable[[], FactorModel]
    ) -> Iteration:
        squared_error = max(self._squares - explained, 0.0)
        return Iteration(
            squared_error + penalty, math.sqrt(squared_error / self.rating_rows), model
        )


def factorize(
    ratings: DataFrame, settings: Settings = PRODUCTION_SETTINGS
) -> FactorModel:
    """Fit factors for every user and movie with a usable rating. Repeated ratings all count."""
    return RatingMatrix(ratings, settings.rank).fit(settings).model()


def factorize_implicit(
    ratings: DataFrame,
    settings: Settings = PRODUCTION_SETTINGS,
    confidence: float = WATCH_CONFIDENCE,
) -> FactorModel:
    """Fit an implicit-feedback model (Hu et al., 2008) without enumerating unwatched pairs.

    The loss for a pair with score s is confidence * (1 - s)^2 plus the penalty if it was watched,
    and s^2 otherwise. Up to a constant, this equals s^2 for every pair plus a squared error on the
    watched ones, which is the standard objective with a gravity term.
    """
    extra_confidence = confidence - 1
    targets = written_copy(get_watched_pairs(ratings)).withColumn(
        "rating", F.lit(confidence / extra_confidence)
    )
    return factorize(
        targets,
        replace(
            settings, reg=settings.reg / extra_confidence, gravity=1 / extra_confidence
        ),
    )


def _column_sums(table: pa.Table, *names: str) -> list[float]:
    return [table[name].to_numpy().sum().item() for name in names]


def _init_random_vectors(movies: DataFrame, settings: Settings) -> DataFrame:
    """Generate pseudo-random unit vectors by hashing the seed and movie id.

    All components are positive, which speeds up convergence on positive ratings.
    """
    component_expr = (
        f"double(pmod(xxhash64({settings.seed:d}, movie_id, i), 1000000) + 1)"
    )
    random_vector = F.expr(
        f"transform(sequence(1, {settings.rank}), i -> {component_expr})"
    )
    normalized = with_unit_vectors(
        movies.withColumn("features", random_vector), settings.rank
    )
    return normalized.select("movie_id", F.col("direction").alias("features"))


def _solve_by_join(
    cells: DataFrame, key: str, fixed_factors: DataFrame, settings: Settings
) -> DataFrame:
    moments = compute_moments_by_key(cells, key, fixed_factors, settings.rank)
    if settings.gravity:
        gram_matrix = fixed_factors.selectExpr(
            *build_gram_matrix_exprs(settings.rank, repr(settings.gravity))
        ).first()
        gravity_term = F.lit([0.0] * (1 + settings.rank) + list(gram_matrix))
        moments = moments.withColumn(
            "moments", F.zip_with("moments", gravity_term, lambda a, b: a + b)
        )
    return materialize(solve_moments(moments, key, settings.rank, settings.reg))
