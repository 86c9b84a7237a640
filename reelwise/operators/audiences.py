"""Per-movie audiences: top users, interested-user counts and score quantiles.

The user table is the one that grows, so it is never broadcast or grouped by movie. Each task
pre-aggregates its users per movie, and only those partial aggregates are shuffled.
"""

import math
from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import MIN_LIKED_RATING
from reelwise.kernels.arrays import Batches, from_matrix, coalesce_batches, to_matrix
from reelwise.kernels.top_scores import (
    DOT_PRODUCT_TOLERANCE,
    top_k_targets,
    count_scores_at_least,
    first_per_group,
    iter_score_chunks,
)
from reelwise.model import DEFAULT_TOP_K, FactorModel
from reelwise.operators.blocks import MovieBlocks
from reelwise.operators.ranking import collect_in_rank_order, top_k_per_group
from reelwise.operators.ratings import get_watched_pairs
from reelwise.operators.scoring import (
    get_excluded_pairs,
    score_pairs,
    with_excluded_movies,
)
from reelwise.session import spread

# Number of users whose scores are sorted together and counted against the quantile cut points.
RUN_USERS = 100_000
# Cut point density: a gap wider than the allowed rank error has probability exp(-this value).
CUT_POINTS_PER_ERROR = 25


def top_users(
    users: DataFrame, blocks: MovieBlocks, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each movie's `k` highest-scoring users as (movie_id, rank, user_id, score).

    Ties go to the lower user_id. Users are excluded for movies in their optional `barred` column.
    """

    def partial_top_k(batches: Batches, block: pa.Table) -> Batches:
        movie_ids = block["movie_id"].to_numpy()
        movie_factors = to_matrix(block["features"])
        rows = np.empty(0, np.int64)
        user_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for batch in (unsorted.sort_by("user_id") for unsorted in batches):
            excluded_pairs = get_excluded_pairs(batch, movie_ids)
            new_rows, columns, new_scores = top_k_targets(
                movie_factors,
                to_matrix(batch["features"]),
                k,
                excluded_pairs and excluded_pairs[::-1],
            )
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            user_ids = np.append(user_ids, batch["user_id"].to_numpy()[columns])
            keep = first_per_group(rows, k, -scores, user_ids)
            rows = rows[keep]
            user_ids = user_ids[keep]
            scores = scores[keep]
        yield pa.record_batch(
            {"movie_id": movie_ids[rows], "user_id": user_ids, "score": scores}
        )

    schema = "movie_id long, user_id long, score double"
    candidates = blocks.meet(spread(users, "user_id"), "user_id", partial_top_k, schema)
    return top_k_per_group(candidates, ["movie_id"], [F.desc("score"), "user_id"], k)


def build_audiences(model: FactorModel, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` users for each movie in the model, whether or not they rated it."""
    return top_users(model.user_vectors, MovieBlocks(model.movie_vectors), k)


def build_title_audiences(
    model: FactorModel,
    movies: DataFrame,
    titles: DataFrame | str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Like `build_audiences`, for movies exactly matching a title or any `title` in a DataFrame.

    Movies that share a title each get their own list; an unknown title returns no rows.
    """
    if isinstance(titles, str):
        requested_movies = movies.filter(F.col("title") == titles)
    else:
        requested_movies = movies.join(
            titles.select("title").distinct(), "title", "left_semi"
        )
    matches = requested_movies.select("title", "movie_id").distinct()
    vectors = model.movie_vectors.join(matches, "movie_id", "left_semi")
    audiences = top_users(model.user_vectors, MovieBlocks(vectors), k)
    return matches.join(audiences, "movie_id").select(
        "title", "movie_id", "rank", "user_id", "score"
    )


def count_interested_users(
    users: DataFrame, blocks: MovieBlocks, threshold: float
) -> DataFrame:
    """Count the `interested` users per movie: those with a score of at least `threshold`."""

    def count_partition(batches: Batches, block: pa.Table) -> Batches:
        movie_factors = to_matrix(block["features"])
        counts = np.zeros(len(movie_factors), np.int64)
        for batch in batches:
            counts += count_scores_at_least(
                movie_factors, to_matrix(batch["features"]), threshold
            )
        yield pa.record_batch(
            {"movie_id": block["movie_id"].to_numpy(), "users": counts}
        )

    partial_counts = blocks.meet(
        spread(users, "user_id"),
        "user_id",
        count_partition,
        "movie_id long, users long",
    )
    return partial_counts.groupBy("movie_id").agg(F.sum("users").alias("interested"))


def find_prospective_audiences(
    model: FactorModel,
    ratings: DataFrame,
    threshold: float = MIN_LIKED_RATING,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Per movie, count interested users and `prospects` yet to see it, and list the top `k`."""
    blocks = MovieBlocks(model.movie_vectors)
    is_interested = F.col("score") >= threshold
    watched_counts = (
        score_pairs(get_watched_pairs(ratings), model)
        .filter(is_interested)
        .groupBy("movie_id")
        .count()
    )
    top_prospects = (
        top_users(with_excluded_movies(model.user_vectors, ratings), blocks, k)
        .filter(is_interested)
        .groupBy("movie_id")
        .agg(collect_in_rank_order("user_id").alias("best"))
    )
    interested_counts = count_interested_users(model.user_vectors, blocks, threshold)
    return (
        model.movies.join(interested_counts, "movie_id", "left")
        .join(watched_counts, "movie_id", "left")
        .join(top_prospects, "movie_id", "left")
        .select(
            "movie_id",
            F.zeroifnull("interested").alias("interested"),
            (F.zeroifnull("interested") - F.zeroifnull("count")).alias("prospects"),
            F.coalesce("best", F.array()).alias("best_prospects"),
        )
    )


def score_quantiles(
    model: FactorModel, quantiles: Mapping[str, float], rank_error: float = 0.005
) -> DataFrame:
    """Estimate the named quantiles of each movie's scores over all users, within `rank_error`.

    The scores of a fixed-size sample, the users with the lowest id hashes, serve as cut points.
    Every user is then scored and counted against the cut points near each quantile, and the result
    is the lowest cut point whose cumulative count reaches the quantile. Counts are additive, so the
    result does not depend on how the users are partitioned.
    """
    blocks = MovieBlocks(model.movie_vectors)
    users = model.user_vectors
    sampled_users = users.orderBy(F.xxhash64("user_id")).limit(
        math.ceil(CUT_POINTS_PER_ERROR / rank_error)
    )
    sample_factors = np.array(
        sampled_users.toArrow()["features"].to_pylist(), float
    ).reshape(-1, model.rank)
    probs = np.array(list(quantiles.values()))
    # Keep the cut points within six standard errors of each quantile's expected rank in the sample.
    margin = (
        6 * np.sqrt(len(sample_factors) * probs * (1 - probs)) + CUT_POINTS_PER_ERROR
    )
    distances = np.abs(
        np.arange(len(sample_factors))[:, None] - probs * len(sample_factors)
    )
    is_near_quantile = (distances <= margin).any(axis=1)
    max_sample_norm = np.linalg.norm(sample_factors, axis=1).max(initial=0)

    def get_cut_points(movie: np.ndarray) -> np.ndarray:
        return np.sort(sample_factors @ movie)[is_near_quantile]

    def count_partition(batches: Batches, block: pa.Table) -> Batches:
        movie_ids = block["movie_id"].to_numpy()
        movie_factors = to_matrix(block["features"])
        tolerances = (
            DOT_PRODUCT_TOLERANCE
            * max_sample_norm
            * np.linalg.norm(movie_factors, axis=1)
        )
        for chunk in coalesce_batches(batches, RUN_USERS):
            for movie_slice, scores in iter_score_chunks(
                movie_factors, to_matrix(chunk["features"])
            ):
                per_movie = zip(
                    np.sort(scores), movie_factors[movie_slice], tolerances[movie_slice]
                )
                cum_counts = [
                    row.searchsorted(get_cut_points(movie) + tol, "right")
                    for row, movie, tol in per_movie
                ]
                yield pa.record_batch(
                    {
                        "movie_id": movie_ids[movie_slice],
                        "users": np.full(len(cum_counts), chunk.num_rows),
                        "under": from_matrix(np.array(cum_counts, np.int32)),
                    }
                )

    def select_quantiles(batches: Batches, block: pa.Table) -> Batches:
        factors_by_movie = dict(
            zip(block["movie_id"].to_pylist(), to_matrix(block["features"]))
        )
        rows = (
            row
            for batch in (unsorted.sort_by("movie_id") for unsorted in batches)
            for row in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
            if row[0] in factors_by_movie
        )
        estimates = {}
        for movie_id, partials in groupby(rows, lambda row: row[0]):
            user_count, cum_counts = 0, np.int64(0)
            for _, chunk_users, chunk_cum_counts in partials:
                user_count = user_count + chunk_users
                cum_counts = cum_counts + chunk_cum_counts
            indices = np.minimum(
                cum_counts.searchsorted(probs * user_count), len(cum_counts) - 1
            )
            estimates[movie_id] = get_cut_points(factors_by_movie[movie_id])[indices]
        if estimates:
            columns = [np.array(list(estimates)), *np.array(list(estimates.values())).T]
            yield pa.record_batch(columns, ["movie_id", *quantiles])

    schema = "movie_id long, users long, under array<int>"
    partial_counts = blocks.meet(
        spread(users, "user_id"), "user_id", count_partition, schema
    )
    counts_by_movie = partial_counts.repartition("movie_id").sortWithinPartitions(
        "movie_id"
    )
    schema = ", ".join(["movie_id long", *(f"{name} double" for name in quantiles)])
    return blocks.meet(
        counts_by_movie, "movie_id", select_quantiles, schema, tile_rows=10_000
    )
