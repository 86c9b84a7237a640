"""Approximate top-k recommendations that score each user against a candidate list only.

Users with similar vectors share most of their top movies. A sample of users is clustered with
spherical k-means, the movies are ranked once per cluster, and each user is scored against their
cluster's top-ranked movies. The number of candidates is calibrated on a few users who are scored
exhaustively, so nothing is assumed about the model: if it has no cluster structure, the candidate
lists grow to the whole catalogue.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import TIE_PRECISION_DECIMALS, is_nonzero_vector
from reelwise.kernels.arrays import (
    Batches,
    list_parent_indices,
    to_matrix,
    to_ragged,
    normalize_rows,
)
from reelwise.kernels.top_scores import top_k_targets
from reelwise.model import DEFAULT_TOP_K, FactorModel
from reelwise.operators.blocks import MovieBlocks
from reelwise.operators.ranking import explode_with_rank
from reelwise.operators.scoring import (
    TOP_K_COLUMN,
    build_top_k_array,
    merge_top_k_lists,
    compute_top_k_lists,
)
from reelwise.session import run_concurrently, create_small_dataframe, spread
from reelwise.sources.scratch import materialize

KMEANS_ITERATIONS = 5


@dataclass(frozen=True)
class ApproximateRecommendations:
    """(user_id, rank, movie_id, score) rows, and the dot products computed per user-movie pair."""

    rows: DataFrame
    scored_share: float


def recommend_approximately(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    target_recall: float = 0.98,
    num_clusters: int = 64,
    sample_size: int = 2_000,
    calibration_size: int = 160,
) -> ApproximateRecommendations:
    """Return each user's approximate top `k`, with exact scores and recall near `target_recall`.

    Clusters are fitted on the `sample_size` users with the lowest id hashes, and the last
    `calibration_size` of those determine the number of candidates per cluster. The result is
    deterministic for a given model and parameters.
    """
    users = model.user_vectors
    users_by_hash = users.filter(is_nonzero_vector("features")).orderBy(
        F.xxhash64("user_id")
    )
    sampled_features, user_count, movie_blocks = run_concurrently(
        users.sparkSession,
        lambda: users_by_hash.limit(sample_size).toArrow()["features"],
        users.count,
        lambda: MovieBlocks(model.movie_vectors),
    )
    sample = (
        to_matrix(sampled_features)
        if len(sampled_features)
        else np.zeros((1, model.rank))
    )
    centroids = _fit_centroids(normalize_rows(sample), num_clusters)
    candidate_blocks, num_candidates = _build_candidate_lists(
        centroids, sample[-calibration_size:], movie_blocks, k, target_recall
    )

    def score_block(batches: Batches, block: pa.Table) -> Batches:
        movie_ids = block["movie_id"].to_numpy()
        movie_vectors = to_matrix(block["features"])
        movie_clusters, lengths = to_ragged(block["groups"])
        for batch in batches:
            user_vectors = to_matrix(batch["features"])
            user_clusters = _assign_clusters(user_vectors, centroids)
            for cluster in np.intersect1d(user_clusters, movie_clusters):
                members = np.flatnonzero(user_clusters == cluster)
                candidates = movie_clusters == cluster
                candidates = list_parent_indices(lengths)[candidates]
                top_k = top_k_targets(
                    user_vectors[members], movie_vectors[candidates], k
                )
                top_k_array = build_top_k_array(
                    top_k, movie_ids[candidates], len(members)
                )
                yield pa.record_batch(
                    {"user_id": batch["user_id"].take(members), "best": top_k_array}
                )

    lists = candidate_blocks.meet(
        spread(users, "user_id"),
        "user_id",
        score_block,
        f"user_id long, {TOP_K_COLUMN}",
    )
    if not candidate_blocks.is_whole:
        lists = lists.groupBy("user_id").agg(merge_top_k_lists(k))
    setup_cost = (len(centroids) + len(sample[-calibration_size:])) * movie_blocks.size
    setup_cost += KMEANS_ITERATIONS * len(sample) * len(centroids)
    total_cost = setup_cost + user_count * (len(centroids) + num_candidates)
    pair_count = user_count * movie_blocks.size
    scored_share = total_cost / pair_count if pair_count else 0.0
    return ApproximateRecommendations(explode_with_rank(lists, "best"), scored_share)


def _assign_clusters(user_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (normalize_rows(user_vectors) @ centroids.T)
        .round(TIE_PRECISION_DECIMALS)
        .argmax(axis=1)
    )


def _fit_centroids(unit_vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run spherical k-means, initialised from the first rows since the input order is random."""
    centroids = unit_vectors[:num_clusters]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _assign_clusters(unit_vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, unit_vectors)
        centroids = normalize_rows(sums[np.unique(assignments)])
    return centroids


def _build_candidate_lists(
    centroids: np.ndarray,
    calibration_vectors: np.ndarray,
    movie_blocks: MovieBlocks,
    k: int,
    target_recall: float,
) -> tuple[MovieBlocks, int]:
    """Return the candidate movies, with their cluster ids in `groups`, and the list length.

    The length is the rank cutoff in the per-cluster rankings that covers `target_recall` of the
    calibration users' exact top-k movies, and is at least `k`.
    """

    def rank_movies(
        cluster_ids: np.ndarray, vectors: np.ndarray, limit: int
    ) -> DataFrame:
        rows = list(
            zip(range(len(cluster_ids)), cluster_ids.tolist(), vectors.tolist())
        )
        queries = create_small_dataframe(
            spark, rows, "number int, group int, features array<double>"
        )
        lists = compute_top_k_lists(
            queries, movie_blocks, limit, keep=["number", "group"]
        )
        return explode_with_rank(lists, "best").select("group", "movie_id", "rank")

    spark = movie_blocks.movies.sparkSession
    cluster_rankings, exact_top_k = run_concurrently(
        spark,
        lambda: materialize(
            rank_movies(np.arange(len(centroids)), centroids, max(movie_blocks.size, 1))
        ),
        lambda: materialize(
            rank_movies(
                _assign_clusters(calibration_vectors, centroids), calibration_vectors, k
            ).drop("rank")
        ),
    )
    ranks = (
        cluster_rankings.join(F.broadcast(exact_top_k), ["group", "movie_id"])
        .toArrow()["rank"]
        .to_numpy()
    )
    num_candidates = (
        max(k, int(np.quantile(ranks, target_recall, method="higher")))
        if len(ranks)
        else k
    )
    candidates = cluster_rankings.filter(F.col("rank") <= num_candidates).groupBy(
        "movie_id"
    )
    candidates = candidates.agg(F.collect_list("group").alias("groups"))
    return MovieBlocks(movie_blocks.movies.join(candidates, "movie_id")), num_candidates
