"""Model-free recommendations based on movie co-occurrence in watch histories."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import TIE_PRECISION_DECIMALS
from reelwise.kernels.arrays import (
    Batches,
    lookup_sorted,
    list_parent_indices,
    coalesce_batches,
    spans,
    list_offsets,
    to_ragged,
)
from reelwise.kernels.top_scores import (
    CHUNK_SCORES,
    first_per_group,
    select_top_k_candidates,
)
from reelwise.model import DEFAULT_TOP_K
from reelwise.operators.blocks import MovieBlocks
from reelwise.operators.overlaps import top_k_by_jaccard
from reelwise.operators.ranking import explode_with_rank
from reelwise.operators.ratings import build_watch_histories
from reelwise.operators.scoring import (
    TOP_K_COLUMN,
    get_excluded_pairs,
    build_top_k_array,
    merge_top_k_lists,
)
from reelwise.sources.scratch import materialize


def find_co_watched_movies(ratings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` movies for each movie, ranked by Jaccard similarity of their viewers."""
    similar_movies = _top_k_co_watched(materialize(build_watch_histories(ratings)), k)
    return similar_movies.withColumnRenamed("shared", "shared_users")


def recommend_co_watched(
    ratings: DataFrame, k: int = DEFAULT_TOP_K, neighbours: int = 20
) -> DataFrame:
    """Return each user's top `k` unwatched movies as (user_id, rank, movie_id, weight).

    Each watched movie contributes its similarity to each of its `neighbours` most co-watched
    movies. Weights are summed in the task that holds the user's history, so the large candidate
    set is never exploded into rows.
    """

    def score_block(batches: Batches, block: pa.Table) -> Batches:
        yield from coalesce_batches(_top_weighted_candidates(batches, block, k), 10_000)

    histories = materialize(build_watch_histories(ratings))
    sources_agg = F.collect_list(F.struct("lender_id", "jaccard")).alias("lenders")
    similarities = _top_k_co_watched(histories, neighbours).withColumnRenamed(
        "movie_id", "lender_id"
    )
    blocks = MovieBlocks(
        similarities.groupBy(F.col("other_id").alias("movie_id")).agg(sources_agg)
    )
    users = histories.withColumnRenamed("movies", "barred")
    top_k_lists = blocks.meet(
        users, "user_id", score_block, f"user_id long, {TOP_K_COLUMN}"
    )
    if not blocks.is_whole:
        top_k_lists = top_k_lists.groupBy("user_id").agg(
            merge_top_k_lists(k, TIE_PRECISION_DECIMALS)
        )
    return explode_with_rank(top_k_lists, "best").withColumnRenamed("score", "weight")


def _top_k_co_watched(histories: DataFrame, k: int) -> DataFrame:
    return top_k_by_jaccard(
        histories.selectExpr("movies AS sources", "movies AS targets"), k
    )


def _top_weighted_candidates(batches: Batches, block: pa.Table, k: int) -> Batches:
    """Yield each user's top `k` movies in `block` as `best`, given the watch history in `barred`."""
    movie_ids = block["movie_id"].to_numpy()
    source_lists = block["lenders"].combine_chunks()
    source_ids, jaccards = (
        field.to_numpy() for field in source_lists.flatten().flatten()
    )
    unique_sources, counts = np.unique(source_ids, return_counts=True)
    source_order = np.argsort(source_ids)
    offsets = list_offsets(counts)
    target_indices = list_parent_indices(source_lists.value_lengths().to_numpy())[
        source_order
    ]
    edge_weights = jaccards[source_order]
    chunk_size = max(CHUNK_SCORES // len(movie_ids), 1)
    for users in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        watched, lengths = to_ragged(users["barred"])
        is_source, positions = lookup_sorted(unique_sources, watched)
        edge_indices = spans(offsets[positions], counts[positions])
        weights = np.zeros((len(users), len(movie_ids)))
        rows = np.repeat(list_parent_indices(lengths)[is_source], counts[positions])
        np.add.at(
            weights.ravel(),
            rows * len(movie_ids) + target_indices[edge_indices],
            edge_weights[edge_indices],
        )
        weights[get_excluded_pairs(users, movie_ids)] = 0
        rows, columns = select_top_k_candidates(
            np.where(weights > 0, weights, -np.inf), k, 10.0**-TIE_PRECISION_DECIMALS
        )
        selected = first_per_group(
            rows, k, -weights[rows, columns].round(TIE_PRECISION_DECIMALS)
        )
        top_k_entries = (
            rows[selected],
            columns[selected],
            weights[rows[selected], columns[selected]],
        )
        top_k_array = build_top_k_array(top_k_entries, movie_ids, len(users))
        yield pa.record_batch({"user_id": users["user_id"], "best": top_k_array})
