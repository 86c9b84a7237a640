"""Popularity-based recommendations for cold-start users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.model import DEFAULT_TOP_K
from reelwise.operators.joins import join_lookup
from reelwise.operators.ranking import with_running_totals
from reelwise.operators.ratings import get_watched_pairs
from reelwise.sources.scratch import materialize


def recommend_most_watched(
    ratings: DataFrame, known_users: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the `k` most watched unseen movies to each user not in `known_users`.

    For a user who has seen h movies, the results are within the top h + k by popularity, so the
    work per user is proportional to their history, not to the catalogue size.
    """
    watcher_counts = (
        get_watched_pairs(ratings)
        .groupBy("movie_id")
        .agg(F.count("*").alias("watchers"))
    )
    ranked_movies = materialize(
        with_running_totals(
            watcher_counts, [F.desc("watchers"), "movie_id"], {"place": F.lit(1)}
        )
    )
    cold_start_pairs = get_watched_pairs(ratings).join(
        known_users.select("user_id"), "user_id", "left_anti"
    )
    seen_ranks = F.collect_list("place")
    unseen_ranks = F.array_except(
        F.sequence(F.lit(1).cast("long"), F.count("*") + k), seen_ranks
    )
    recommended_ranks = (
        join_lookup(
            cold_start_pairs, ranked_movies.select("movie_id", "place"), ["movie_id"]
        )
        .groupBy("user_id")
        .agg(F.slice(unseen_ranks, 1, k).alias("places"))
        .select("user_id", F.posexplode("places").alias("index", "place"))
    )
    return join_lookup(recommended_ranks, ranked_movies, ["place"]).select(
        "user_id", (F.col("index") + 1).alias("rank"), "movie_id", "watchers"
    )
