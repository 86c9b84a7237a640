"""User similarity search based on the Jaccard similarity of watch histories.

Identical histories are deduplicated before the search, so many duplicate accounts cost no more to
search than a single account. Results are expanded back to individual users at the end.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.model import DEFAULT_TOP_K
from reelwise.operators.components import connected_components
from reelwise.operators.crowds import find_nearest_edges, find_spanning_edges
from reelwise.operators.history_search import (
    NEAR_DUPLICATE_THRESHOLD,
    SIMILARITY_THRESHOLD,
    Banding,
    find_similar_histories,
)
from reelwise.operators.joins import SaltedRows, join_lookup
from reelwise.operators.ranking import (
    explode_with_rank,
    collect_in_rank_order,
    top_k_per_group,
    top_n,
)
from reelwise.operators.ratings import (
    filter_by_user,
    get_liked_pairs,
    build_watch_histories,
    get_watched_pairs,
)
from reelwise.session import PAIR_SLICE_ROWS
from reelwise.sources.scratch import materialize


class Viewers:
    """Similarity index over (user_id, movies) rows, grouped by watch history.

    Each distinct history is keyed by `history_id`, the lowest user_id with that history.
    Approximate searches generate candidate pairs using the LSH parameters in `banding`.
    """

    def __init__(self, histories: DataFrame, banding: Banding = Banding()):
        self._banding = banding
        self._users = materialize(histories)
        distinct_histories = self._users.groupBy("movies").agg(
            F.min("user_id").alias("history_id"), F.count("*").alias("copies")
        )
        self._histories = materialize(distinct_histories)
        members = materialize(_assign_history_ids(self._users, self._histories))
        self._members = SaltedRows.of(members, ["history_id"], PAIR_SLICE_ROWS)

    @classmethod
    def of(cls, ratings: DataFrame, banding: Banding = Banding()) -> "Viewers":
        """Build the index from users with at least one watched movie in `ratings`."""
        return cls(build_watch_histories(ratings), banding)

    def pairs(
        self, threshold: Fraction = SIMILARITY_THRESHOLD, exact: bool = False
    ) -> DataFrame:
        """Return (user_id < other_id, shared_movies, jaccard) for pairs at or above `threshold`.

        The metrics are always exact, and identical histories are always paired. Unless `exact` is
        set, some pairs close to the threshold are missed.
        """
        banding = None if exact else self._banding
        edges = self._with_copies(
            find_similar_histories(self._histories, threshold, banding)
        )
        pairs = self._between(self._members, edges)
        return _canonicalise_pairs(
            pairs.filter("first_history_id != history_id OR first_id < user_id")
        )

    def pairs_involving(
        self, users: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
    ) -> DataFrame:
        """Return the `pairs` with at least one user_id in `users`, querying only those users."""
        query_members = materialize(
            self._members.rows.join(users, "user_id", "left_semi")
        )
        query_history_ids = query_members.select("history_id")
        history_pairs = find_similar_histories(
            self._histories, threshold, self._banding, involving=query_history_ids
        )
        edges = _symmetrise_edges(self._with_copies(history_pairs))
        pairs = self._between(
            SaltedRows.of(query_members, ["history_id"], PAIR_SLICE_ROWS), edges
        )
        return _canonicalise_pairs(pairs.filter("first_id != user_id")).distinct()

    def nearest(
        self, k: int = DEFAULT_TOP_K, threshold: Fraction = SIMILARITY_THRESHOLD
    ) -> DataFrame:
        """Return each user's approximate `k` nearest users as (user_id, rank, other_id, jaccard).

        One list of k + 1 candidates is built per history, then each user's self-match is removed.
        """
        nearest_edges = find_nearest_edges(self._histories, threshold, k, self._banding)
        edges = _symmetrise_edges(self._with_copies(nearest_edges))
        order = [F.desc("jaccard"), "other_history_id"]
        top_edges = top_k_per_group(edges, ["history_id"], order, k + 1)
        first_members = top_k_per_group(
            self._members.rows, ["history_id"], ["user_id"], k + 1
        ).drop("rank")
        # Salt the join: a history with many near-duplicates is a neighbour of all of them.
        top_edges = SaltedRows.of(
            materialize(top_edges.drop("rank")), ["other_history_id"]
        )
        candidates = top_edges.join(first_members.toDF("other_history_id", "other_id"))
        candidate_lists = (
            top_k_per_group(
                candidates, ["history_id"], [F.desc("jaccard"), "other_id"], k + 1
            )
            .groupBy("history_id")
            .agg(collect_in_rank_order(F.struct("other_id", "jaccard")).alias("offers"))
        )
        without_self = F.filter(
            "offers", lambda candidate: candidate.other_id != F.col("user_id")
        )
        neighbour_lists = self._members.join(candidate_lists).select(
            "user_id", F.slice(without_self, 1, k).alias("nearest")
        )
        return explode_with_rank(neighbour_lists, "nearest")

    def groups(self, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
        """Return (user_id, group_id, group_size) per the exact similarity graph's components."""
        components = connected_components(
            find_spanning_edges(self._histories, threshold)
        )
        labelled = self._members.join(components.toDF("history_id", "root"), "left")
        labelled = materialize(
            labelled.select(
                "user_id", F.coalesce("root", "history_id").alias("group_id")
            )
        )
        group_sizes = labelled.groupBy("group_id").agg(F.count("*").alias("group_size"))
        with_sizes = SaltedRows.of(labelled, ["group_id"]).join(group_sizes)
        return with_sizes.select("user_id", "group_id", "group_size")

    def recommend(self, ratings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """For each user with `neighbours`, return the `k` unseen `movie_ids` most liked by them."""
        neighbours = materialize(self.nearest(k))
        user_likes = (
            get_liked_pairs(ratings).groupBy("user_id").agg(F.collect_list("movie_id"))
        )
        neighbour_likes = SaltedRows.of(neighbours, ["other_id"]).join(
            user_likes.toDF("other_id", "liked"), "left"
        )
        like_counts = (
            neighbour_likes.join(self._users.hint("merge"), "user_id")
            .select(
                "user_id",
                F.explode(F.array_except("liked", "movies")).alias("movie_id"),
            )
            .groupBy("user_id", "movie_id")
            .count()
        )
        recommendations = (
            top_k_per_group(like_counts, ["user_id"], [F.desc("count"), "movie_id"], k)
            .groupBy("user_id")
            .agg(collect_in_rank_order("movie_id").alias("movie_ids"))
        )
        return (
            neighbours.groupBy("user_id")
            .agg(collect_in_rank_order("other_id").alias("neighbours"))
            .join(recommendations, "user_id", "left")
            .withColumn("movie_ids", F.coalesce("movie_ids", F.array()))
        )

    def _between(self, source_members: SaltedRows, edges: DataFrame) -> DataFrame:
        """Expand history edges to user pairs: `first_id` (source) and `user_id` (target)."""
        column_mapping = {"user_id": "first_id", "history_id": "first_history_id"}
        with_source_users = source_members.join(edges).withColumnsRenamed(
            column_mapping
        )
        return self._members.join(
            with_source_users.withColumnRenamed("other_history_id", "history_id")
        )

    def _with_copies(self, history_pairs: DataFrame) -> DataFrame:
        """Add a self-loop to `history_pairs` for each history shared by multiple users."""
        self_loops = self._histories.filter("copies > 1").selectExpr(
            "history_id",
            "history_id AS other_history_id",
            "bigint(size(movies)) AS shared_movies",
            "1d AS jaccard",
        )
        return history_pairs.drop("copies", "other_copies").unionByName(self_loops)


def _assign_history_ids(users: DataFrame, histories: DataFrame) -> DataFrame:
    """Map each user_id to its history_id, looking up only histories shared by multiple users.

    The join key is a digest of the movie list. It does not compress, so it is dropped after use.
    """
    digest = F.unhex(F.sha2(F.col("movies").cast("string"), 256)).alias("digest")
    shared_histories = histories.filter("copies > 1").select(digest, "history_id")
    joined = join_lookup(
        users.select("user_id", digest), shared_histories, ["digest"], "left"
    )
    return joined.select(
        F.coalesce("history_id", "user_id").alias("history_id"), "user_id"
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, emitting self-loops only once."""
    stack_expr = (
        "stack(2, true, history_id, other_history_id,"
        " history_id != other_history_id, other_history_id, history_id)"
        " AS (wanted, history_id, other_history_id)"
    )
    return (
        edges.selectExpr(stack_expr, "shared_movies", "jaccard")
        .filter("wanted")
        .drop("wanted")
    )


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.least("first_id", "user_id").alias("user_id"),
        F.greatest("first_id", "user_id").alias("other_id"),
        "shared_movies",
        "jaccard",
    )


def find_users_similar_to(
    ratings: DataFrame, user_id: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` users with the highest Jaccard similarity to `user_id`, by an exact scan."""
    user_movies = get_watched_pairs(filter_by_user(ratings, user_id)).select(
        "movie_id", F.lit(True).alias("shared")
    )
    other_user_movies = get_watched_pairs(ratings).filter(F.col("user_id") != user_id)
    shared_count = F.count("shared")
    overlaps = (
        join_lookup(other_user_movies, user_movies, ["movie_id"], "left")
        .groupBy(F.col("user_id").alias("other_id"))
        .agg(
            shared_count.alias("shared_movies"),
            (shared_count / (F.count("*") + user_movies.count() - shared_count)).alias(
                "jaccard"
            ),
        )
        .filter("shared_movies > 0")
    )
    return top_n(overlaps, [F.desc("jaccard"), "other_id"], k)
