"""Base views of the rating store, used as inputs by other operators.

Data is aggregated by (user, movie) before being grouped or joined by user. This limits skew: even
a shared account has at most one row per movie, however often it rates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import has_ids, has_finite_rating, is_liked
from reelwise.operators.gathering import repartition_by_key

USER_MOVIE_KEY = ["user_id", "movie_id"]


def usable(ratings: DataFrame) -> DataFrame:
    """Return rows with both ids and a finite rating, keeping duplicates and off-scale values."""
    return ratings.filter(has_ids() & has_finite_rating())


def get_watched_pairs(ratings: DataFrame, fan_out: int = 1) -> DataFrame:
    """Who has seen what: the distinct (user_id, movie_id), whatever the rating.

    They are `gathered` by user, in tasks that have room for `fan_out` rows per pair.
    """
    pairs = ratings.filter(has_ids()).select(*USER_MOVIE_KEY)
    return repartition_by_key(pairs, "user_id", DataFrame.distinct, fan_out).distinct()


def get_liked_pairs(ratings: DataFrame, fan_out: int = 1) -> DataFrame:
    """The distinct (user_id, movie_id) that were ever rated as liked."""
    return get_watched_pairs(ratings.filter(is_liked()), fan_out)


def build_watch_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's distinct watched `movies` as a sorted array, bounded by catalogue size."""
    movies = F.sort_array(F.collect_set("movie_id")).alias("movies")
    return ratings.filter(has_ids()).groupBy("user_id").agg(movies)


def aggregate_matrix_cells(ratings: DataFrame) -> DataFrame:
    """Per (user_id, movie_id), the number of usable `rating_rows` and their `rating_sum`."""
    return _merge_partial_aggregates(get_partial_cell_aggregates(ratings))


def get_partial_cell_aggregates(ratings: DataFrame) -> DataFrame:
    """Return the partial aggregates for `aggregate_matrix_cells`, partitioned by user."""
    parts = usable(ratings).selectExpr(
        *USER_MOVIE_KEY, "1L AS rating_rows", "double(rating) AS rating_sum"
    )
    return repartition_by_key(parts, "user_id", _merge_partial_aggregates)


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("rating_rows", "rating_sum"))
    return parts.groupBy(*USER_MOVIE_KEY).agg(*sums)


def count_duplicate_ratings(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Usable rows with repeats folded up: (user_id, movie_id, rating) and its `rating_rows`."""
    return (
        usable(ratings)
        .groupBy(*USER_MOVIE_KEY, "rating", *extra_keys)
        .agg(F.count("*").alias("rating_rows"))
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each user's latest rating of each movie, with its rated_at.

    Ratings are ordered by rated_at, with null treated as oldest. Ties go to the higher rating.
    """
    latest = F.max(F.struct("rated_at", "rating")).alias("latest")
    deduplicated = usable(ratings).groupBy(*USER_MOVIE_KEY).agg(latest)
    return deduplicated.select(*USER_MOVIE_KEY, "latest.rating", "latest.rated_at")


def merge_latest_ratings(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest ratings across both tables, flagging inserts and updates as `changed`."""

    def add_version(df: DataFrame, is_stored: bool) -> DataFrame:
        version = F.struct("rated_at", "rating", F.lit(is_stored).alias("stored"))
        return usable(df).select(*USER_MOVIE_KEY, version.alias("version"))

    versions = add_version(incoming, False).union(add_version(stored, True))
    deduplicated = versions.groupBy(*USER_MOVIE_KEY).agg(
        F.max("version").alias("latest")
    )
    is_changed = (~F.col("latest.stored")).alias("changed")
    return deduplicated.select(
        *USER_MOVIE_KEY, "latest.rating", "latest.rated_at", is_changed
    )


def filter_by_user(df: DataFrame, user_id: int) -> DataFrame:
    """Return one user's rows. The id is bound as a literal and the predicate is pushed down."""
    return df.filter(F.col("user_id") == F.lit(int(user_id)))
