"""User page content: recommended titles and the user's own top-rated titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.model import HISTORY_LENGTH
from reelwise.operators.gathering import repartition_by_key
from reelwise.operators.joins import LookupTable, join_lookup
from reelwise.operators.ranking import collect_in_rank_order, top_k_per_group
from reelwise.operators.ratings import USER_MOVIE_KEY, usable
from reelwise.session import estimate_num_partitions


def join_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add titles, producing one row per catalogue match. Rows without a match are dropped."""
    with_titles = join_lookup(df, movies.select("movie_id", "title"), ["movie_id"])
    return with_titles.select(*df.columns, "title")


def best_rated(
    ratings: DataFrame, movies: DataFrame, n: int = HISTORY_LENGTH
) -> DataFrame:
    """Each user's `n` best-rated titles as (user_id, rank, movie_id, title, rating).

    Unlisted movies drop out before ranking, so they use up no place. Every other rating has a title
    at least, so only a user's `n` best ratings need theirs.
    """
    titles = LookupTable(movies.select("movie_id", "title"))
    order_by = [F.desc("rating"), "movie_id"]

    def keep_top_n(df: DataFrame) -> DataFrame:
        return top_k_per_group(df, ["user_id"], order_by, n).drop("rank")

    matched_ratings = titles.onto(
        usable(ratings).select(*USER_MOVIE_KEY, "rating"), ["movie_id"], "left_semi"
    )
    top_ratings = keep_top_n(repartition_by_key(matched_ratings, "user_id", keep_top_n))
    with_titles = titles.onto(top_ratings, ["movie_id"]).select(
        *USER_MOVIE_KEY, "title", "rating"
    )
    return top_k_per_group(
        with_titles, ["user_id"], [*order_by, F.asc_nulls_last("title")], n
    )


def build_page_sections(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Both lists as rows of (user_id, section, rank, movie_id, title, rating)."""
    recommended = join_titles(recommendations, movies).withColumn(
        "section", F.lit("recommended")
    )
    history = best_rated(ratings, movies).withColumn("section", F.lit("history"))
    sections = recommended.unionByName(history, allowMissingColumns=True)
    return sections.select("user_id", "section", "rank", "movie_id", "title", "rating")


def build_dashboards(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build one row per user with `recommended` and `history` arrays; either may be empty."""

    def collect_section(section: str, *fields: str) -> Column:
        # Duplicate catalogue ids produce duplicate ranks, so break ties by title, nulls last.
        tiebreakers = (F.isnull("title"), "title")
        in_section = F.col("section") == section
        return collect_in_rank_order(
            F.struct(*fields), tiebreakers, where=in_section
        ).alias(section)

    # Users usually have far fewer entries than ratings, so the rating count can size the shuffle.
    num_partitions = estimate_num_partitions(ratings.sparkSession, ratings.count())
    return (
        build_page_sections(recommendations, ratings, movies)
        .repartition(num_partitions, "user_id")
        .groupBy("user_id")
        .agg(
            collect_section("recommended", "rank", "movie_id", "title"),
            collect_section("history", "movie_id", "title", "rating"),
        )
    )
