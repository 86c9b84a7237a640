"""Filters and aggregations over the search request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.text import named_id
from reelwise.model import FactorModel


def get_user_searches(lookups: DataFrame) -> DataFrame:
    """Return user searches as (request_id, requested_at, user_id), including duplicates.

    user_id is null unless the entry is exactly the canonical decimal representation of an id.
    """
    searches = lookups.filter(F.col("kind") == "user")
    return searches.select(
        "request_id", "requested_at", named_id(F.col("entry")).alias("user_id")
    )


def get_searched_titles(lookups: DataFrame) -> DataFrame:
    """Return the `title` entered in each search for a movie's audience."""
    return lookups.filter(F.col("kind") == "movie").select(
        F.col("entry").alias("title")
    )


def count_requests_per_user(lookups: DataFrame) -> DataFrame:
    """Count the distinct search `requests` for each user_id."""
    valid_searches = get_user_searches(lookups).filter(F.col("user_id").isNotNull())
    return valid_searches.groupBy("user_id").agg(
        F.count_distinct("request_id").alias("requests")
    )


def count_search_outcomes(
    lookups: DataFrame, ratings: DataFrame, movies: DataFrame, model: FactorModel
) -> DataFrame:
    """Count requests by day, kind and outcome: 'modelled', known with 'no_vector', or 'unknown'."""

    def build_entries(
        kind: str, df: DataFrame, entry_col: str, is_modelled: bool
    ) -> DataFrame:
        columns = (F.lit(kind), F.col(entry_col).cast("string"), F.lit(is_modelled))
        return df.select(*columns).toDF("kind", "entry", "modelled")

    known_entries = (
        build_entries("user", model.users, "user_id", True)
        .union(
            build_entries(
                "user", ratings.select("user_id").distinct(), "user_id", False
            )
        )
        .union(
            build_entries(
                "movie",
                movies.join(model.movies, "movie_id", "left_semi"),
                "title",
                True,
            )
        )
        .union(build_entries("movie", movies, "title", False))
        .groupBy("kind", "entry")
        .agg(F.bool_or("modelled").alias("modelled"))
    )
    # Aggregate before the join to reduce each hot key to one row per day.
    daily_counts = (
        lookups.select(
            "request_id", F.col("requested_at").cast("date"), "kind", "entry"
        )
        .distinct()
        .groupBy(F.col("requested_at").alias("request_date"), "kind", "entry")
        .count()
    )
    is_modelled = F.col("modelled")
    outcome = (
        F.when(is_modelled, "modelled")
        .when(~is_modelled, "no_vector")
        .otherwise("unknown")
    )
    return (
        daily_counts.join(known_entries, ["kind", "entry"], "left")
        .groupBy("request_date", "kind", outcome.alias("outcome"))
        .agg(F.sum("count").alias("requests"))
    )
