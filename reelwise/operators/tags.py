"""Normalisation, ranking and similarity matching of free-text tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import has_ids
from reelwise.model import DEFAULT_TOP_K
from reelwise.operators.joins import join_lookup
from reelwise.operators.overlaps import top_k_by_jaccard
from reelwise.operators.ranking import top_k_per_group
from reelwise.sources.scratch import materialize


def normalise_tags(tags: DataFrame) -> DataFrame:
    """Trim and lower-case tags, dropping rows with a missing id or a null or empty tag."""
    cleaned = tags.select("user_id", "movie_id", F.lower(F.trim("tag")).alias("tag"))
    return cleaned.filter(has_ids() & (F.col("tag") != ""))


def get_top_tags(tags: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each movie's top `k` tags by distinct `taggers`, breaking ties in code point order."""
    grouped = normalise_tags(tags).groupBy("movie_id", "tag")
    counts = grouped.agg(F.count_distinct("user_id").alias("taggers"))
    return top_k_per_group(counts, ["movie_id"], [F.desc("taggers"), "tag"], k)


def match_movies_by_tags(
    tags: DataFrame, modelled_movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Match each tagged, unmodelled movie to its top `k` modelled movies by tag Jaccard index."""
    modelled_ids = modelled_movies.select(
        "movie_id", F.col("movie_id").alias("modelled_id")
    )
    movies_by_tag = (
        join_lookup(normalise_tags(tags), modelled_ids, ["movie_id"], "left")
        .groupBy("tag")
        .agg(
            F.collect_set(F.nullif("movie_id", "modelled_id")).alias("sources"),
            F.collect_set("modelled_id").alias("targets"),
        )
    )
    return top_k_by_jaccard(materialize(movies_by_tag), k).withColumnRenamed(
        "shared", "shared_tags"
    )
