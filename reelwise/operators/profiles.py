"""Data profiling and quality audits for the rating store and the catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.dates import is_late
from reelwise.functions.ratings import (
    has_ids,
    has_finite_rating,
    is_liked,
    is_off_scale,
)
from reelwise.operators.ranking import with_running_totals
from reelwise.operators.ratings import USER_MOVIE_KEY, get_latest_ratings, usable

# HyperLogLog sketches use 2^14 registers: 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating statistics, activity rank and cumulative share of all ratings."""
    user_stats = (
        usable(ratings)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rating_rows"),
            F.count_distinct("movie_id").alias("movies"),
            F.avg("rating").alias("mean_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    measures = {"activity_rank": F.lit(1), "rows_so_far": F.col("rating_rows")}
    cumulative_share = F.col("rows_so_far") / F.col("rows_so_far_total")
    ranked = with_running_totals(
        user_stats, [F.desc("rating_rows"), "user_id"], measures
    )
    return ranked.select(
        *user_stats.columns, "activity_rank", cumulative_share.alias("cumulative_share")
    )


def build_movie_profiles(ratings: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and liked share of each movie's latest ratings.

    The statistics come from a histogram of rating values, so a popular movie's ratings are never
    shuffled to a single task.
    """
    histogram = (
        get_latest_ratings(ratings)
        .groupBy("movie_id", "rating")
        .agg(F.count("*").alias("n"))
    )
    movie_window = Window.partitionBy("movie_id")
    cumulative_count = F.sum("n").over(movie_window.orderBy("rating"))
    with_totals = histogram.withColumns(
        {"up_to": cumulative_count, "total": F.sum("n").over(movie_window)}
    )
    is_median_bin = F.expr("2 * up_to >= total AND 2 * (up_to - n) <= total")
    num_raters = F.sum("n")
    return with_totals.groupBy("movie_id").agg(
        num_raters.alias("raters"),
        (F.sum(F.col("rating") * F.col("n")) / num_raters).alias("mean_rating"),
        F.avg(F.when(is_median_bin, F.col("rating"))).alias("median_rating"),
        (F.sum(F.when(is_liked(), F.col("n")).otherwise(0)) / num_raters).alias(
            "liked_share"
        ),
    )


def compute_daily_quality_metrics(ratings: DataFrame) -> DataFrame:
    """Count the incomplete, off-scale, late-arriving and duplicate rows for each load date.

    Among identical rows, one from the earliest load date is the first occurrence, so a day's
    duplicate count is its row count minus its first occurrences.
    """
    daily_counts = ratings.groupBy("loaded_on").agg(
        F.count("*").alias("total_rows"),
        F.count_if(~has_ids()).alias("null_id_rows"),
        F.count_if(~has_finite_rating()).alias("no_rating_rows"),
        F.count_if(is_off_scale()).alias("off_scale_rows"),
        F.count_if(F.col("rated_at").isNull()).alias("no_time_rows"),
        F.count_if(is_late(F.col("loaded_on"), F.col("rated_at"), 1)).alias(
            "late_rows"
        ),
    )
    duplicate_groups = ratings.groupBy(*USER_MOVIE_KEY, "rating", "rated_at")
    first_occurrences = duplicate_groups.agg(F.min("loaded_on").alias("loaded_on"))
    duplicate_count = F.col("total_rows") - F.zeroifnull("count")
    joined = daily_counts.join(
        first_occurrences.groupBy("loaded_on").count(), "loaded_on", "left"
    )
    return joined.select(*daily_counts.columns, duplicate_count.alias("repeated_rows"))


def find_catalogue_gaps(
    ratings: DataFrame, movies: DataFrame, model_movies: DataFrame
) -> DataFrame:
    """Find movies without exactly one catalogue row or without a vector, with rating counts."""
    catalogue_counts = movies.groupBy("movie_id").agg(
        F.count("*").alias("catalogue_rows")
    )
    rating_counts = (
        usable(ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_rows"),
            F.count_distinct("user_id").alias("raters"),
        )
    )
    with_vector = model_movies.select("movie_id", F.lit(True).alias("has_vector"))
    return (
        catalogue_counts.join(with_vector, "movie_id", "full")
        .join(rating_counts, "movie_id", "full")
        .fillna(
            {"catalogue_rows": 0, "has_vector": False, "rating_rows": 0, "raters": 0}
        )
        .filter("catalogue_rows != 1 OR NOT has_vector")
    )


def estimate_matrix_growth(ratings: DataFrame) -> DataFrame:
    """Count rows and estimate the cumulative distinct users, movies and cells per load month.

    A single scan builds the monthly HLL sketches. The cumulative counts then merge those sketches,
    reading only one row per month.
    """
    sketch_keys = {
        "users": "user_id",
        "movies": "movie_id",
        "cells": F.xxhash64(*USER_MOVIE_KEY),
    }
    monthly_sketches = (
        usable(ratings)
        .groupBy(F.trunc("loaded_on", "month").alias("month_start"))
        .agg(
            F.count("*").alias("rating_rows"),
            *(
                F.hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    cumulative_window = Window.orderBy("month_start")
    return monthly_sketches.select(
        "month_start",
        "rating_rows",
        F.hll_sketch_estimate("users").alias("active_users"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_keys
        ),
    )
