"""Data profiling and data quality checks for issues that affect training or serving."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.profiles import (
    find_catalogue_gaps,
    estimate_matrix_growth,
    build_movie_profiles,
    compute_daily_quality_metrics,
    build_user_profiles,
)
from reelwise.operators.searches import count_search_outcomes
from reelwise.plans import sql
from reelwise.sources.tables import Tables


def rating_store_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, off-scale, late-arriving and duplicate ratings per load date."""
    return compute_daily_quality_metrics(Tables(spark, data_dir).ratings)


RATING_STORE_QUALITY_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id, rating, rated_at ORDER BY loaded_on) AS copy_no
    FROM ratings
)
SELECT loaded_on, count(*) AS total_rows,
       count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS null_id_rows,
       count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS no_rating_rows,
       count(*) FILTER (isfinite(rating) AND 2 * rating NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
           AS off_scale_rows,
       count(*) FILTER (rated_at IS NULL) AS no_time_rows,
       count(*) FILTER ((loaded_on - DATE '1970-01-01') - floor(rated_at / 86400) > 1) AS late_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM numbered GROUP BY loaded_on
"""


def serving_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that are missing or duplicated in the catalogue, or that have no vector.

    Pages would drop, repeat or never recommend these movies. Rater counts show the impact.
    """
    tables = Tables(spark, data_dir)
    return find_catalogue_gaps(tables.ratings, tables.movies, tables.model.movies)


SERVING_GAPS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, mentions AS (
    SELECT movie_id, user_id, 'rating' AS source FROM usable
    UNION ALL SELECT movie_id, NULL, 'catalogue' FROM movies
    UNION ALL SELECT movie_id, NULL, 'model' FROM movie_factors
)
SELECT movie_id, count(*) FILTER (source = 'catalogue') AS catalogue_rows,
       bool_or(source = 'model') AS has_vector, count(user_id) AS rating_rows,
       count(DISTINCT user_id) AS raters
FROM mentions GROUP BY movie_id HAVING catalogue_rows <> 1 OR NOT has_vector
"""


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's rating activity to show which accounts dominate the training data."""
    return build_user_profiles(Tables(spark, data_dir).ratings)


USER_RATING_PROFILE_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}
SELECT user_id, count(*) AS rating_rows, count(DISTINCT movie_id) AS movies,
       avg(rating) AS mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       row_number() OVER busiest AS activity_rank,
       sum(count(*)) OVER busiest / sum(count(*)) OVER () AS cumulative_share
FROM usable GROUP BY user_id WINDOW busiest AS (ORDER BY count(*) DESC, user_id)
"""


def movie_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per movie, using only each user's latest rating of it."""
    return build_movie_profiles(Tables(spark, data_dir).ratings)


MOVIE_RATING_PROFILE_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, latest AS (SELECT * FROM usable {sql.QUALIFY_LATEST_RATING})
SELECT movie_id, count(*) AS raters, avg(rating) AS mean_rating, median(rating) AS median_rating,
       count(*) FILTER (rating >= 4) / count(*) AS liked_share
FROM latest GROUP BY movie_id
"""


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users, movies and non-empty cells in the rating matrix by month."""
    return estimate_matrix_growth(Tables(spark, data_dir).ratings)


def daily_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily searches by outcome: served by the saved model, missing a vector, or unknown."""
    tables = Tables(spark, data_dir)
    return count_search_outcomes(
        tables.lookups, tables.ratings, tables.movies, tables.model
    )


DAILY_LOOKUP_OUTCOMES_SQL = """
SELECT requested_at::DATE AS request_date, kind, CASE
    WHEN kind = 'user' AND entry IN (SELECT user_id::VARCHAR FROM user_factors) THEN 'modelled'
    WHEN kind = 'user' AND entry IN (SELECT user_id::VARCHAR FROM ratings) THEN 'no_vector'
    WHEN kind = 'movie' AND entry IN (SELECT title FROM movies JOIN movie_factors USING (movie_id))
        THEN 'modelled'
    WHEN kind = 'movie' AND entry IN (SELECT title FROM movies) THEN 'no_vector'
    ELSE 'unknown' END AS outcome, count(DISTINCT request_id) AS requests
FROM lookups GROUP BY ALL
"""
