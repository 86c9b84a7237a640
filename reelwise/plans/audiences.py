"""Jobs and queries for movie audiences and user segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model import FactorModel
from reelwise.operators.audiences import (
    build_audiences,
    find_prospective_audiences,
    score_quantiles,
    build_title_audiences,
)
from reelwise.operators.searches import get_searched_titles
from reelwise.operators.taste import segment_users
from reelwise.plans import sql
from reelwise.plans.intake import read_catalogue
from reelwise.sources.lines import LineSource
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.stored_tables import KeyedTable
from reelwise.sources.tables import Tables


def open_centroids_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that stores the taste segment centroids."""
    schema = "segment int, users long, features array<double>"
    return KeyedTable(spark, path, schema, ("segment",), small=True)


def build_segments(
    model: FactorModel, centroids_table: KeyedTable, num_segments: int = 20
) -> DataFrame:
    """Segment the model's users, overwrite the stored centroids and return one row per user."""
    segmentation = segment_users(model, num_segments)
    centroids_table.replace(segmentation.centres)
    return segmentation.members


def build_catalogue_audiences(
    model: FactorModel,
    movie_files: LineSource,
    quarantine_path: str,
    title: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build audiences for all modelled movies, or only those matching `title` exactly.

    Titles are read from `movie_files`. Each row includes the movie's distinct `titles` as a sorted
    array, which is empty if the movie is not in the catalogue.
    """
    catalogue = read_catalogue(
        model.users.sparkSession, movie_files, quarantine_path, strict
    )
    titles = catalogue.groupBy("movie_id").agg(
        F.sort_array(F.collect_set("title")).alias("titles")
    )
    audiences = (
        build_audiences(model)
        if title is None
        else build_title_audiences(model, catalogue, title)
    )
    with_titles = audiences.drop("title").join(titles, "movie_id", "left")
    return with_titles.withColumn("titles", F.coalesce("titles", F.array()))


def audience_all_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by predicted rating for every movie in the model."""
    return build_audiences(Tables(spark, data_dir).model)


AUDIENCE_ALL_MOVIES_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id))::INT AS rank,
       user_id, score
FROM scores QUALIFY rank <= 5
"""


def audience_by_title(
    spark: SparkSession, data_dir: str, title: str | None = None
) -> DataFrame:
    """Return the top five users per movie matching `title` exactly, or any searched title."""
    tables = Tables(spark, data_dir)
    titles = get_searched_titles(tables.lookups) if title is None else title
    return build_title_audiences(tables.model, tables.movies, titles)


AUDIENCE_BY_TITLE_SQL = f"""
SELECT DISTINCT title, movie_id, rank, user_id, score
FROM ({AUDIENCE_ALL_MOVIES_SQL}) JOIN movies USING (movie_id)
WHERE title IN (SELECT entry FROM lookups WHERE kind = 'movie')
"""


def new_audience_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, count users predicted to like it who have not seen it, and list the top five."""
    tables = Tables(spark, data_dir)
    return find_prospective_audiences(tables.model, tables.ratings)


NEW_AUDIENCE_PER_MOVIE_SQL = f"""
WITH {sql.SCORES_CTE}, {sql.WATCHED_CTE}, marked AS (
    SELECT scores.*, score >= 4 AND watched.user_id IS NULL AS prospect
    FROM scores LEFT JOIN watched USING (user_id, movie_id)
)
SELECT movie_id, count(*) FILTER (score >= 4) AS interested,
       count(*) FILTER (prospect) AS prospects,
       coalesce(list(user_id ORDER BY score DESC, user_id) FILTER (prospect), [])[:5]
           AS best_prospects
FROM marked GROUP BY movie_id
"""


def approx_audience_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each movie's predicted ratings."""
    return score_quantiles(
        Tables(spark, data_dir).model, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the modelled users into 20 segments, each with its own top five movies."""
    centroids_table = open_centroids_table(spark, create_scratch_dir(spark, "segments"))
    return build_segments(Tables(spark, data_dir).model, centroids_table)
