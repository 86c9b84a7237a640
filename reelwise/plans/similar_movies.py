"""Movie similarity based on latent factors, audience overlap and tags."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.co_watching import find_co_watched_movies, recommend_co_watched
from reelwise.operators.scoring import find_nearest_movies
from reelwise.operators.tags import match_movies_by_tags, get_top_tags
from reelwise.plans import sql
from reelwise.sources.tables import Tables

_MOVIE_OVERLAPS_CTE = f"""{sql.WATCHED_CTE}, sized_audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM watched
), movie_overlaps AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS jaccard,
           (row_number() OVER (
               PARTITION BY a.movie_id ORDER BY jaccard DESC, other_id))::INT AS rank
    FROM sized_audiences a JOIN sized_audiences b USING (user_id)
    WHERE a.movie_id <> b.movie_id GROUP BY a.movie_id, b.movie_id, a.size, b.size
)"""

_TAGS_CTE = """tags AS (
    SELECT movie_id, lower(trim(tag, ' ')) AS tag, count(DISTINCT user_id) AS taggers
    FROM movie_tags
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND trim(tag, ' ') <> '' GROUP BY 1, 2
)"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each movie in the model by cosine similarity."""
    return find_nearest_movies(Tables(spark, data_dir).model)


SIMILAR_MOVIES_SQL = """
WITH vectors AS (
    SELECT movie_id, features::DOUBLE[] AS v FROM movie_factors WHERE list_dot_product(v, v) > 0
), cosines AS (
    SELECT a.movie_id, b.movie_id AS other_id, list_cosine_similarity(a.v, b.v) AS cosine
    FROM vectors a, vectors b WHERE a.movie_id <> b.movie_id
)
SELECT movie_id, (row_number() OVER (
           PARTITION BY movie_id ORDER BY round(cosine, 9) DESC, other_id))::INT AS rank,
       other_id, cosine
FROM cosines QUALIFY rank <= 5
"""


def co_watched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five nearest neighbours by Jaccard similarity of their audiences."""
    return find_co_watched_movies(Tables(spark, data_dir).ratings)


CO_WATCHED_MOVIES_SQL = f"""
WITH {_MOVIE_OVERLAPS_CTE}
SELECT movie_id, rank, other_id, shared_users, jaccard FROM movie_overlaps WHERE rank <= 5
"""


def co_watch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen movies per user by item-based collaborative filtering, without a model."""
    return recommend_co_watched(Tables(spark, data_dir).ratings)


CO_WATCH_RECOMMENDATIONS_SQL = f"""
WITH {_MOVIE_OVERLAPS_CTE}, weights AS (
    SELECT user_id, other_id AS movie_id, sum(jaccard) AS weight
    FROM watched JOIN movie_overlaps USING (movie_id) WHERE rank <= 20 GROUP BY 1, 2
)
SELECT user_id, (row_number() OVER (
           PARTITION BY user_id ORDER BY round(weight, 9) DESC, movie_id))::INT AS rank,
       movie_id, weight
FROM weights ANTI JOIN watched USING (user_id, movie_id) QUALIFY rank <= 5
"""


def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top five tags by distinct user count."""
    return get_top_tags(Tables(spark, data_dir).movie_tags)


MOVIE_TOP_TAGS_SQL = f"""
WITH {_TAGS_CTE}
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY taggers DESC, tag))::INT AS rank,
       tag, taggers
FROM tags QUALIFY rank <= 5
"""


def tag_matches_for_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each tagged cold-start movie to the five movies in the model with the most similar tags."""
    tables = Tables(spark, data_dir)
    return match_movies_by_tags(tables.movie_tags, tables.model.movies)


TAG_MATCHES_FOR_NEW_MOVIES_SQL = f"""
WITH {_TAGS_CTE}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size,
           movie_id IN (SELECT movie_id FROM movie_factors) AS modelled
    FROM tags
), matches AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared_tags,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (tag)
    WHERE b.modelled AND NOT a.modelled GROUP BY a.movie_id, b.movie_id, a.size, b.size
)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_id))::INT AS rank,
       other_id, shared_tags, jaccard
FROM matches QUALIFY rank <= 5
"""
