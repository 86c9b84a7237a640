"""Queries that build page content for a single user or for all users."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model import FactorModel
from reelwise.operators.factorization import factorize
from reelwise.operators.pages import (
    best_rated,
    build_dashboards,
    build_page_sections,
    join_titles,
)
from reelwise.operators.ratings import filter_by_user
from reelwise.operators.scoring import recommend
from reelwise.plans import exports, sql
from reelwise.session import run_concurrently
from reelwise.sources.database import Database
from reelwise.sources.exports import typed
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.tables import Tables


def served_pages(
    result: DataFrame, history: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Build pages from the three string-typed serving tables, which store no recommendation ranks."""
    unranked = typed(result).withColumn("rank", F.lit(None).cast("int"))
    return build_page_sections(unranked, typed(history), typed(mapping))


def read_page_from_database(
    spark: SparkSession, database: Database, user_id: int
) -> DataFrame:
    """Read one user's page from the serving database, fetching only that user's movies."""
    result, history = (
        database.read_table(spark, name, user_id) for name in ("result", "history")
    )
    movie_ids = (
        typed(result.union(history.select(*result.columns)))
        .select("movie_id")
        .distinct()
    )
    mapping = database.read_titles(
        spark, (movie_id for (movie_id,) in movie_ids.dropna().collect())
    )
    return served_pages(result, history, mapping).drop("user_id")


def _recommend_with_titles(model: FactorModel, movies: DataFrame) -> DataFrame:
    recommendations = join_titles(recommend(model), movies)
    return recommendations.select("user_id", "rank", "movie_id", "title", "score")


def user_page(spark: SparkSession, data_dir: str, user_id: int = 5) -> DataFrame:
    """Return a user's recommended titles and ten top-rated titles, or no rows for an unknown user."""
    tables = Tables(spark, data_dir)
    model = replace(tables.model, users=filter_by_user(tables.model.users, user_id))
    page = build_page_sections(
        recommend(model), filter_by_user(tables.ratings, user_id), tables.movies
    )
    return page.drop("user_id")


USER_PAGE_SQL = f"""
WITH {sql.TOP_FIVE_CTE}, {sql.BEST_RATED_CTE}
SELECT 'recommended' AS section, rank, movie_id, title, NULL::DOUBLE AS rating
FROM top_five JOIN movies USING (movie_id) WHERE user_id = 5
UNION ALL SELECT 'history', rank, movie_id, title, rating FROM best_rated WHERE user_id = 5
"""


def recommended_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five recommendations with rank, score and title.

    Movies missing from the catalogue are dropped, leaving gaps in the ranks.
    """
    tables = Tables(spark, data_dir)
    return _recommend_with_titles(tables.model, tables.movies)


RECOMMENDED_TITLES_SQL = f"""
WITH {sql.TOP_FIVE_CTE}
SELECT user_id, rank, movie_id, title, score FROM top_five JOIN movies USING (movie_id)
"""


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the ratings table and return each user's top five recommended titles."""
    tables = Tables(spark, data_dir)
    return _recommend_with_titles(factorize(tables.ratings), tables.movies)


def top_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten top-rated titles."""
    tables = Tables(spark, data_dir)
    return best_rated(tables.ratings, tables.movies)


TOP_RATED_TITLES_SQL = f"""
WITH {sql.BEST_RATED_CTE} SELECT user_id, rank, movie_id, title, rating FROM best_rated
"""


def user_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute each user's page as one row with `recommended` and `history` array columns."""
    tables = Tables(spark, data_dir)
    return build_dashboards(recommend(tables.model), tables.ratings, tables.movies)


USER_DASHBOARD_SQL = f"""
WITH {sql.TOP_FIVE_CTE}, {sql.BEST_RATED_CTE}, offers AS (
    SELECT user_id, list(struct_pack(rank, movie_id, title) ORDER BY rank, title) AS recommended
    FROM top_five JOIN movies USING (movie_id) GROUP BY user_id
), favourites AS (
    SELECT user_id, list(struct_pack(movie_id, title, rating) ORDER BY rank) AS history
    FROM best_rated GROUP BY user_id
)
SELECT user_id, coalesce(recommended, []) AS recommended, coalesce(history, []) AS history
FROM offers FULL JOIN favourites USING (user_id)
"""


def pages_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving tables from the saved model and raw files, then build all pages from them."""
    tables = Tables(spark, data_dir)
    export_dir = create_scratch_dir(spark, "export")
    serving_tables = run_concurrently(
        spark,
        lambda: exports.write_result(tables.model, export_dir),
        lambda: exports.write_history(spark, tables.rating_lines, export_dir),
        lambda: exports.write_mapping(spark, tables.movie_lines, export_dir),
    )
    return served_pages(*serving_tables)


PAGES_FROM_EXPORTS_SQL = f"""
WITH result AS ({exports.EXPORT_RESULT_SQL}), history AS ({exports.EXPORT_HISTORY_SQL}),
     mapping AS ({exports.EXPORT_MAPPING_SQL})
SELECT user_id::BIGINT AS user_id, 'history' AS section, (row_number() OVER (
           PARTITION BY user_id ORDER BY rating::DOUBLE DESC, movie_id::BIGINT, title
       ))::INT AS rank,
       movie_id::BIGINT AS movie_id, title, rating::DOUBLE AS rating
FROM history JOIN mapping USING (movie_id) QUALIFY rank <= 10
UNION ALL
SELECT user_id::BIGINT, 'recommended', NULL, movie_id::BIGINT, title, NULL
FROM result JOIN mapping USING (movie_id)
"""
