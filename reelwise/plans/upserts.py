"""Idempotent upserts into stored tables. An interrupted merge leaves the table unchanged."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.vectors import TIE_PRECISION_DECIMALS
from reelwise.model import FactorModel
from reelwise.operators.blocks import MovieBlocks
from reelwise.operators.joins import join_lookup
from reelwise.operators.ranking import (
    explode_with_rank,
    collect_in_rank_order,
    top_k_per_group,
)
from reelwise.operators.ratings import (
    USER_MOVIE_KEY,
    get_latest_ratings,
    aggregate_matrix_cells,
    merge_latest_ratings,
    usable,
)
from reelwise.operators.regression import fit_factors
from reelwise.operators.scoring import recommend, compute_top_k_lists
from reelwise.plans import sql
from reelwise.plans.intake import read_catalogue, read_ratings
from reelwise.sources.scratch import materialize, create_scratch_dir
from reelwise.sources.stored_tables import KeyedTable
from reelwise.sources.tables import LATEST_LOADS_START_DATE, Tables


def open_current_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that holds the latest rating for each user and movie."""
    return KeyedTable(
        spark,
        path,
        "user_id long, movie_id long, rating double, rated_at long",
        tuple(USER_MOVIE_KEY),
    )


def merge_ratings(table: KeyedTable, ratings: DataFrame) -> None:
    """Upsert ratings that are newer than the stored ones, ignoring late-arriving older ratings."""
    merged = merge_latest_ratings(
        ratings, table.rows_for(ratings.select("user_id").distinct())
    )
    table.upsert(merged.filter("changed").drop("changed"))


def open_catalogue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the catalogue table, which has one row per movie."""
    schema = "movie_id long, title string, genres string"
    return KeyedTable(spark, path, schema, ("movie_id",), small=True)


def merge_catalogue(table: KeyedTable, release: DataFrame) -> DataFrame:
    """Upsert a parsed release, deduplicated to the last line per movie. No rows are deleted.

    Returns the merged table with each movie's change_kind: inserted, updated, unchanged or kept.
    """
    attributes = F.struct("title", "genres")
    change_kind = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(attributes == F.col("stored"), "unchanged")
        .otherwise("updated")
    )
    changes = materialize(
        top_k_per_group(
            release, ["movie_id"], [F.desc("file_name"), F.desc("line_no")], 1
        )
        .join(
            table.read().select("movie_id", attributes.alias("stored")),
            "movie_id",
            "left",
        )
        .select("movie_id", "title", "genres", change_kind.alias("change_kind"))
    )
    table.upsert(changes.filter("change_kind != 'unchanged'").drop("change_kind"))
    merged = table.read().join(
        changes.select("movie_id", "change_kind"), "movie_id", "left"
    )
    return merged.fillna({"change_kind": "kept"})


def open_recommendations_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the published recommendations table, where an upsert replaces a user's entire list."""
    schema = "user_id long, rank int, movie_id long, score double, refreshed boolean, old_rank int"
    return KeyedTable(spark, path, schema, ("user_id",))


def publish_recommendations(table: KeyedTable, model: FactorModel) -> None:
    """Overwrite the table with the recommendations from `model` for all users."""
    table.replace(
        recommend(model).selectExpr("*", "false AS refreshed", "rank AS old_rank")
    )


def refresh_recommendations(
    table: KeyedTable, ratings: DataFrame, model: FactorModel, since: str
) -> None:
    """Refit users with ratings of modelled movies loaded on or after `since`; upsert their lists.

    old_rank is computed from the user's saved factor vector, so it is stable across reruns.
    """
    recent_ratings = usable(ratings).filter(F.col("loaded_on") >= since)
    modelled_ratings = join_lookup(
        recent_ratings, model.movies.select("movie_id"), ["movie_id"], "left_semi"
    )
    changed_users = modelled_ratings.select("user_id").distinct()
    cells = aggregate_matrix_cells(ratings).join(changed_users, "user_id", "left_semi")
    user_factors = fit_factors(cells, "user_id", model.movies, model.rank)
    new_recs = compute_top_k_lists(
        user_factors, MovieBlocks(model.movie_vectors), decimals=TIE_PRECISION_DECIMALS
    )
    old_recs = recommend(
        replace(model, users=model.users.join(changed_users, "user_id", "left_semi"))
    )
    table.upsert(
        explode_with_rank(new_recs, "best")
        .join(
            old_recs.select(*USER_MOVIE_KEY, F.col("rank").alias("old_rank")),
            USER_MOVIE_KEY,
            "left",
        )
        .withColumn("refreshed", F.lit(True))
    )


def apply_catalogue_release(
    table: KeyedTable, release: DataFrame, ratings: DataFrame, model: FactorModel
) -> None:
    """Restrict recommendations to the movies in `release`, upserting only the lists that change.

    Released movies missing from `model` are fitted from their ratings and the saved user factors.
    old_rank keeps a movie's rank in the originally published list, so a rerun writes nothing.
    """
    released_ids = release.select("movie_id").distinct()
    unmodelled_ids = released_ids.join(model.movies, "movie_id", "left_anti")
    cells = aggregate_matrix_cells(
        join_lookup(ratings, unmodelled_ids, ["movie_id"], "left_semi")
    )
    new_movie_factors = fit_factors(cells, "movie_id", model.users, model.rank).select(
        "movie_id", "features"
    )
    movie_factors = model.movie_vectors.join(
        released_ids, "movie_id", "left_semi"
    ).union(new_movie_factors)
    new_recs = compute_top_k_lists(
        model.user_vectors, MovieBlocks(movie_factors), decimals=TIE_PRECISION_DECIMALS
    )

    stored_list = collect_in_rank_order(F.struct("movie_id", "old_rank")).alias(
        "stored"
    )
    joined = new_recs.join(
        table.read().groupBy("user_id").agg(stored_list), "user_id", "left"
    )
    changed_lists = joined.filter(
        ~F.col("best.movie_id").eqNullSafe(F.col("stored.movie_id"))
    )
    old_rank = F.try_element_at(F.map_from_entries("stored"), "movie_id")
    changed_rows = explode_with_rank(materialize(changed_lists), "best")
    if not changed_rows.isEmpty():
        updates = changed_rows.withColumns(
            {"refreshed": F.lit(True), "old_rank": old_rank}
        )
        table.upsert(updates.drop("stored"))


def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming rating files and return the latest rating for each user and movie."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "current-ratings")
    table = open_current_ratings_table(spark, f"{scratch_dir}/ratings")
    table.replace(get_latest_ratings(tables.ratings))
    merge_ratings(
        table, read_ratings(spark, tables.rating_lines, f"{scratch_dir}/quarantine")
    )
    return table.read()


UPSERT_LATEST_RATINGS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.RATING_RECORDS_CTE}
SELECT user_id, movie_id, rating, rated_at
FROM (FROM usable UNION ALL BY NAME FROM rating_records) {sql.QUALIFY_LATEST_RATING}
"""


def merge_catalogue_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next catalogue release and return the catalogue with each movie's change_kind."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "catalogue")
    table = open_catalogue_table(spark, f"{scratch_dir}/movies")
    sort_order = [F.asc_nulls_last("title"), F.asc_nulls_last("genres")]
    table.replace(
        top_k_per_group(tables.movies, ["movie_id"], sort_order, 1).drop("rank")
    )
    return merge_catalogue(
        table, read_catalogue(spark, tables.movie_lines, f"{scratch_dir}/quarantine")
    )


MERGE_CATALOGUE_RELEASE_SQL = f"""
WITH {sql.MOVIE_RECORDS_CTE}, s AS (
    SELECT DISTINCT ON (movie_id) * FROM movies ORDER BY movie_id, title, genres
), r AS (
    SELECT DISTINCT ON (movie_id) * FROM movie_records ORDER BY movie_id, line_no DESC
)
SELECT movie_id, if(r.movie_id IS NULL, s.title, r.title) AS title,
       if(r.movie_id IS NULL, s.genres, r.genres) AS genres,
       CASE WHEN r.movie_id IS NULL THEN 'kept' WHEN s.movie_id IS NULL THEN 'inserted'
            WHEN s.title IS DISTINCT FROM r.title OR s.genres IS DISTINCT FROM r.genres
            THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM s FULL JOIN r USING (movie_id)
"""


def refresh_changed_users(
    spark: SparkSession, data_dir: str, since: str = LATEST_LOADS_START_DATE
) -> DataFrame:
    """Refresh only users with ratings loaded on or after `since` and return all published lists."""
    tables = Tables(spark, data_dir)
    table = open_recommendations_table(spark, create_scratch_dir(spark, "lists"))
    publish_recommendations(table, tables.model)
    refresh_recommendations(table, tables.ratings, tables.model, since)
    return table.read()


def apply_release_to_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published lists after removing withdrawn movies and scoring new releases."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "lists")
    table = open_recommendations_table(spark, f"{scratch_dir}/lists")
    publish_recommendations(table, tables.model)
    release = read_catalogue(spark, tables.movie_lines, f"{scratch_dir}/quarantine")
    apply_catalogue_release(table, release, tables.ratings, tables.model)
    return table.read().drop("refreshed")
