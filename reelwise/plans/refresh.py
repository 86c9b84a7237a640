"""End-to-end refresh job that builds a new model and serving tables from raw files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model import (
    PRODUCTION_SETTINGS,
    FactorModel,
    Settings,
    union_users_and_movies,
)
from reelwise.operators.parsing import parse_short_titles
from reelwise.operators.ranking import collect_in_rank_order
from reelwise.operators.scoring import recommend
from reelwise.plans.audiences import build_catalogue_audiences
from reelwise.plans.exports import load_exports, write_result
from reelwise.plans.intake import read_ratings
from reelwise.plans.training import train
from reelwise.session import run_concurrently
from reelwise.sources.database import Database
from reelwise.sources.exports import (
    HISTORY,
    MAPPING,
    RESULT,
    SERVING_TABLES,
    ServingTable,
    typed,
)
from reelwise.sources.files import exists
from reelwise.sources.lines import LineSource, read_lines, require_files
from reelwise.sources.models import load_model
from reelwise.sources.quarantine import quarantine_and_get_valid_rows
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.tables import Tables
from reelwise.sources.versions import Versions


@dataclass(frozen=True)
class Release:
    """The output directory of one refresh: its model, three exports and quarantined lines."""

    spark: SparkSession
    folder: str

    @classmethod
    def current(cls, spark: SparkSession, output_dir: str) -> "Release":
        """Return the latest committed release under `output_dir`."""
        return cls(spark, Versions(spark, output_dir).current().folders[0])

    @property
    def model(self) -> FactorModel:
        return load_model(self.spark, f"{self.folder}/model")

    def table(self, table: ServingTable) -> DataFrame:
        return table.read(self.spark, f"{self.folder}/{table.name}")

    def register_views(self) -> None:
        """Register result, mapping and history as temporary views for `spark.sql`."""
        for table in SERVING_TABLES:
            self.table(table).createOrReplaceTempView(table.name)


def resolve_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the model at `path`, or the current release's model if `path` holds refresh output."""
    is_release = Versions(spark, path).current().facts.get("is_release")
    return Release.current(spark, path).model if is_release else load_model(spark, path)


def resolve_exports_path(spark: SparkSession, output_dir: str) -> str:
    """Return the current release's directory, or `output_dir` if it only holds standalone exports."""
    has_standalone_exports = any(
        exists(spark, f"{output_dir}/{table.name}") for table in SERVING_TABLES
    )
    if has_standalone_exports and Versions(spark, output_dir).latest() is None:
        return output_dir
    return Release.current(spark, output_dir).folder


def refresh(
    spark: SparkSession,
    rating_files: LineSource,
    movie_files: LineSource,
    output_dir: str,
    database: Database | None = None,
    settings: Settings = PRODUCTION_SETTINGS,
    strict: bool = False,
) -> Release:
    """Parse, train, recommend and export, then publish the output as the current release.

    The model and the three exports are committed atomically once all are written. The first error
    aborts all steps and leaves the previous release active. The database is loaded after the commit.
    """
    for files in (rating_files, movie_files):
        require_files(spark, files)
    versions = Versions(spark, output_dir)
    previous_version = versions.latest()
    release_dir = versions.new_folder()

    def export_titles() -> None:
        parsed = parse_short_titles(read_lines(spark, movie_files))
        MAPPING.write(
            quarantine_and_get_valid_rows(
                parsed, f"{release_dir}/quarantine/movies", strict
            ),
            f"{release_dir}/mapping",
        )

    def train_and_export() -> None:
        ratings = read_ratings(
            spark, rating_files, f"{release_dir}/quarantine/ratings", strict
        )
        model, _ = run_concurrently(
            spark,
            lambda: train(ratings, f"{release_dir}/model", settings),
            lambda: HISTORY.write(ratings, f"{release_dir}/history"),
        )
        RESULT.write(recommend(model), f"{release_dir}/result")

    run_concurrently(spark, train_and_export, export_titles)
    versions.commit(previous_version, [release_dir], is_release=True)
    if database:
        load_exports(spark, release_dir, database)
    return Release(spark, release_dir)


def summarise_release(release: Release) -> DataFrame:
    """Return factors, export row counts and recommendations for the users and movies in a release's model."""
    model = release.model
    result, mapping, history = map(
        typed, map(release.table, (RESULT, MAPPING, HISTORY))
    )

    def with_row_count(
        factors: DataFrame, export_df: DataFrame, count_col: str
    ) -> DataFrame:
        join_key = factors.columns[0]
        return factors.join(
            export_df.groupBy(join_key).agg(F.count("*").alias(count_col)),
            join_key,
            "left",
        ).fillna(0)

    recommended_ids = F.sort_array(F.collect_list("movie_id")).alias("recommended")
    users = with_row_count(model.user_vectors, history, "history_rows")
    movies = with_row_count(model.movie_vectors, history, "history_rows")
    return union_users_and_movies(
        users.join(result.groupBy("user_id").agg(recommended_ids), "user_id", "left"),
        with_row_count(movies, mapping, "mapping_rows"),
    ).select("side", "id", "features", "history_rows", "mapping_rows", "recommended")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw files and summarise the published release."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "refresh")
    return summarise_release(
        refresh(spark, tables.rating_lines, tables.movie_lines, output_dir)
    )


def reuse_refresh_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh, then reload its model to re-export the result table and build all audiences.

    Returns each user in the model with their exported movies, and each movie with its titles and
    top users.
    """
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "refresh")
    export_dir = create_scratch_dir(spark, "export")
    refresh(spark, tables.rating_lines, tables.movie_lines, output_dir)
    model = resolve_model(spark, output_dir)
    result, audiences = run_concurrently(
        spark,
        lambda: typed(write_result(model, export_dir)),
        lambda: build_catalogue_audiences(
            model, tables.movie_lines, f"{export_dir}/quarantine"
        ),
    )
    recommended_ids = F.sort_array(F.collect_list("movie_id")).alias("best_ids")
    top_movies = result.groupBy("user_id").agg(recommended_ids)
    audiences = audiences.groupBy("movie_id", "titles").agg(
        collect_in_rank_order("user_id").alias("best_ids")
    )
    combined = union_users_and_movies(
        model.users.join(top_movies, "user_id"),
        model.movies.join(audiences, "movie_id"),
    )
    return combined.select("side", "id", "features", "titles", "best_ids")
