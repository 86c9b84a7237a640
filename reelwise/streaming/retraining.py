"""Retrain as rating files arrive, either once per scheduled run or continuously while serving."""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model import (
    PRODUCTION_SETTINGS,
    FactorModel,
    Settings,
    union_users_and_movies,
)
from reelwise.operators.factorization import NoRatingsError
from reelwise.operators.pages import join_titles
from reelwise.operators.ranking import collect_in_rank_order
from reelwise.operators.scoring import recommend
from reelwise.plans.training import train
from reelwise.session import run_concurrently
from reelwise.sources.lines import split_into_chunks, restore_files
from reelwise.sources.models import load_model
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.stored_tables import BatchTable, KeyedTable
from reelwise.sources.tables import Tables
from reelwise.sources.versions import Versions
from reelwise.streaming.answers import answer, deduplicate_user_searches
from reelwise.streaming.backfill import split_by_arrival_period
from reelwise.streaming.ingest import RatingIngest, read_inbox_stream
from reelwise.streaming.job import StreamJob, cached

RESULT_SCHEMA = "user_id long, rank int, movie_id long, score double"
TRAINING_COLUMNS = ("user_id", "movie_id", "rating")


@dataclass(frozen=True)
class ModelRelease:
    """A published model with its recommendations. Releases are numbered from 1."""

    number: int
    model: FactorModel
    result: KeyedTable


class Retraining(RatingIngest):
    """Ingests new rating files and publishes a model release trained on all ratings.

    The training data is the historical ratings in `earlier`, read in place, plus everything
    ingested here. Each release records its ingested batch count, which suffices to detect staleness.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        earlier: DataFrame | None = None,
        settings: Settings = PRODUCTION_SETTINGS,
    ):
        super().__init__(spark, folder)
        self._spark = spark
        self._earlier = earlier
        self._settings = settings
        self._editions = Versions(spark, f"{folder}/editions")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        # A failed batch is retried first, so initial files with no valid ratings would block the rest.
        with suppress(NoRatingsError):
            self.publish_if_stale()

    def catch_up(self, inbox: str) -> None:
        """Perform one scheduled run: ingest the backlog in micro-batches, then retrain once.

        This is a no-op if there are no new files and the latest release is up to date.
        """
        RatingIngest(self._spark, self.folder).run(
            read_inbox_stream(self._spark, inbox)
        )
        self.publish_if_stale()

    def publish_if_stale(self) -> None:
        """Train and publish a release, unless there is no data or the latest one is up to date."""
        latest_version = self._editions.latest()
        num_batches = self.ratings.batch_count()
        is_empty = not num_batches and self._earlier is None
        if is_empty or (
            latest_version and latest_version.facts["batches"] == num_batches
        ):
            return
        ratings = self.ratings.read().select(*TRAINING_COLUMNS)
        if self._earlier is not None:
            ratings = ratings.union(self._earlier.select(*TRAINING_COLUMNS))
        folder = self._editions.new_folder()
        self._result(folder).replace(
            recommend(train(ratings, f"{folder}/model", self._settings))
        )
        self._editions.commit(latest_version, [folder], batches=num_batches)

    def edition(self) -> ModelRelease:
        """Load the latest committed release. It stays readable while newer ones are published."""
        version = self._editions.current()
        (folder,) = version.folders
        model = load_model(self._spark, f"{folder}/model")
        return ModelRelease(version.number, model, self._result(folder))

    def _result(self, release_folder: str) -> KeyedTable:
        return KeyedTable(
            self._spark, f"{release_folder}/result", RESULT_SCHEMA, ("user_id",)
        )


class ReleaseLookupJob(StreamJob):
    """Serves each user search once, using the latest committed release at processing time."""

    def __init__(
        self, spark: SparkSession, folder: str, training: Retraining, movies: DataFrame
    ):
        super().__init__(folder)
        self._training, self._movies = training, movies
        schema = "request_id long, user_id long, edition int, recommended array<string>"
        self.answers = BatchTable(spark, f"{folder}/answers", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_user_searches(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        release = self._training.edition()
        titles = collect_in_rank_order("title", ties=[F.isnull("title")]).alias(
            "recommended"
        )
        with cached(batch) as requests:
            recommendations = release.result.rows_for(
                requests.select("user_id").distinct()
            )
            with_titles = join_titles(recommendations, self._movies)
            responses = answer(requests, with_titles.groupBy("user_id").agg(titles))
            self.answers.append(
                responses.withColumn("edition", F.lit(release.number)), batch_id
            )


def scheduled_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files, retrain, and return the published model and recommendations."""
    tables = Tables(spark, data_dir)
    inbox = create_scratch_dir(spark, "inbox")
    restore_files(split_into_chunks(tables.rating_lines), inbox)
    job = Retraining(spark, create_scratch_dir(spark, "retraining"), tables.ratings)
    job.catch_up(inbox)
    release = job.edition()
    recommended = collect_in_rank_order("movie_id").alias("recommended")
    user_lists = release.result.read().groupBy("user_id").agg(recommended)
    return union_users_and_movies(
        release.model.users.join(user_lists, "user_id", "left"), release.model.movies
    )


def stream_continuous_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve user searches while a second stream retrains, and return each with its release number.

    The first release is trained on the stored ratings. The search log is then replayed in three
    periods: before the rating files arrive, during retraining, and after retraining.
    """
    tables = Tables(spark, data_dir)
    inbox = create_scratch_dir(spark, "inbox")
    search_log_dir = create_scratch_dir(spark, "searches")
    before_df, during_df, after_df = split_by_arrival_period(
        tables.lookups, "requested_at", 3
    )
    training_job = Retraining(
        spark, create_scratch_dir(spark, "retraining"), tables.ratings
    )
    serving_job = ReleaseLookupJob(
        spark, create_scratch_dir(spark, "answers"), training_job, tables.movies
    )
    training_job.publish_if_stale()
    searches = spark.readStream.schema(tables.lookups.schema).parquet(search_log_dir)
    serving_query = serving_job.start(searches, every="200 milliseconds")

    def submit_searches(requests: DataFrame) -> None:
        requests.write.parquet(search_log_dir, mode="append")
        serving_query.processAllAvailable()

    try:
        submit_searches(before_df)
        restore_files(split_into_chunks(tables.rating_lines), inbox)
        run_concurrently(
            spark,
            lambda: training_job.catch_up(inbox),
            lambda: submit_searches(during_df),
        )
        submit_searches(after_df)
    finally:
        serving_query.stop()
    return serving_job.answers.read()
