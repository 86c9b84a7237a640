"""Serve responses to a stream of user searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model import HISTORY_LENGTH, DEFAULT_TOP_K
from reelwise.operators.joins import SaltedRows
from reelwise.operators.searches import get_user_searches
from reelwise.plans.pages import USER_DASHBOARD_SQL, user_dashboard
from reelwise.session import run_concurrently, estimate_num_partitions
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.stored_tables import BatchTable, KeyedTable
from reelwise.sources.tables import Tables
from reelwise.streaming.backfill import replay
from reelwise.streaming.job import StreamJob, cached

TITLE_LISTS_SCHEMA = "recommended array<string>, best_rated array<string>"


def deduplicate_user_searches(lookups: DataFrame) -> DataFrame:
    """Deduplicate user searches by request_id, with no watermark as duplicates can be very late."""
    return (
        get_user_searches(lookups)
        .select("request_id", "user_id")
        .dropDuplicates(["request_id"])
    )


def answer(requests: DataFrame, user_lists: DataFrame) -> DataFrame:
    """Left join requests to their user's list columns, replacing missing lists with empty arrays.

    Each request can match a full page of titles, so partitions are sized for the joined output.
    """
    max_entries = requests.count() * (1 + DEFAULT_TOP_K + HISTORY_LENGTH)
    num_partitions = estimate_num_partitions(requests.sparkSession, max_entries)
    empty_if_missing = {
        name: F.coalesce(name, F.array())
        for name in user_lists.columns
        if name != "user_id"
    }
    responses = SaltedRows.of(requests, ["user_id"]).join(
        user_lists, "left", num_partitions
    )
    return responses.withColumns(empty_if_missing)


class LookupResponseJob(StreamJob):
    """Appends both title lists to `answers` for each search, using the latest published pages."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = f"user_id long, {TITLE_LISTS_SCHEMA}"
        self._pages = KeyedTable(spark, f"{folder}/pages", schema, ("user_id",))
        self.answers = BatchTable(
            spark, f"{folder}/answers", f"request_id long, {TITLE_LISTS_SCHEMA}"
        )

    def publish(self, dashboards: DataFrame) -> None:
        """Overwrite the pages used to serve subsequent searches."""
        titles = dashboards.select("user_id", "recommended.title", "history.title")
        self._pages.replace(titles.toDF("user_id", "recommended", "best_rated"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_user_searches(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as requests:
            responses = answer(
                requests, self._pages.rows_for(requests.select("user_id").distinct())
            )
            self.answers.append(responses.drop("user_id"), batch_id)


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search log and return recommended and best-rated titles once per user search."""
    job = LookupResponseJob(spark, create_scratch_dir(spark, "answers"))
    _, lookups = run_concurrently(
        spark,
        lambda: job.publish(user_dashboard(spark, data_dir)),
        lambda: replay(Tables(spark, data_dir), "lookups"),
    )
    job.run(lookups)
    return job.answers.read()


STREAM_LOOKUP_ANSWERS_SQL = f"""
SELECT request_id, coalesce([item.title FOR item IN pages.recommended], []) AS recommended,
       coalesce([item.title FOR item IN pages.history], []) AS best_rated
FROM (SELECT DISTINCT request_id, entry FROM lookups WHERE kind = 'user')
LEFT JOIN ({USER_DASHBOARD_SQL}) AS pages ON entry = user_id::VARCHAR
"""
