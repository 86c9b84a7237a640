"""Track which recommended movies users rate within 24 hours of a search."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.dates import SECONDS_PER_DAY, to_epoch_seconds
from reelwise.operators.joins import SaltedRows
from reelwise.operators.ratings import USER_MOVIE_KEY, usable
from reelwise.operators.scoring import recommend
from reelwise.operators.searches import get_user_searches
from reelwise.plans import sql
from reelwise.session import run_concurrently
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.stored_tables import DailyEventLog, KeyedTable
from reelwise.sources.tables import Tables
from reelwise.streaming.backfill import replay
from reelwise.streaming.job import StreamJob, cached, expand_day_range

# Bound on the absolute epoch seconds of any timestamp value, and therefore of any search time.
MAX_EPOCH_SECONDS = 10**13


def union_search_and_rating_events(lookups: DataFrame, ratings: DataFrame) -> DataFrame:
    """Union both streams into events with an epoch `second` and either a request_id or movie_id."""
    second = to_epoch_seconds(F.col("requested_at")).alias("second")
    searches = get_user_searches(lookups).select("user_id", second, "request_id")
    rating_events = usable(ratings).select(
        "user_id", F.col("rated_at").alias("second"), "movie_id"
    )
    events = searches.unionByName(rating_events, allowMissingColumns=True)
    in_timestamp_range = F.col("second").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return events.filter(F.col("user_id").isNotNull() & in_timestamp_range)


def match_requests_to_first_ratings(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Match each request to the user's first hit per movie in the following 24 hours.

    A hit is a rating of a recommended movie. It only matches requests made since the previous hit
    for that user and movie. These intervals do not overlap and the range join is bucketed by hour,
    which avoids a cross product of a highly active user's searches and ratings.
    """

    def hour_bucket(epoch_seconds: Column) -> Column:
        return F.floor(epoch_seconds / 3600)

    rated_at = F.col("first_rated_at")
    previous_rated_at = F.lag(rated_at).over(
        Window.partitionBy(*USER_MOVIE_KEY).orderBy(rated_at)
    )
    intervals = (
        hits.withColumn(
            "since", F.greatest(previous_rated_at, rated_at - SECONDS_PER_DAY)
        )
        .filter(F.col("since") < rated_at)
        .withColumn(
            "hour",
            F.explode(F.sequence(hour_bucket(F.col("since")), hour_bucket(rated_at))),
        )
    )
    return (
        SaltedRows.of(
            requests.withColumn("hour", hour_bucket(F.col("second"))),
            ["user_id", "hour"],
        )
        .join(intervals)
        .filter((F.col("second") >= F.col("since")) & (F.col("second") < rated_at))
        .select("request_id", "movie_id", "user_id", "rank", "first_rated_at")
        .distinct()
    )


class RecommendationUptakeJob(StreamJob):
    """Upserts into `matches` each search's recommended movies that were rated within 24 hours.

    Either side can arrive arbitrarily late, so both are stored in tables instead of unbounded
    stream-stream join state. Each batch recomputes matches only for the (user, day) keys that its
    events affect, no matter how far apart those days are.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        recommendation_schema = "movie_id long, user_id long, rank int"
        hit_schema = f"{recommendation_schema}, first_rated_at long"
        self._offered = KeyedTable(
            spark, f"{folder}/offered", recommendation_schema, ("user_id",)
        )
        self._hits = DailyEventLog(spark, f"{folder}/hits", f"{hit_schema}, day long")
        self._requests = DailyEventLog(
            spark,
            f"{folder}/requests",
            "request_id long, user_id long, second long, day long",
        )
        self.matches = KeyedTable(
            spark,
            f"{folder}/matches",
            f"request_id long, {hit_schema}",
            ("request_id", "movie_id"),
        )

    def publish(self, recommendations: DataFrame) -> None:
        """Overwrite the recommendations that subsequent ratings are matched against."""
        self._offered.replace(recommendations.select(*USER_MOVIE_KEY, "rank"))

    def _hits_in(self, batch: DataFrame) -> DataFrame:
        """Return the batch's ratings of movies that are recommended to the same user."""
        ratings = batch.filter("movie_id IS NOT NULL")
        ratings = ratings.selectExpr(*USER_MOVIE_KEY, "second AS first_rated_at", "day")
        recommendations = self._offered.rows_for(ratings.select("user_id").distinct())
        return SaltedRows.of(ratings, USER_MOVIE_KEY).join(recommendations).distinct()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("day", F.floor(F.col("second") / SECONDS_PER_DAY))
        requests = batch.filter("request_id IS NOT NULL").drop("movie_id")
        with cached(self._hits_in(batch)) as hits:
            run_concurrently(
                batch.sparkSession,
                lambda: self._requests.append(requests, batch_id),
                lambda: self._hits.append(hits, batch_id),
            )
            # A rating can match searches from the same day or the previous day.
            candidate_keys = expand_day_range(hits.select("user_id", "day"), 1, 0)
            with cached(
                requests.select("user_id", "day").union(candidate_keys).distinct()
            ) as affected_keys:
                join_inputs = run_concurrently(
                    batch.sparkSession,
                    lambda: self._requests.rows_for(affected_keys).drop("day"),
                    lambda: self._hits.rows_for(
                        expand_day_range(affected_keys, 0, 1)
                    ).drop("day"),
                )
        self.matches.upsert(match_requests_to_first_ratings(*join_inputs))


def stream_recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay searches and ratings, and return searches matched to the ratings that followed."""
    tables = Tables(spark, data_dir)
    job = RecommendationUptakeJob(spark, create_scratch_dir(spark, "uptake"))
    _, lookups, ratings = run_concurrently(
        spark,
        lambda: job.publish(recommend(tables.model)),
        lambda: replay(tables, "lookups"),
        lambda: replay(tables, "ratings"),
    )
    job.run(union_search_and_rating_events(lookups, ratings))
    return job.matches.read()


STREAM_RECOMMENDATION_UPTAKE_SQL = f"""
WITH {sql.TOP_FIVE_CTE}, {sql.VALID_RATINGS_CTE}
SELECT request_id, movie_id, user_id, rank, min(rated_at) AS first_rated_at
FROM top_five JOIN usable USING (user_id, movie_id)
JOIN lookups ON kind = 'user' AND entry = user_id::VARCHAR
WHERE rated_at::HUGEINT * 1000000 - epoch_us(requested_at) BETWEEN 1 AND 86400000000
GROUP BY ALL
"""
