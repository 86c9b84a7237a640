"""Rank movies by distinct raters over a sliding seven-day window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.dates import is_late, utc_date
from reelwise.operators.joins import LookupTable, join_lookup
from reelwise.operators.ranking import top_k_per_group
from reelwise.operators.ratings import USER_MOVIE_KEY, usable
from reelwise.plans import sql
from reelwise.session import run_concurrently
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.stored_tables import BatchTable, DailyEventLog, KeyedTable
from reelwise.sources.tables import SCHEMAS, Tables
from reelwise.streaming.backfill import replay_in_order
from reelwise.streaming.job import StreamJob, expand_day_range

WINDOW_DAYS = 7
ALLOWED_LATENESS_DAYS = 14
TRENDING_TOP_K = 10


def count_raters_per_window(events: DataFrame) -> DataFrame:
    """From (user_id, movie_id, day), the distinct `raters` per movie and window `start` day.

    A visit counts only in the windows that the user's previous visit does not reach. That turns
    distinct counts into plain sums, which are taken before a row is copied into its windows.
    """
    previous_day = F.lag("day").over(Window.partitionBy(*USER_MOVIE_KEY).orderBy("day"))
    return (
        events.withColumn(
            "first", F.greatest(F.col("day") - (WINDOW_DAYS - 1), previous_day + 1)
        )
        .filter("first <= day")
        .groupBy("movie_id", "first", "day")
        .count()
        .select(
            "movie_id", F.explode(F.sequence("first", "day")).alias("start"), "count"
        )
        .groupBy("start", "movie_id")
        .agg(F.sum("count").alias("raters"))
    )


class TrendingMoviesJob(StreamJob):
    """Maintains each window's top movies in `charts` and routes late ratings to `too_late`.

    Lateness is evaluated per row against the load date. A watermark would make it depend on batch
    boundaries, and a single future-dated rating would close every open window. Each batch
    recomputes only the windows that contain its events, and reads only the days in those windows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._visits = DailyEventLog(
            spark, f"{folder}/visits", "user_id long, movie_id long, day int"
        )
        self.too_late = BatchTable(spark, f"{folder}/too_late", SCHEMAS["ratings"])
        schema = "window_start date, rank int, movie_id long, raters long"
        self.charts = KeyedTable(
            spark, f"{folder}/charts", schema, ("window_start",), small=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        late = is_late(F.col("loaded_on"), F.col("rated_at"), ALLOWED_LATENESS_DAYS)
        day = F.unix_date(utc_date(F.col("rated_at"))).alias("day")
        events = batch.filter(~late).select(*USER_MOVIE_KEY, day)
        affected_days, *_ = run_concurrently(
            batch.sparkSession,
            lambda: LookupTable(events.select("day").distinct()).rows,
            lambda: self._visits.append(events.distinct(), batch_id),
            lambda: self.too_late.append(batch.filter(late), batch_id),
        )
        if affected_days.isEmpty():
            return
        max_offset = WINDOW_DAYS - 1
        window_events = self._visits.rows_for(
            expand_day_range(affected_days, max_offset, max_offset)
        )
        window_starts = expand_day_range(affected_days, max_offset, 0).toDF("start")
        counts = join_lookup(
            count_raters_per_window(window_events),
            window_starts,
            ["start"],
            "left_semi",
        ).select(
            F.date_from_unix_date("start").alias("window_start"), "movie_id", "raters"
        )
        order_by = [F.desc("raters"), "movie_id"]
        self.charts.upsert(
            top_k_per_group(counts, ["window_start"], order_by, TRENDING_TOP_K)
        )


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ratings and return the ten movies with the most raters per seven-day window."""
    job = TrendingMoviesJob(spark, create_scratch_dir(spark, "trending"))
    job.run(replay_in_order(Tables(spark, data_dir).ratings, "loaded_on"))
    return job.charts.read()


STREAM_TRENDING_MOVIES_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, dated AS (
    SELECT *, DATE '1970-01-01' + floor(rated_at / 86400)::INT AS rated_on FROM usable
), counts AS (
    SELECT rated_on - back::INT AS window_start, movie_id, count(DISTINCT user_id) AS raters
    FROM dated, range(7) AS offsets(back) WHERE loaded_on - rated_on <= 14 GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY raters DESC, movie_id))::INT AS rank,
       movie_id, raters
FROM counts QUALIFY rank <= 10
"""
