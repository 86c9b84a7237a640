"""Per-user tables updated from the rating stream: favourites, recommendations and signatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.vectors import TIE_PRECISION_DECIMALS
from reelwise.model import HISTORY_LENGTH, PRODUCTION_SETTINGS, FactorModel
from reelwise.operators.blocks import MovieBlocks
from reelwise.operators.joins import LookupTable, join_lookup
from reelwise.operators.ranking import explode_with_rank, top_k_per_group
from reelwise.operators.ratings import USER_MOVIE_KEY, merge_latest_ratings, usable
from reelwise.operators.regression import solve_moments, aggregate_moments
from reelwise.operators.scoring import compute_top_k_lists
from reelwise.operators.signatures import compute_minhash_signatures
from reelwise.plans import sql
from reelwise.plans.upserts import open_current_ratings_table
from reelwise.session import run_concurrently
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.stored_tables import KeyedTable
from reelwise.sources.tables import Tables
from reelwise.streaming.backfill import replay
from reelwise.streaming.job import StreamJob, cached


class CurrentFavouritesJob(StreamJob):
    """Maintains each user's top-rated catalogue movies in `lists` as ratings arrive or change.

    All current ratings are also stored, since lowering one can move another back into the top k.
    """

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(folder)
        self._listed = LookupTable(movies.select("movie_id"))
        self._current = open_current_ratings_table(spark, f"{folder}/ratings")
        schema = "user_id long, rank int, movie_id long, rating double"
        self.lists = KeyedTable(spark, f"{folder}/lists", schema, ("user_id",))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self._listed.onto(usable(batch), ["movie_id"], "left_semi")
        existing = self._current.rows_for(incoming.select("user_id").distinct())
        with cached(merge_latest_ratings(incoming, existing)) as merged:
            order_by = [F.desc("rating"), "movie_id"]
            ratings = merged.select(*USER_MOVIE_KEY, "rating")
            favourites = top_k_per_group(ratings, ["user_id"], order_by, HISTORY_LENGTH)
            run_concurrently(
                batch.sparkSession,
                lambda: self.lists.upsert(favourites),
                lambda: self._current.upsert(merged.filter("changed").drop("changed")),
            )


class LiveRecommendationsJob(StreamJob):
    """Refits user vectors against fixed movie vectors on new ratings, and upserts the top-k lists.

    The state store holds only each user's regression moments, so state size per user is constant.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(folder)
        self._model = model
        self._blocks = MovieBlocks(model.movie_vectors)
        schema = "user_id long, rank int, movie_id long, score double, rating_rows long"
        self.lists = KeyedTable(spark, f"{folder}/lists", schema, ("user_id",))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            join_lookup(usable(stream), self._model.movie_vectors, ["movie_id"])
            .withColumns({"rating_rows": F.lit(1), "rating_sum": F.col("rating")})
            .groupBy("user_id")
            .agg(aggregate_moments(self._model.rank))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        user_vectors = solve_moments(
            batch, "user_id", self._model.rank, PRODUCTION_SETTINGS.reg
        )
        keep_cols = ["user_id", "rating_rows"]
        top_k = compute_top_k_lists(
            user_vectors, self._blocks, keep=keep_cols, decimals=TIE_PRECISION_DECIMALS
        )
        self.lists.upsert(explode_with_rank(top_k, "best"))


class HistorySignaturesJob(StreamJob):
    """Maintains each user's MinHash signature in `index`, upserting only new or changed ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = "user_id long, signature array<long>"
        self.index = KeyedTable(spark, f"{folder}/index", schema, ("user_id",))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.index.rows_for(batch.select("user_id").distinct())
        elementwise_min = F.expr(
            "zip_with(signature, coalesce(stored, signature), (a, b) -> least(a, b))"
        )
        self.index.upsert(
            compute_minhash_signatures(batch)
            .join(existing.toDF("user_id", "stored"), "user_id", "left")
            .withColumn("signature", elementwise_min)
            .filter(~F.col("signature").eqNullSafe(F.col("stored")))
            .drop("stored")
        )


def stream_current_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ratings and return each user's ten top-rated movies."""
    tables = Tables(spark, data_dir)
    job = CurrentFavouritesJob(
        spark, create_scratch_dir(spark, "favourites"), tables.movies
    )
    job.run(replay(tables, "ratings"))
    return job.lists.read()


STREAM_CURRENT_FAVOURITES_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, latest AS (FROM usable SEMI JOIN movies USING (movie_id) {sql.QUALIFY_LATEST_RATING})
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id))::INT AS rank,
       movie_id, rating
FROM latest QUALIFY rank <= 10
"""


def stream_live_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ratings and return each user's top five movies from incrementally refit vectors."""
    tables = Tables(spark, data_dir)
    job = LiveRecommendationsJob(
        spark, create_scratch_dir(spark, "live-lists"), tables.model
    )
    job.run(replay(tables, "ratings"))
    return job.lists.read()


def stream_history_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index for similar-user search after the whole rating store has been streamed."""
    job = HistorySignaturesJob(spark, create_scratch_dir(spark, "signatures"))
    job.run(replay(Tables(spark, data_dir), "ratings"))
    return job.index.read()


STREAM_HISTORY_SIGNATURES_SQL = f"WITH {sql.SIGNATURES_CTE} SELECT * FROM signatures"
