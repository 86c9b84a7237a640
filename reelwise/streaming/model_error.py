"""Monitor a model's daily error on incoming ratings to detect when retraining is needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.dates import utc_date
from reelwise.model import FactorModel
from reelwise.operators.metrics import scored_rows
from reelwise.operators.ratings import count_duplicate_ratings
from reelwise.operators.scoring import score_pairs
from reelwise.plans import sql
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.stored_tables import KeyedTable
from reelwise.sources.tables import Tables
from reelwise.streaming.backfill import replay
from reelwise.streaming.job import StreamJob

METRIC_COLUMNS = ("rating_rows", "scored_rows", "squared_error")


class ModelErrorJob(StreamJob):
    """Accumulates error metrics by rating date, no matter how late the ratings arrive.

    The batch id is committed with the totals so that a replayed batch is not double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(folder)
        self._model = model
        schema = (
            "rated_on date, rating_rows long, scored_rows long, squared_error double"
        )
        self._days = KeyedTable(
            spark, f"{folder}/days", schema, ("rated_on",), small=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("rated_on", utc_date(F.col("rated_at"))).dropna(
            subset="rated_on"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest_version = self._days.versions.latest()
        if latest_version and latest_version.facts["batch_id"] >= batch_id:
            return
        squared_error = F.col("rating_rows") * (F.col("score") - F.col("rating")) ** 2
        batch_totals = (
            score_pairs(count_duplicate_ratings(batch, "rated_on"), self._model)
            .groupBy("rated_on")
            .agg(F.sum("rating_rows"), scored_rows(), F.sum(squared_error), F.lit(True))
            .toDF("rated_on", *METRIC_COLUMNS, "affected")
        )
        totals = (
            batch_totals.unionByName(self._days.read(), allowMissingColumns=True)
            .groupBy("rated_on")
            .agg(
                *(F.sum(name).alias(name) for name in METRIC_COLUMNS),
                F.max("affected").alias("affected"),
            )
        )
        self._days.upsert(totals.filter("affected").drop("affected"), batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the current daily metrics as (rated_on, rating_rows, scored_rows, rmse)."""
        rmse = F.sqrt(F.try_divide("squared_error", "scored_rows"))
        return self._days.read().withColumn("rmse", rmse).drop("squared_error")


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ratings and return the saved model's daily RMSE and coverage."""
    tables = Tables(spark, data_dir)
    job = ModelErrorJob(spark, create_scratch_dir(spark, "model-error"), tables.model)
    job.run(replay(tables, "ratings"))
    return job.read()


STREAM_MODEL_ERROR_SQL = f"""
WITH {sql.SCORED_ROWS_CTE}
SELECT DATE '1970-01-01' + floor(rated_at / 86400)::INT AS rated_on, count(*) AS rating_rows,
       count(miss) AS scored_rows, sqrt(avg(miss * miss)) AS rmse
FROM scored_rows WHERE rated_at IS NOT NULL GROUP BY ALL
"""
