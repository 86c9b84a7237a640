"""The recommender's input tables, each stored as NAME.parquet in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model import FactorModel

SCHEMAS = {
    "ratings": "user_id long, movie_id long, rating double, rated_at long, loaded_on date",
    "rating_lines": "file_name string, line_no long, line string",
    "movies": "movie_id long, title string, genres string",
    "movie_lines": "line_no long, line string",
    "user_factors": "user_id long, features array<float>",
    "movie_factors": "movie_id long, features array<float>",
    "lookups": "request_id long, requested_at timestamp_ntz, kind string, entry string",
    "movie_tags": "user_id long, movie_id long, tag string, tagged_at long",
}

# When the model was saved, in epoch seconds (2023-10-01 UTC).
MODEL_SAVED_AT = 1_696_118_400
# Default cutoff for jobs that treat ratings loaded on or after a given date as new.
LATEST_LOADS_START_DATE = "2023-12-01"


@dataclass(frozen=True)
class Tables:
    """The input tables in `folder`. Schemas are explicit, so opening one triggers no Spark job."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def ratings(self) -> DataFrame:
        """The stored ratings, unvalidated: only loaded_on is guaranteed to be non-null."""
        return self.read("ratings")

    @property
    def rating_lines(self) -> DataFrame:
        """Raw lines of incoming rating files that have not been ingested yet."""
        return self.read("rating_lines")

    @property
    def movies(self) -> DataFrame:
        """The movie catalogue. Neither ids nor titles are unique."""
        return self.read("movies")

    @property
    def movie_lines(self) -> DataFrame:
        """Raw lines of the next catalogue release, which is a single file."""
        return self.read("movie_lines").select(
            F.lit("movies.csv").alias("file_name"), "*"
        )

    @property
    def lookups(self) -> DataFrame:
        """The search form's request log, which may contain duplicate requests."""
        return self.read("lookups")

    @property
    def movie_tags(self) -> DataFrame:
        """Free-text user tags, not normalized."""
        return self.read("movie_tags")

    @property
    def model(self) -> FactorModel:
        """The saved model, loaded from the user and movie factor tables."""
        return FactorModel(self.read("user_factors"), self.read("movie_factors"))
