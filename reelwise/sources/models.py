"""Save and load factor models."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model import FactorModel
from reelwise.session import run_concurrently
from reelwise.sources.versions import Versions


def save_model(model: FactorModel, path: str, **facts: Any) -> FactorModel:
    """Replace the model at `path` and return the new model reloaded from storage.

    The previous version stays current until both user and movie factors are written. `facts` is
    metadata to store with the model, such as hyperparameters and error metrics.
    """
    spark = model.users.sparkSession
    version_store = Versions(spark, path)
    previous_version = version_store.latest()
    version_dir = version_store.new_folder()

    def write_factors(factors: DataFrame, name: str) -> None:
        double_factors = factors.withColumn(
            "features", F.col("features").cast("array<double>")
        )
        double_factors.write.option("parquet.enable.dictionary", False).parquet(
            f"{version_dir}/{name}"
        )

    run_concurrently(
        spark,
        lambda: write_factors(model.users, "users"),
        lambda: write_factors(model.movies, "movies"),
    )
    version_store.commit(
        previous_version, [version_dir], **{**facts, "rank": model.rank}
    )
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the latest model version at `path`."""
    version = Versions(spark, path).current()

    def read_factors(entity: str) -> DataFrame:
        schema = f"{entity}_id long, rating_rows long, features array<double>"
        return spark.read.schema(schema).parquet(f"{version.folders[0]}/{entity}s")

    return FactorModel(
        read_factors("user"), read_factors("movie"), version.facts["rank"]
    )


def load_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the metadata of the latest model version at `path`."""
    return Versions(spark, path).current().facts
