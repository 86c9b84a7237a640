"""Model training, warm starts and fold-in of new users and movies."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model import PRODUCTION_SETTINGS, FactorModel, Settings
from reelwise.operators.factorization import RatingMatrix, factorize_implicit
from reelwise.operators.regression import fit_new_users_and_movies
from reelwise.plans.intake import read_ratings
from reelwise.session import create_small_dataframe
from reelwise.sources.lines import LineSource
from reelwise.sources.models import save_model
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.tables import Tables
from reelwise.sources.versions import Versions

log = logging.getLogger(__name__)


def train(
    ratings: DataFrame, model_path: str, settings: Settings = PRODUCTION_SETTINGS
) -> FactorModel:
    """Factorise the ratings, overwrite the model at `model_path` and return the reloaded model."""
    matrix = RatingMatrix(ratings, settings.rank)
    fit = matrix.fit(settings)
    log.info(
        "Fitted %d ratings with a training RMSE of %.4f", matrix.rating_rows, fit.rmse
    )
    return save_model(fit.model(), model_path, **asdict(settings), train_rmse=fit.rmse)


def train_from_files(
    spark: SparkSession,
    files: LineSource,
    model_path: str,
    settings: Settings = PRODUCTION_SETTINGS,
    strict: bool = False,
) -> FactorModel:
    """Run `train` on rating files, writing malformed lines to `model_path`/quarantine."""
    ratings = read_ratings(spark, files, f"{model_path}/quarantine", strict)
    return train(ratings, model_path, settings)


def continue_training(
    ratings: DataFrame,
    initial_factors: DataFrame,
    model_path: str,
    settings: Settings = PRODUCTION_SETTINGS,
    save_every: int = 3,
) -> FactorModel:
    """Warm-start training from the given movie factors, checkpointing every `save_every` iterations.

    An interrupted run resumes from its last checkpoint, provided that the ratings, the initial
    factors and the settings are unchanged.
    """
    spark = ratings.sparkSession
    checkpoints = Versions(spark, f"{model_path}/progress")
    run_config = {
        **asdict(settings),
        "inputs": _compute_fingerprint(ratings, initial_factors),
    }
    checkpoint = checkpoints.latest()
    last_iteration = 0
    if checkpoint and checkpoint.facts["run"] == run_config:
        initial_factors = spark.read.parquet(*checkpoint.folders)
        last_iteration = checkpoint.facts["iteration"]
        log.info("Resuming after iteration %d", last_iteration)
    fits = RatingMatrix(ratings, settings.rank).iterate(settings, initial_factors)
    for iteration in range(last_iteration + 1, settings.iterations):
        fit = next(fits)
        if iteration % save_every == 0:
            checkpoint_dir = checkpoints.new_folder()
            fit.model().movie_vectors.write.parquet(checkpoint_dir)
            checkpoint = checkpoints.commit(
                checkpoint, [checkpoint_dir], run=run_config, iteration=iteration
            )
    fit = next(fits)
    return save_model(fit.model(), model_path, **asdict(settings), train_rmse=fit.rmse)


def _compute_fingerprint(ratings: DataFrame, initial_factors: DataFrame) -> str:
    """Return a checksum of both DataFrames that is independent of row order."""
    hashes = ratings.select(F.xxhash64("*").alias("hash")).union(
        initial_factors.select(F.xxhash64("*"))
    )
    return str(hashes.agg(F.sum(F.col("hash").cast("decimal(38, 0)"))).first()[0])


def build_convergence_report(
    ratings: DataFrame,
    initial_factors: DataFrame | None = None,
    settings: Settings = Settings(iterations=20),
    tolerance: float = 0.001,
) -> DataFrame:
    """Return one row per iteration, stopping once the objective's relative decrease is below `tolerance`."""
    rows, prev_objective = [], None
    fits = RatingMatrix(ratings, settings.rank).iterate(settings, initial_factors)
    for iteration, fit in zip(range(1, settings.iterations + 1), fits):
        converged = (
            prev_objective is not None
            and prev_objective - fit.objective < tolerance * prev_objective
        )
        rows.append((iteration, fit.objective, fit.rmse, converged))
        if converged:
            break
        prev_objective = fit.objective
    schema = "iteration int, objective double, rmse double, converged boolean"
    return create_small_dataframe(ratings.sparkSession, rows, schema)


def extend_model(
    ratings: DataFrame, model: FactorModel, model_path: str
) -> FactorModel:
    """Fold new users and movies into `model`, save the result and return only the new factors."""
    new_factors = fit_new_users_and_movies(ratings, model)
    users = new_factors.users.unionByName(model.users, allowMissingColumns=True)
    movies = new_factors.movies.unionByName(model.movies, allowMissingColumns=True)
    save_model(FactorModel(users, movies, model.rank), model_path)
    return new_factors


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw rating files, save the model and return its factors."""
    files = Tables(spark, data_dir).rating_lines
    return train_from_files(spark, files, create_scratch_dir(spark, "model")).as_table()


def warm_start_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain deterministically on the ratings table, warm-starting from the saved movie factors."""
    tables = Tables(spark, data_dir)
    initial_factors = tables.model.movie_vectors
    return continue_training(
        tables.ratings, initial_factors, create_scratch_dir(spark, "model")
    ).as_table()


def training_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the objective and RMSE per iteration to show how many iterations are needed."""
    tables = Tables(spark, data_dir)
    return build_convergence_report(tables.ratings, tables.model.movie_vectors)


def train_watch_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an implicit-feedback model from watch events, ignoring rating values."""
    model = factorize_implicit(Tables(spark, data_dir).ratings)
    saved_model = save_model(
        model, create_scratch_dir(spark, "model"), feedback="watching"
    )
    return saved_model.as_table().withColumnRenamed("rating_rows", "watched")


def fold_in_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for users and movies added since the model was saved, without retraining."""
    tables = Tables(spark, data_dir)
    return extend_model(
        tables.ratings, tables.model, create_scratch_dir(spark, "model")
    ).as_table()
