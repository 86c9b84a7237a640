"""Model evaluation, hyperparameter tuning and promotion."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.model import PRODUCTION_SETTINGS, FactorModel, Settings
from reelwise.operators.baseline import fit_biases
from reelwise.operators.factorization import Iteration, RatingMatrix, factorize
from reelwise.operators.metrics import (
    Accuracy,
    compute_accuracy,
    error_by_movie,
    compute_exposure,
    compute_ranking_metrics,
    rmse,
    scored_rows,
    train_test_split,
)
from reelwise.operators.ratings import count_duplicate_ratings
from reelwise.operators.scoring import recommend, score_pairs
from reelwise.plans import sql
from reelwise.plans.training import train
from reelwise.session import run_concurrently, create_small_dataframe
from reelwise.sources.models import load_model, save_model
from reelwise.sources.scratch import materialize, create_scratch_dir, written_copy
from reelwise.sources.tables import MODEL_SAVED_AT, LATEST_LOADS_START_DATE, Tables
from reelwise.sources.versions import Versions

log = logging.getLogger(__name__)

PARAM_GRID = tuple(
    Settings(rank=rank, reg=reg) for rank in (5, 10, 20) for reg in (0.01, 0.1)
)
TRIAL_SCHEMA = (
    "vector_length int, reg double, train_rows long, scored_rows long,"
    " train_rmse double, holdout_rmse double, best boolean"
)


def predict_holdout(
    ratings: DataFrame, settings: Settings = PRODUCTION_SETTINGS
) -> tuple[DataFrame, Accuracy]:
    """Train on 80% of the ratings; return the holdout set with a `prediction` column, and its accuracy."""
    train_df, holdout_df = train_test_split(
        ratings.select("user_id", "movie_id", "rating")
    )
    fitted = factorize(train_df, settings)
    model = FactorModel(materialize(fitted.users), fitted.movies, fitted.rank)
    accuracy = compute_accuracy(score_pairs(count_duplicate_ratings(holdout_df), model))
    return score_pairs(holdout_df, model, "prediction", salted=True), accuracy


def tune(
    ratings: DataFrame, model_path: str, grid: Sequence[Settings] = PARAM_GRID
) -> DataFrame:
    """Run a grid search against a holdout set and save the best model with its hyperparameters.

    Trials share one prepared rating matrix and run concurrently. Ties go to the simpler model:
    lower rank first, then stronger regularisation.
    """
    spark = ratings.sparkSession
    train_df, holdout_df = train_test_split(ratings)
    matrix, holdout_counts = run_concurrently(
        spark,
        partial(RatingMatrix, train_df, max(settings.rank for settings in grid)),
        partial(written_copy, count_duplicate_ratings(holdout_df)),
    )

    def run_trial(settings: Settings) -> tuple[Iteration, Accuracy]:
        fit = matrix.fit(settings)
        return fit, compute_accuracy(score_pairs(holdout_counts, fit.model()))

    trials = dict(
        zip(
            grid,
            run_concurrently(
                spark, *(partial(run_trial, settings) for settings in grid)
            ),
        )
    )
    best_settings = min(grid, key=lambda s: (trials[s][1].rmse or 0.0, s.rank, -s.reg))
    best_fit, best_accuracy = trials[best_settings]
    metrics = {"train_rmse": best_fit.rmse, "holdout_rmse": best_accuracy.rmse}
    save_model(best_fit.model(), model_path, **asdict(best_settings), **metrics)
    rows = [
        (
            s.rank,
            s.reg,
            matrix.rating_rows,
            accuracy.scored_rows,
            fit.rmse,
            accuracy.rmse,
            s == best_settings,
        )
        for s, (fit, accuracy) in trials.items()
    ]
    return create_small_dataframe(spark, rows, TRIAL_SCHEMA)


class ModelRegistry:
    """Versioned model storage that tracks which model is being served.

    The serving pointer is updated atomically and only ever references a fully written model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = Versions(spark, path)

    @property
    def model(self) -> FactorModel:
        """The model currently being served."""
        return load_model(self._spark, self._versions.current().folders[0])

    @property
    def record(self) -> dict[str, Any]:
        """The result of the latest champion/challenger evaluation."""
        return self._versions.current().facts

    def install(self, model: FactorModel) -> None:
        """Deploy a model without evaluating it."""
        previous_version = self._versions.latest()
        model_path = self._versions.new_folder()
        save_model(model, model_path)
        self._versions.commit(previous_version, [model_path])

    def challenge(
        self,
        train_df: DataFrame,
        test_df: DataFrame,
        settings: Settings = PRODUCTION_SETTINGS,
    ) -> None:
        """Train a challenger and promote it if its RMSE is lower on the test rows both models can score."""
        champion = self._versions.current()
        challenger_path = self._versions.new_folder()
        scored = score_pairs(count_duplicate_ratings(test_df), self.model, "saved")
        scored = score_pairs(scored, train(train_df, challenger_path, settings), "new")
        scored_by_both = scored.filter("saved IS NOT NULL AND new IS NOT NULL")
        row_count, saved_rmse, new_rmse = scored_by_both.agg(
            scored_rows("new"), rmse("saved"), rmse("new")
        ).first()
        promoted = row_count > 0 and new_rmse < saved_rmse
        self._versions.commit(
            champion,
            (
                [challenger_path, champion.folders[0]]
                if promoted
                else [champion.folders[0], challenger_path]
            ),
            in_service="new" if promoted else "saved",
            test_rows=row_count,
            rmse={"saved": saved_rmse, "new": new_rmse},
        )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for a 20% holdout set from a model trained on the remaining ratings."""
    predictions, accuracy = predict_holdout(Tables(spark, data_dir).ratings)
    metrics = {"rmse": accuracy.rmse, "unpredicted_share": accuracy.unscored_share}
    log.info("Held-out accuracy: %s", metrics)
    return predictions.withMetadata("prediction", metrics)


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout RMSE for a grid of three ranks and two regularisation strengths."""
    return tune(Tables(spark, data_dir).ratings, create_scratch_dir(spark, "model"))


def promote_better_model(
    spark: SparkSession, data_dir: str, since: str = LATEST_LOADS_START_DATE
) -> DataFrame:
    """Evaluate a newly trained model against the saved one on ratings loaded on or after `since`."""
    tables = Tables(spark, data_dir)
    registry = ModelRegistry(spark, create_scratch_dir(spark, "models"))
    registry.install(tables.model)
    is_recent = F.col("loaded_on") >= since
    registry.challenge(
        tables.ratings.filter(~is_recent), tables.ratings.filter(is_recent)
    )
    evaluation = registry.record
    rows = [
        (name, evaluation["test_rows"], model_rmse, name == evaluation["in_service"])
        for name, model_rmse in evaluation["rmse"].items()
    ]
    return create_small_dataframe(
        spark, rows, "model string, test_rows long, rmse double, promoted boolean"
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie biases around the global mean rating and report the baseline's RMSE."""
    return fit_biases(Tables(spark, data_dir).ratings)


_BIAS_ITERATION_SQL = """, movies_{next} AS MATERIALIZED (
    SELECT movie_id, sum(rest - bias) / (count(*) + 10) AS bias
    FROM centred JOIN users_{last} USING (user_id) GROUP BY movie_id
), users_{next} AS MATERIALIZED (
    SELECT user_id, sum(rest - bias) / (count(*) + 10) AS bias
    FROM centred JOIN movies_{next} USING (movie_id) GROUP BY user_id
)"""

BIAS_BASELINE_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, centred AS (
    SELECT user_id, movie_id, rating - avg(rating) OVER () AS rest FROM usable
), users_0 AS (
    SELECT DISTINCT user_id, 0 AS bias FROM usable
){"".join(_BIAS_ITERATION_SQL.format(last=n, next=n + 1) for n in range(10))}, fitted AS (
    SELECT user_id, movie_id, u.bias AS user_bias, m.bias AS movie_bias,
           pow(u.bias + m.bias - rest, 2) AS square
    FROM centred JOIN users_10 u USING (user_id) JOIN movies_10 m USING (movie_id)
)
SELECT 'user' AS side, user_id AS id, count(*) AS rating_rows, user_bias AS bias,
       sqrt(avg(square)) AS rmse
FROM fitted GROUP BY ALL
UNION ALL SELECT 'movie', movie_id, count(*), movie_bias, sqrt(avg(square)) FROM fitted GROUP BY ALL
"""


def ranking_quality(
    spark: SparkSession, data_dir: str, cutoff: int = MODEL_SAVED_AT
) -> DataFrame:
    """Compute recall@5 and NDCG@5 per user against the movies they liked from `cutoff` onwards."""
    tables = Tables(spark, data_dir)
    return compute_ranking_metrics(tables.ratings, tables.model, cutoff)


RANKING_QUALITY_SQL = f"""
WITH {sql.SCORES_CTE}, {sql.VALID_RATINGS_CTE}, seen AS (
    SELECT user_id, movie_id FROM usable WHERE rated_at < {MODEL_SAVED_AT}
), liked AS (
    SELECT user_id, movie_id FROM usable WHERE rated_at >= {MODEL_SAVED_AT} AND rating >= 4
    EXCEPT FROM seen
), lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank
    FROM scores ANTI JOIN seen USING (user_id, movie_id) QUALIFY rank <= 5
), totals AS (
    SELECT user_id, count(*) AS relevant, count(rank)::INT AS hits,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM liked SEMI JOIN user_factors USING (user_id) LEFT JOIN lists USING (user_id, movie_id)
    GROUP BY user_id
)
SELECT user_id, relevant, hits, hits / relevant AS recall,
       gain / list_sum([1 / log2(i + 2) FOR i IN range(least(5, relevant))]) AS ndcg
FROM totals
"""


def model_error_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE, MAE and mean signed error per movie."""
    tables = Tables(spark, data_dir)
    return error_by_movie(tables.ratings, tables.model)


MODEL_ERROR_BY_MOVIE_SQL = f"""
WITH {sql.SCORED_ROWS_CTE}
SELECT movie_id, count(*) AS rating_rows, count(miss) AS scored_rows,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS mean_error
FROM scored_rows GROUP BY movie_id
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each movie is in a user's top five, and how many of those users already saw it."""
    tables = Tables(spark, data_dir)
    return compute_exposure(
        recommend(tables.model), tables.ratings, tables.model.movies
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {sql.TOP_FIVE_CTE}, {sql.WATCHED_CTE}, cells AS (
    SELECT movie_id, rank, watched.user_id AS watcher
    FROM top_five FULL JOIN watched USING (user_id, movie_id)
)
SELECT movie_id, count(rank) AS recommended_to, count(*) FILTER (rank = 1) AS first_places,
       count(watcher) FILTER (rank > 0) AS already_seen, count(watcher) AS watchers
FROM movie_factors LEFT JOIN cells USING (movie_id) GROUP BY movie_id
"""
