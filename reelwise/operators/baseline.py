"""Baseline predictor for evaluating factor models: global mean + user bias + movie bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.model import union_users_and_movies
from reelwise.operators.gathering import repartition_by_key
from reelwise.operators.joins import join_lookup
from reelwise.operators.ratings import USER_MOVIE_KEY, usable
from reelwise.sources.scratch import materialize


def fit_biases(
    ratings: DataFrame, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit damped biases alternately, movies first; return (side, id, rating_rows, bias, rmse).

    A cell is one rating or, for a user with many ratings, the aggregate of all their ratings of one
    movie. Cells are partitioned and sorted by user once, so each sweep computes the user biases
    within partitions and shuffles only per-movie sums.
    """
    weight, mean = F.col("weight"), F.col("mean")
    raw_cells = usable(ratings).selectExpr(
        *USER_MOVIE_KEY, "1L AS weight", "rating AS mean", "0d AS spread"
    )
    cells = (
        repartition_by_key(raw_cells, "user_id", _aggregate_cells)
        .sortWithinPartitions("user_id")
        .persist()
    )
    try:
        global_mean = cells.agg(F.sum(weight * mean) / F.sum(weight)).first()[0] or 0.0
        user_window = Window.partitionBy("user_id")
        movie_residual_sum = F.sum(weight * (mean - global_mean - F.col("user_bias")))
        user_residual_sum = F.sum(
            weight * (mean - global_mean - F.col("movie_bias"))
        ).over(user_window)
        movie_bias = movie_residual_sum / (F.sum(weight) + damping)
        user_bias = user_residual_sum / (F.sum(weight).over(user_window) + damping)
        fitted = cells.withColumns({"user_bias": F.lit(0.0), "movie_bias": F.lit(0.0)})
        for _ in range(sweeps):
            movie_biases = fitted.groupBy("movie_id").agg(
                movie_bias.alias("movie_bias")
            )
            fitted = join_lookup(cells, movie_biases, ["movie_id"]).withColumn(
                "user_bias", user_bias
            )

        error = global_mean + F.col("user_bias") + F.col("movie_bias") - mean
        rmse = F.sqrt(F.sum(weight * (error**2 + F.col("spread"))) / F.sum(weight))
        bias_tables = (
            fitted.groupBy(f"{side}_id").agg(
                F.sum(weight).alias("rating_rows"),
                F.first(f"{side}_bias").alias("bias"),
                rmse.alias("rmse"),
            )
            for side in ("user", "movie")
        )
        return materialize(union_users_and_movies(*bias_tables))
    finally:
        cells.unpersist()


def _aggregate_cells(single: DataFrame) -> DataFrame:
    """Aggregate single-rating cells into one cell per user and movie."""
    return single.groupBy(*USER_MOVIE_KEY).agg(
        F.count("*").alias("weight"),
        F.avg("mean").alias("mean"),
        F.var_pop("mean").alias("spread"),
    )
