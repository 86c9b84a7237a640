"""Model evaluation metrics: rating error, ranking quality and catalogue exposure."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_liked
from reelwise.model import DEFAULT_TOP_K, FactorModel
from reelwise.operators.blocks import MovieBlocks
from reelwise.operators.ratings import (
    USER_MOVIE_KEY,
    count_duplicate_ratings,
    usable,
    get_watched_pairs,
)
from reelwise.operators.scoring import score_pairs, compute_top_k_lists

HOLDOUT_FOLDS = 5


@dataclass(frozen=True)
class Accuracy:
    """A model's error over the rating rows that it can score."""

    rating_rows: int
    scored_rows: int
    rmse: float | None

    @property
    def unscored_share(self) -> float:
        return 1 - self.scored_rows / self.rating_rows if self.rating_rows else 0.0


def train_test_split(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the usable ratings 80/20 into (train, test).

    The split depends only on the two ids, so a user's repeated ratings of a movie never end up in
    both sets.
    """
    is_holdout = F.pmod("user_id", HOLDOUT_FOLDS) == F.pmod("movie_id", HOLDOUT_FOLDS)
    return usable(ratings).filter(~is_holdout), usable(ratings).filter(is_holdout)


def scored_rows(score_col: str = "score") -> Column:
    """Aggregate `count_duplicate_ratings` output into the number of rating rows with a score."""
    return F.zeroifnull(
        F.sum(F.when(F.col(score_col).isNotNull(), F.col("rating_rows")))
    )


def mean_over_scored(value: Column, score_col: str = "score") -> Column:
    """Aggregate the mean of `value` over the scored rating rows; null if there are none."""
    return F.try_divide(F.sum(value * F.col("rating_rows")), scored_rows(score_col))


def rmse(score_col: str = "score") -> Column:
    """Aggregate the root mean squared error between `score_col` and the rating."""
    return F.sqrt(
        mean_over_scored((F.col(score_col) - F.col("rating")) ** 2, score_col)
    )


def accuracy_aggregates() -> list[Column]:
    """Return the aggregate expressions for rating_rows, scored_rows and rmse."""
    return [
        F.zeroifnull(F.sum("rating_rows")).alias("rating_rows"),
        scored_rows().alias("scored_rows"),
        rmse().alias("rmse"),
    ]


def compute_accuracy(scored_df: DataFrame) -> Accuracy:
    """Compute overall accuracy from `count_duplicate_ratings` output scored by `score_pairs`."""
    return Accuracy(*scored_df.agg(*accuracy_aggregates()).first())


def error_by_movie(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute the model's RMSE, MAE and mean signed error for each rated movie."""
    error = F.col("score") - F.col("rating")
    return (
        score_pairs(count_duplicate_ratings(ratings), model)
        .groupBy("movie_id")
        .agg(
            *accuracy_aggregates(),
            mean_over_scored(F.abs(error)).alias("mae"),
            mean_over_scored(error).alias("mean_error"),
        )
    )


def compute_ranking_metrics(
    ratings: DataFrame, model: FactorModel, cutoff: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute per-user hits, recall and NDCG for the top `k` movies unseen before `cutoff`.

    `cutoff` is in epoch seconds. A movie is relevant if the user first rated it at or after the
    cutoff and liked it.
    """
    before_cutoff = F.col("rated_at") < cutoff
    users = (
        usable(ratings)
        .groupBy("user_id")
        .agg(
            F.collect_set(F.when(before_cutoff, F.col("movie_id"))).alias("barred"),
            F.collect_set(F.when(~before_cutoff & is_liked(), F.col("movie_id"))).alias(
                "liked"
            ),
        )
        .withColumn("liked", F.array_except("liked", "barred"))
        .filter(F.size("liked") > 0)
        .join(model.user_vectors, "user_id")
    )
    top_k_lists = compute_top_k_lists(
        users, MovieBlocks(model.movie_vectors), k, keep=["user_id", "liked"]
    )
    discounts = [1 / math.log2(position + 2) for position in range(k)]
    num_relevant = F.size("liked")
    hits = [
        F.when(
            F.array_contains("liked", F.get("best", position).movie_id), 1
        ).otherwise(0)
        for position in range(k)
    ]
    dcg = sum(hits[position] * discount for position, discount in enumerate(discounts))
    ideal_dcg = sum(
        (num_relevant > position).cast("int") * discount
        for position, discount in enumerate(discounts)
    )
    return top_k_lists.select(
        "user_id",
        num_relevant.cast("long").alias("relevant"),
        sum(hits).alias("hits"),
        (sum(hits) / num_relevant).alias("recall"),
        (dcg / ideal_dcg).alias("ndcg"),
    )


def compute_exposure(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count each movie's recommendations (total, top-ranked and already seen) and its watchers."""
    watched = get_watched_pairs(ratings).withColumn("seen", F.lit(True))
    is_recommended = F.col("rank").isNotNull()
    counts = (
        recommendations.join(watched, USER_MOVIE_KEY, "full")
        .groupBy("movie_id")
        .agg(
            F.count_if(is_recommended).alias("recommended_to"),
            F.count_if(F.col("rank") == 1).alias("first_places"),
            F.count_if(is_recommended & F.col("seen")).alias("already_seen"),
            F.count("seen").alias("watchers"),
        )
    )
    return movies.select("movie_id").join(counts, "movie_id", "left").fillna(0)
