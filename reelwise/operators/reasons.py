"""Explanations of why each movie was recommended."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import TIE_PRECISION_DECIMALS, dot, with_unit_vectors
from reelwise.model import DEFAULT_TOP_K, FactorModel
from reelwise.operators.joins import LookupTable
from reelwise.operators.ranking import top_k_per_group
from reelwise.operators.ratings import get_liked_pairs


def with_explanations(
    recommendations: DataFrame, ratings: DataFrame, model: FactorModel
) -> DataFrame:
    """Add because_movie_id, the user's most similar liked movie, and its cosine similarity.

    Both are null if the user likes no other movie that has a non-zero vector.
    """
    unit_vectors = LookupTable(
        with_unit_vectors(model.movie_vectors, model.rank).drop("features")
    )

    def join_unit_vector(df: DataFrame, id_col: str) -> DataFrame:
        joined = unit_vectors.onto(
            df.withColumn("movie_id", F.col(id_col)), ["movie_id"], "left"
        )
        return joined.drop("movie_id").withColumnRenamed(
            "direction", f"{id_col}_direction"
        )

    recommended = recommendations.selectExpr(
        "user_id", "rank AS place", "movie_id AS offered"
    )
    # Each like fans out to all of the user's recommendations and is ranked in the same partition.
    likes = get_liked_pairs(ratings, fan_out=DEFAULT_TOP_K).toDF("user_id", "liked")
    pairs = recommended.join(likes.hint("merge"), "user_id", "left")
    similarity = dot("offered_direction", "liked_direction", model.rank)
    scored_pairs = join_unit_vector(join_unit_vector(pairs, "offered"), "liked").select(
        *pairs.columns,
        F.when(F.col("liked") != F.col("offered"), similarity).alias("cosine"),
    )
    order_by = [F.round("cosine", TIE_PRECISION_DECIMALS).desc_nulls_last(), "liked"]
    return top_k_per_group(scored_pairs, ["user_id", "place"], order_by, 1).select(
        "user_id",
        F.col("place").alias("rank"),
        F.col("offered").alias("movie_id"),
        F.when(F.col("cosine").isNotNull(), F.col("liked")).alias("because_movie_id"),
        "cosine",
    )
