"""Rating prediction for user-movie pairs and top-k recommendations per user."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.text import genre_names
from reelwise.functions.vectors import TIE_PRECISION_DECIMALS, dot, is_nonzero_vector
from reelwise.kernels.arrays import (
    Batches,
    from_ragged,
    lookup_sorted,
    list_parent_indices,
    to_matrix,
    to_ragged,
    normalize_rows,
)
from reelwise.kernels.top_scores import Pairs, ScoredPairs, top_k_targets
from reelwise.model import DEFAULT_TOP_K, FactorModel
from reelwise.operators.blocks import MovieBlocks
from reelwise.operators.joins import SaltedRows, join_lookup
from reelwise.operators.ranking import explode_with_rank
from reelwise.operators.ratings import build_watch_histories
from reelwise.session import spread

TOP_K_COLUMN = "best array<struct<movie_id: long, score: double>>"


def score_pairs(
    pairs: DataFrame,
    model: FactorModel,
    output_col: str = "score",
    salted: bool = False,
) -> DataFrame:
    """Add the predicted rating to (user_id, movie_id) rows; null where a vector is missing.

    Set `salted` for rows whose repeats are not folded up, since one user may then hold most.
    """
    users = model.users.select("user_id", F.col("features").alias("user_vector"))
    movies = model.movies.select("movie_id", F.col("features").alias("movie_vector"))
    if salted:
        with_users = SaltedRows.of(pairs, ["user_id"]).join(users, "left")
    else:
        with_users = pairs.join(users, "user_id", "left")
    score = dot("user_vector", "movie_vector", model.rank).alias(output_col)
    return join_lookup(with_users, movies, ["movie_id"], "left").select(
        *pairs.columns, score
    )


def with_excluded_movies(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each user's watch history as `barred`, the movies to exclude from their top-k list."""
    histories = build_watch_histories(ratings).withColumnRenamed("movies", "barred")
    return users.join(histories.hint("merge"), "user_id", "left")


def get_excluded_pairs(batch: pa.RecordBatch, movie_ids: np.ndarray) -> Pairs | None:
    """Return the (row, movie) indices excluded by `barred`, or None if the column is absent."""
    if "barred" not in batch.column_names:
        return None
    excluded_ids, lengths = to_ragged(batch["barred"])
    matched, movie_indices = lookup_sorted(movie_ids, excluded_ids)
    return list_parent_indices(lengths)[matched], movie_indices


def build_top_k_array(
    top_k: ScoredPairs, movie_ids: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Convert (row index, movie index, score) triples to a `best` column of `num_rows` rows."""
    rows, columns, scores = top_k
    entries = pa.StructArray.from_arrays(
        [movie_ids[columns], scores], ["movie_id", "score"]
    )
    return from_ragged(entries, np.bincount(rows, minlength=num_rows))


def merge_top_k_lists(k: int, decimals: int | None = None) -> Column:
    """Return an aggregate expression that merges per-block `best` lists into a global top `k`."""

    def with_sort_key(entry: Column) -> Column:
        score = entry.score if decimals is None else F.round(entry.score, decimals)
        return F.struct((-score).alias("order"), entry.alias("entry"))

    entries = F.transform(F.flatten(F.collect_list("best")), with_sort_key)
    return F.slice(F.sort_array(entries), 1, k).getField("entry").alias("best")


def compute_top_k_lists(
    queries: DataFrame,
    blocks: MovieBlocks,
    k: int = DEFAULT_TOP_K,
    *,
    keep: Sequence[str] = ("user_id",),
    decimals: int | None = None,
    by_cosine: bool = False,
) -> DataFrame:
    """Return the `k` highest-scoring movies for each query's `features` as the array `best`.

    The result is exact, with ties broken by ascending movie_id. If `decimals` is set, scores are
    rounded for comparison. Movies in a query's optional `barred` array are excluded. The `keep`
    columns are passed through, and the first of them must uniquely identify the query.
    """

    def get_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(rows["features"])
        return normalize_rows(matrix) if by_cosine else matrix

    def score_block(batches: Batches, block: pa.Table) -> Batches:
        movie_ids = block["movie_id"].to_numpy()
        movie_vectors = get_feature_matrix(block)
        for batch in batches:
            excluded = get_excluded_pairs(batch, movie_ids)
            top_k = top_k_targets(
                get_feature_matrix(batch), movie_vectors, k, excluded, decimals
            )
            yield batch.select(keep).append_column(
                "best", build_top_k_array(top_k, movie_ids, len(batch))
            )

    schema = f"{queries.select(*keep).schema.toNullable().toDDL()}, {TOP_K_COLUMN}"
    lists = blocks.meet(spread(queries, keep[0]), keep[0], score_block, schema)
    return (
        lists
        if blocks.is_whole
        else lists.groupBy(*keep).agg(merge_top_k_lists(k, decimals))
    )


def build_recommendation_lists(
    model: FactorModel, k: int = DEFAULT_TOP_K, seen_ratings: DataFrame | None = None
) -> DataFrame:
    """Return each user's top `k` as `best`, excluding their movies in `seen_ratings` if given."""
    users = (
        model.user_vectors
        if seen_ratings is None
        else with_excluded_movies(model.user_vectors, seen_ratings)
    )
    return compute_top_k_lists(users, MovieBlocks(model.movie_vectors), k)


def recommend(
    model: FactorModel, k: int = DEFAULT_TOP_K, seen_ratings: DataFrame | None = None
) -> DataFrame:
    """Explode `build_recommendation_lists` into (user_id, rank, movie_id, score) rows."""
    return explode_with_rank(build_recommendation_lists(model, k, seen_ratings), "best")


def recommend_by_genre(
    model: FactorModel, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` `movie_ids` per user and genre, ordered by descending score."""
    genres = movies.select(
        "movie_id", F.explode(genre_names(F.col("genres"))).alias("genre")
    )
    blocks = MovieBlocks(genres.distinct().join(model.movie_vectors, "movie_id"))

    def score_block(batches: Batches, block: pa.Table) -> Batches:
        genre_tables = [
            block.filter(pc.equal(block["genre"], genre))
            for genre in block["genre"].unique()
        ]
        for batch in batches:
            user_vectors = to_matrix(batch["features"])
            for genre_table in genre_tables:
                top_k = top_k_targets(
                    user_vectors, to_matrix(genre_table["features"]), k
                )
                yield pa.record_batch(
                    {
                        "user_id": batch["user_id"],
                        "genre": pa.repeat(genre_table["genre"][0], len(batch)),
                        "best": build_top_k_array(
                            top_k, genre_table["movie_id"].to_numpy(), len(batch)
                        ),
                    }
                )

    users = spread(model.user_vectors, "user_id")
    lists = blocks.meet(
        users, "user_id", score_block, f"user_id long, genre string, {TOP_K_COLUMN}"
    )
    if not blocks.is_whole:
        lists = lists.groupBy("user_id", "genre").agg(merge_top_k_lists(k))
    return lists.select("user_id", "genre", F.col("best.movie_id").alias("movie_ids"))


def find_nearest_movies(model: FactorModel, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each movie's `k` nearest neighbours by cosine similarity, ignoring zero vectors."""
    movies = model.movie_vectors.filter(is_nonzero_vector("features"))
    queries = movies.select(
        F.col("movie_id").alias("source_id"),
        "features",
        F.array("movie_id").alias("barred"),
    )
    lists = compute_top_k_lists(
        queries,
        MovieBlocks(movies),
        k,
        keep=["source_id"],
        decimals=TIE_PRECISION_DECIMALS,
        by_cosine=True,
    )
    return explode_with_rank(lists, "best").toDF(
        "movie_id", "rank", "other_id", "cosine"
    )
