"""The matrix factorization model and its training settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of recommendations per user, and number of the user's own top-rated movies to show.
DEFAULT_TOP_K = 5
HISTORY_LENGTH = 10


@dataclass(frozen=True)
class Settings:
    """Training settings; the defaults are the ones used in production.

    Training minimises the sum over ratings of (rating - x.y)^2 + reg * (|x|^2 + |y|^2), plus
    `gravity` times the sum of (x.y)^2 over all users and movies, rated or not.
    """

    rank: int = 10
    iterations: int = 10
    reg: float = 0.01
    gravity: float = 0.0
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.reg) <= 0:
            raise ValueError(f"rank, iterations and reg must be positive: {self}")
        if self.gravity < 0:
            raise ValueError(f"gravity must not be negative: {self}")


PRODUCTION_SETTINGS = Settings()


@dataclass(frozen=True)
class FactorModel:
    """One latent factor vector per user and per movie; their dot product is the predicted rating.

    `users` has columns user_id and features; `movies` has movie_id and features. Ids are unique and
    every vector has length `rank`. A trained model also has a rating_rows column in both tables.
    """

    users: DataFrame
    movies: DataFrame
    rank: int = PRODUCTION_SETTINGS.rank

    @property
    def user_vectors(self) -> DataFrame:
        return self.users.select("user_id", "features")

    @property
    def movie_vectors(self) -> DataFrame:
        return self.movies.select("movie_id", "features")

    def as_table(self) -> DataFrame:
        """Return the user and movie factors as one table of (side, id, rating_rows, features)."""
        return union_users_and_movies(self.users, self.movies).select(
            "side", "id", "rating_rows", "features"
        )


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie rows into one table keyed by (side, id); missing columns are null."""

    def with_side_and_id(df: DataFrame, side: str) -> DataFrame:
        id_col = f"{side}_id"
        return df.select(
            F.lit(side).alias("side"), F.col(id_col).alias("id"), "*"
        ).drop(id_col)

    return with_side_and_id(users, "user").unionByName(
        with_side_and_id(movies, "movie"), allowMissingColumns=True
    )
