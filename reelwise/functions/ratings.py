"""Predicates on rating rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings range from 0.5 to 5.0 in steps of 0.5; a rating of 4.0 or higher counts as a like.
RATING_SCALE = [step / 2 for step in range(1, 11)]
MIN_LIKED_RATING = 4.0


def has_ids() -> Column:
    """Check whether both user_id and movie_id are non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def has_finite_rating() -> Column:
    """Check whether the rating is finite. NaN is excluded because Spark orders it above infinity."""
    rating = F.col("rating")
    return rating.isNotNull() & (rating > float("-inf")) & (rating < float("inf"))


def is_off_scale() -> Column:
    """Check whether the rating is finite but not in `RATING_SCALE`."""
    return has_finite_rating() & ~F.col("rating").isin(RATING_SCALE)


def is_liked() -> Column:
    """Check whether the rating is finite and at least `MIN_LIKED_RATING`."""
    return has_finite_rating() & (F.col("rating") >= MIN_LIKED_RATING)
