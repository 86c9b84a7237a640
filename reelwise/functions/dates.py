"""UTC date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to whole UTC days since the epoch."""
    return F.floor(seconds / SECONDS_PER_DAY)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the supported date range."""
    return F.date_from_unix_date(to_epoch_day(seconds).try_cast("int"))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timezone-naive UTC timestamp to whole epoch seconds."""
    midnight = F.unix_date(timestamp.cast("date")).cast("long") * SECONDS_PER_DAY
    return (
        midnight
        + F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def is_late(load_date: Column, rated_at: Column, max_delay_days: int) -> Column:
    """Check whether a row was loaded more than `max_delay_days` days after its UTC rating date."""
    return (
        rated_at
        < (F.unix_date(load_date).cast("long") - max_delay_days) * SECONDS_PER_DAY
    )
