"""Materialised intermediate tables of known size, and bounded sampling. DataFrame API only."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.sizes import row_bytes
from reelwise.operators.joins import SaltedRows, estimate_hot_keys
from reelwise.session import BROADCAST_BYTES, BROADCAST_ROWS, JOIN_SLICE_ROWS
from reelwise.sources.scratch import written_copy

# Oversample by this factor, then truncate to the exact row limit.
OVERSAMPLING_FACTOR = 1.2
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialise `df` with `written_copy` and have Spark delete its shuffle files immediately.

    Otherwise they remain until the next garbage collection, and a job with several large steps
    needs enough disk space for all of their shuffle files at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, True)
    try:
        return written_copy(df)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


@dataclass(frozen=True)
class SizedTable:
    """A table materialised to shared storage and measured to decide whether it can be broadcast."""

    rows: DataFrame
    count: int
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        spark = df.sparkSession
        materialized = written_copy(df)
        count, size_bytes = materialized.agg(
            F.count("*"), F.sum(row_bytes(materialized))
        ).first()
        is_small = count <= BROADCAST_ROWS.get(spark) and (
            size_bytes or 0
        ) <= BROADCAST_BYTES.get(spark)
        return cls(materialized, count, is_small)

    def onto(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        skewed: bool = True,
    ) -> DataFrame:
        """Join `df` to this table with an inner, left, semi or anti join.

        Above the broadcast limits both sides are shuffled, and hot keys in `df` are detected and
        salted. Set `skewed=False` to skip that extra pass when each key has few rows.
        """
        on = [on] if isinstance(on, str) else list(on)
        if self.is_small or not skewed:
            return df.join(self._hinted(), on, how)
        hot_keys = SizedTable.of(
            estimate_hot_keys(df, lambda sample: sample.select(*on), JOIN_SLICE_ROWS)
        )
        return SaltedRows(df, on, hot_keys._hinted() if hot_keys.count else None).join(
            self.rows, how
        )

    def counted_in(self, df: DataFrame, key: str) -> DataFrame:
        """Return this table's rows whose `key` occurs in `df`, with its frequency as `count`.

        Counts are partially aggregated before the shuffle, so frequent keys cause no skew. If this
        table is small, a broadcast semi join filters out unmatched keys first.
        """
        filtered = self.onto(df, key, "semi") if self.is_small else df
        return self.onto(filtered.groupBy(key).count(), key, skewed=False)

    def _hinted(self) -> DataFrame:
        return self.rows.hint("broadcast" if self.is_small else "merge")


def uniform(*keys: Column | str, seed: int) -> Column:
    """Return a deterministic pseudo-random number in (0, 1), hashed from the keys and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2.0**52


def bounded_sample(
    df: DataFrame, key: str, total_rows: int, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most `max_rows` of the `total_rows` rows, selected and sorted by a hash of `key`."""
    sample_key = uniform(key, seed=seed)
    return (
        df.filter(sample_key * total_rows < OVERSAMPLING_FACTOR * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )
