"""Skew-resistant joins for data where one key holds a large share of the rows.

Whether a table can be broadcast is decided by measuring its rows, not from a size estimate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.sizes import SLOT_BYTES, has_fixed_width, row_bytes
from reelwise.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    JOIN_SLICE_ROWS,
    ConfigurableLimit,
    get_shuffle_partitions,
)
from reelwise.sources.scratch import materialize

# Hot key sizes are estimated from a sample with about this many rows per slice (salt bucket).
SAMPLES_PER_SLICE = 50
STREAM_SLICES = 32


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect `df` as an Arrow table if it is within the broadcast limits, else return None.

    The limits also bound how much is fetched. Variable-width rows are measured on the executors,
    and a row that exceeds its share of the byte limit sends only its size until the total is known.
    """
    spark = df.sparkSession
    max_rows = BROADCAST_ROWS.get(spark)
    max_bytes = BROADCAST_BYTES.get(spark)
    if has_fixed_width(df.schema):
        max_rows = min(max_rows, max_bytes // (SLOT_BYTES * len(df.columns)))
        table = df.limit(max_rows + 1).toArrow()
        return table if table.num_rows <= max_rows else None
    row_size = row_bytes(df)
    max_row_bytes = max_bytes // (max_rows + 1)
    masked_cols = (
        F.when(row_size <= max_row_bytes, df[name]).alias(name) for name in df.columns
    )
    table = (
        df.select(row_size.alias("row_bytes"), *masked_cols)
        .limit(max_rows + 1)
        .toArrow()
    )
    row_sizes = table.column(0).to_numpy()
    if len(row_sizes) > max_rows or row_sizes.sum() > max_bytes:
        return None
    return (
        table.remove_column(0) if (row_sizes <= max_row_bytes).all() else df.toArrow()
    )


class LookupTable:
    """A lookup table that uses a broadcast join if it is small enough, else a salted join."""

    def __init__(self, lookup_df: DataFrame):
        collected = collect_if_small(lookup_df)
        self.is_small = collected is not None
        self.rows = (
            _create_local_dataframe(collected, lookup_df)
            if self.is_small
            else materialize(lookup_df)
        )

    def onto(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Inner, left, semi or anti join `df` with the table; any shuffle uses `num_partitions`."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(on), how)
        if df.isStreaming:
            # A stream's hot keys cannot be known in advance, so every key is salted.
            num_slices = F.lit(STREAM_SLICES)
            sides = (side.withColumn("slices", num_slices) for side in (df, self.rows))
            return _salted_join(*sides, on, how, num_partitions)
        return SaltedRows.of(df, on).join(self.rows, how, num_partitions)


def _create_local_dataframe(table: pa.Table, template_df: DataFrame) -> DataFrame:
    return template_df.sparkSession.createDataFrame(table, template_df.schema)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with a single-use `LookupTable`."""
    return LookupTable(lookup_df).onto(df, on, how)


def estimate_hot_keys(
    df: DataFrame,
    select_keys: Callable[[DataFrame], DataFrame],
    slice_limit: ConfigurableLimit,
) -> DataFrame:
    """Estimate which keys have more than `slice_limit` rows, and how many `slices` each needs.

    The estimate only affects how work is distributed, never the results.
    """
    max_rows = slice_limit.get(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_SLICE / max_rows)
    sampled_keys = select_keys(df.sample(fraction, seed=0))
    num_slices = F.ceil(F.count("*") / (max_rows * fraction)).alias("slices")
    return (
        sampled_keys.groupBy(sampled_keys.columns).agg(num_slices).filter("slices > 1")
    )


def find_hot_keys(
    df: DataFrame,
    select_keys: Callable[[DataFrame], DataFrame],
    slice_limit: ConfigurableLimit,
) -> DataFrame | None:
    """Return the `estimate_hot_keys` result, broadcast or materialized, or None if it is empty."""
    hot_keys = estimate_hot_keys(df, select_keys, slice_limit)
    table = collect_if_small(hot_keys)
    if table is None:
        return materialize(hot_keys)
    return (
        F.broadcast(_create_local_dataframe(table, hot_keys))
        if table.num_rows
        else None
    )


@dataclass(frozen=True)
class SaltedRows:
    """A DataFrame and its hot join keys, prepared for a salted join.

    A hot key is split into slices by a hash of the row and its source partition id. This separates
    even exact duplicates and is deterministic across task retries. On the other side of the join,
    only the rows with hot keys are replicated per slice.
    """

    rows: DataFrame
    on: list[str]
    hot_keys: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        on: Sequence[str],
        slice_limit: ConfigurableLimit = JOIN_SLICE_ROWS,
    ) -> Self:
        return cls(
            df,
            list(on),
            find_hot_keys(df, lambda sample: sample.select(*on), slice_limit),
        )

    def join(
        self, right: DataFrame, how: str = "inner", num_partitions: int | None = None
    ) -> DataFrame:
        """Inner, left, semi or anti join these rows with `right`.

        `num_partitions` overrides the configured number of shuffle partitions.
        """
        left = self.rows
        if self.hot_keys is not None:
            sides = (
                side.join(self.hot_keys, self.on, "left") for side in (left, right)
            )
            return _salted_join(*sides, self.on, how, num_partitions)
        if num_partitions:
            left, right = (
                side.repartition(num_partitions, *self.on) for side in (left, right)
            )
        return left.join(right.hint("merge"), self.on, how)

    def meet(self, other: Self) -> DataFrame:
        """Inner join with `other` when both sides may be skewed.

        Replicating one side to every slice would make the shuffle quadratic in a key's row count.
        Instead, both sides are split into buckets and each pair of buckets is joined in one tile of
        a grid. A key gets about as many tiles as slices, capped at the number of shuffle
        partitions, which bounds the replication factor.
        """
        if self.hot_keys is None or other.hot_keys is None:
            return self.join(other.rows)
        num_partitions = get_shuffle_partitions(self.rows.sparkSession)
        tile_key = [*self.on, "down", "across"]
        other_hot_keys = other.hot_keys.withColumnRenamed("slices", "other_slices")

        def count_tiles(slices_col: str) -> Column:
            return F.least(F.coalesce(slices_col, F.lit(1)), F.lit(num_partitions))

        grid_width = F.floor(F.sqrt(count_tiles("other_slices")))
        grid_shape = {
            "down": F.ceil(count_tiles("slices") / grid_width),
            "across": grid_width,
        }

        def assign_tiles(
            df: DataFrame, split_axis: str, replica_axis: str
        ) -> DataFrame:
            with_slices = df.join(self.hot_keys, self.on, "left").join(
                other_hot_keys, self.on, "left"
            )
            bucket = F.pmod(
                F.xxhash64(*df.columns, F.spark_partition_id()), grid_shape[split_axis]
            )
            all_buckets = F.explode(F.sequence(F.lit(0), grid_shape[replica_axis] - 1))
            tiled = with_slices.withColumn(split_axis, bucket).withColumn(
                replica_axis, all_buckets
            )
            return tiled.drop("slices", "other_slices").repartition(
                num_partitions, *tile_key
            )

        left = assign_tiles(self.rows, "down", "across")
        right = assign_tiles(other.rows, "across", "down")
        return left.join(right.hint("merge"), tile_key).drop(*grid_shape)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    num_partitions: int | None,
) -> DataFrame:
    """Salt `left`, replicate `right` for each salt, and join them.

    Both sides need a `slices` column with the key's number of salts, where null means one.
    """
    num_partitions = num_partitions or get_shuffle_partitions(left.sparkSession)
    num_slices = F.coalesce("slices", F.lit(1)).cast("long")
    # Null keys never match, so their rows can be spread across all partitions.
    has_null_key = reduce(or_, (F.col(name).isNull() for name in on))
    row_hash = F.xxhash64(*left.columns, F.spark_partition_id())
    salt = F.pmod(row_hash, F.when(has_null_key, num_partitions).otherwise(num_slices))
    all_salts = F.explode(F.sequence(F.lit(0), num_slices - 1))
    salted, replicated = (
        side.withColumn("salt", salt_expr)
        .drop("slices")
        .repartition(num_partitions, *on, "salt")
        for side, salt_expr in ((left, salt), (right, all_salts))
    )
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")
