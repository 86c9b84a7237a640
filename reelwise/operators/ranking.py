"""Top-k selection, ranked arrays and global running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.joins import join_lookup
from reelwise.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Spark limits every group to `k` rows per task before the shuffle, so skewed groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= k
    )


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows with a 1-based `rank`. Only those are ranked in a single task."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def preview(df: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows, sorted by all columns so that the preview is deterministic."""
    return df.orderBy(*df.columns).limit(n)


def collect_in_rank_order(
    value: Column | str, ties: SortOrder = (), where: Column | None = None
) -> Column:
    """Aggregate a small group into an array of `value`, ordered by `rank` and then `ties`."""
    value = F.col(value) if isinstance(value, str) else value
    entry = F.struct("rank", *ties, value.alias("value"))
    filtered_entry = entry if where is None else F.when(where, entry)
    return F.sort_array(F.collect_list(filtered_entry)).getField("value")


def explode_with_rank(df: DataFrame, array_col: str) -> DataFrame:
    """Explode `array_col` into one row per struct, with a 1-based `rank`."""
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(*other_cols, F.posexplode(array_col).alias("place", "entry"))
    return exploded.select(*other_cols, (F.col("place") + 1).alias("rank"), "entry.*")


def with_running_totals(
    df: DataFrame, order_by: SortOrder, measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's running total as NAME and its grand total as NAME_total.

    `order_by` must have no ties. The data is range-partitioned and summed in parallel; only one
    row per partition goes through the global window that computes the partition offsets.
    """
    # Checkpoint to fix the range boundaries, which Spark determines by sampling.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    subtotals = partitioned.groupBy("range").agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    global_window = Window.partitionBy()
    offsets = subtotals.select(
        "range",
        *(
            (F.sum(name).over(global_window.orderBy("range")) - F.col(name)).alias(name)
            for name in measures
        ),
        *(F.sum(name).over(global_window).alias(f"{name}_total") for name in measures),
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(expr).over(cumulative_window)
        for name, expr in measures.items()
    }
    return (
        join_lookup(partitioned, offsets, ["range"])
        .withColumns(running_totals)
        .drop("range")
    )
