"""Skew-aware repartitioning by key that keeps partition sizes bounded as the table grows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.session import TASK_ROWS, estimate_num_partitions

# Approximate number of rows sampled per task when estimating partition sizes.
SAMPLES_PER_TASK = 200
# A key is hot if its rows would fill more than this fraction of a task.
HOT_KEY_FRACTION = 0.25


def repartition_by_key(
    df: DataFrame,
    key: str,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    fan_out: int = 1,
) -> DataFrame:
    """Repartition `df` by the non-null column `key`, with about `TASK_ROWS` rows per partition.

    Subsequent aggregations and windows on the key need no further shuffle. Rows with hot keys first
    go through `pre_aggregate`, which must reduce them to a few rows without changing the caller's
    result. Sampling therefore affects only how work is distributed. `df` is scanned up to three
    times.

    If the caller expands each row into `fan_out` rows, the partition count scales by that factor.
    """
    spark = df.sparkSession
    rows_per_task = TASK_ROWS.get(spark)
    sample_fraction = min(1.0, SAMPLES_PER_TASK / rows_per_task)
    sample = df.select(key).sample(sample_fraction, seed=0)
    estimated_counts = sample.groupBy(key).agg(
        (F.count("*") / sample_fraction).alias("size")
    )
    hot_key_expr = F.when(F.col("size") > rows_per_task * HOT_KEY_FRACTION, F.col(key))
    estimated_rows, hot_keys = estimated_counts.agg(
        F.zeroifnull(F.sum("size")), F.collect_list(hot_key_expr)
    ).first()
    if hot_keys:
        is_hot = F.col(key).isin(hot_keys)
        df = df.filter(~is_hot).unionByName(pre_aggregate(df.filter(is_hot)))
    return df.repartition(estimate_num_partitions(spark, estimated_rows * fan_out), key)
