import time
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from reelwise.operators.joins import SaltedRows, collect_if_small, join_lookup
from reelwise.operators.ranking import (
    preview,
    top_k_per_group,
    top_n,
    with_running_totals,
)
from reelwise.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    JOIN_SLICE_ROWS,
    run_concurrently,
)
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 END AS key"
    return spark.range(3000).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(120).selectExpr("id % 60 AS key", "id AS label")


def test_collect_if_small_enforces_row_and_byte_limits(spark, configure):
    configure(BROADCAST_ROWS.setting, 10)
    configure(BROADCAST_BYTES.setting, 1000)
    assert collect_if_small(spark.range(10)).num_rows == 10
    assert collect_if_small(spark.range(11)) is None
    assert collect_if_small(spark.range(2).select(F.repeat(F.lit("x"), 600))) is None


@pytest.mark.parametrize(
    "value", ["repeat('x', 900)", "array(struct(id, repeat('x', 900)))", "id"]
)
def test_oversized_table_is_not_collected_to_driver(
    spark, configure, monkeypatch, value
):
    configure(BROADCAST_BYTES.setting, 4_000)
    oversized_df = spark.range(100 if "x" in value else 10_000).selectExpr(
        f"{value} AS v"
    )
    collected_tables = []
    original_to_arrow = type(oversized_df).toArrow

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(oversized_df), "toArrow", to_arrow_spy)
    assert collect_if_small(oversized_df) is None
    assert collected_tables and sum(table.nbytes for table in collected_tables) < 4_100


def test_first_failure_cancels_concurrent_actions(spark):
    def fail():
        time.sleep(0.3)
        raise InterruptedError

    def run_long_job(delay):
        time.sleep(delay)
        return (
            spark.range(10**14, numPartitions=2).select(F.max(F.xxhash64("id"))).first()
        )

    def run_delayed_nested_job():
        return run_concurrently(spark, lambda: run_long_job(1))

    with pytest.raises(InterruptedError):
        run_concurrently(spark, lambda: run_long_job(0), run_delayed_nested_job, fail)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(how, skewed, lookup, either_plan):
    assert_same_rows(
        join_lookup(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salting_spreads_hot_and_null_keys_across_partitions(skewed, lookup, configure):
    configure(JOIN_SLICE_ROWS.setting, 20)
    joined_df = SaltedRows.of(skewed, ["key"]).join(lookup, "left")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salting_spreads_duplicate_rows_across_partitions(spark, lookup, configure):
    configure(JOIN_SLICE_ROWS.setting, 20)
    duplicates_df = spark.range(0, 2000, numPartitions=40).selectExpr(
        "id div 2000 AS key"
    )
    joined_df = SaltedRows.of(duplicates_df, ["key"]).join(lookup)
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 4000 / 3


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_k_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert_same_rows(top_df.filter("key IS NULL"), [(None, 1, 2999), (None, 2, 2996)])
    pre_shuffle_plan = get_executed_plan(top_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_n_avoids_global_sort(skewed):
    top_df = top_n(skewed, [F.desc("id")], 2)
    assert top_df.collect() == [(1, None, 2999), (2, 98, 2998)]
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)
    assert preview(skewed, 2).collect() == [(None, 2), (None, 5)]


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(500).selectExpr("id", "id % 3 AS size")
    totals_df = with_running_totals(
        df, [F.desc("size"), "id"], {"n": F.lit(1), "sum": F.col("size")}
    )
    ids = sorted(range(500), key=lambda row_id: (-(row_id % 3), row_id))
    running_sums = list(accumulate(row_id % 3 for row_id in ids))
    assert_same_rows(
        totals_df.select("id", "n", "sum", "sum_total"),
        [
            (row_id, n + 1, running_sums[n], running_sums[-1])
            for n, row_id in enumerate(ids)
        ],
    )
