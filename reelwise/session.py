"""Spark session configuration, size thresholds for query planning, and parallelism helpers."""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with users and requests, so it is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden in the Spark config."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# A table is broadcast only if it is within both of these limits.
BROADCAST_ROWS = ConfigurableLimit("spark.reelwise.broadcastRows", 250_000)
BROADCAST_BYTES = ConfigurableLimit("spark.reelwise.broadcastBytes", 128 * 2**20)
# A join key with more rows than this is treated as skewed and split across tasks.
JOIN_SLICE_ROWS = ConfigurableLimit("spark.reelwise.joinSliceRows", 1_000_000)
# Skew threshold for many-to-many joins, whose cost is quadratic in the rows per key.
PAIR_SLICE_ROWS = ConfigurableLimit("spark.reelwise.pairSliceRows", 1_000)
# Target number of rows per task when sorting or aggregating a large table.
TASK_ROWS = ConfigurableLimit("spark.reelwise.taskRows", 1_000_000)
# Number of buckets in a new per-user table. Each bucket is read and compacted independently.
TABLE_BUCKETS = ConfigurableLimit("spark.reelwise.tableBuckets", 16)

# Polling interval for cancelling jobs that the remaining actions start after one has failed.
CANCEL_INTERVAL_SECONDS = 0.02


def build_session(
    app_name: str = "reelwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with `SESSION_SETTINGS`, which only `settings` can override."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing it to `repartition` stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, num_rows: float) -> int:
    """Return a partition count that uses all cores and caps tasks at about `TASK_ROWS` rows."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / TASK_ROWS.get(spark)),
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if there are fewer input files than cores, to parallelize heavy work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if 0 < len(df.inputFiles()) < num_cores else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so reads need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The first failure cancels the other actions' Spark jobs, including any they start later. The
    exception is re-raised once all actions have stopped.
    """
    sc = spark.sparkContext
    job_tag = f"together-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
            for action in actions
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        while pending:
            sc.cancelJobsWithTag(job_tag)
            pending = wait(pending, CANCEL_INTERVAL_SECONDS).not_done
    for future in futures:
        if future in done and future.exception():
            raise future.exception()
    return [future.result() for future in futures]
