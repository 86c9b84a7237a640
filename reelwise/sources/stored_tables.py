"""Parquet tables with appends and upserts that are safe to interrupt and rerun."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.sizes import estimate_row_weight
from reelwise.operators.joins import LookupTable
from reelwise.session import (
    TABLE_BUCKETS,
    create_small_dataframe,
    estimate_num_partitions,
)
from reelwise.sources.files import count_sequential_paths, exists, list_names
from reelwise.sources.versions import Version, Versions

# A bucket that spans more directories than this is compacted to keep reads fast.
COMPACT_AFTER = 16
# Consecutive days per event log bucket. Bucket ids wrap around after NUM_DAY_BUCKETS.
DAYS_PER_BUCKET = 7
NUM_DAY_BUCKETS = 1_024

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one partition per micro-batch, so replays are idempotent."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.parquet(self._batch_folder(batch_id), mode="overwrite")

    def batch_count(self) -> int:
        return count_sequential_paths(self.spark, self._batch_folder)

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("batch_id")

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


@dataclass(frozen=True)
class BucketedTable(ABC):
    """A table whose writes, lookups and compactions touch only the affected buckets.

    Each write creates a new directory partitioned by bucket. The committed version's `layout` lists
    each bucket's directories, oldest first: a base followed by its deltas.
    """

    spark: SparkSession
    path: str
    schema: str

    @property
    def versions(self) -> Versions:
        return Versions(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        layout = self._layout(self.versions.latest())
        return self._read(layout, layout["folders"])

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match `keys`, which must include the bucketing column.

        Only the keys' buckets are read. For a small key set, only matching rows are shuffled.
        A large key set is joined in tasks of bounded size.
        """
        layout = self._layout(self.versions.latest())
        key_lookup = LookupTable(keys)
        buckets = key_lookup.rows.select(
            self._bucket(layout["buckets"]).cast("string")
        ).distinct()

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            num_partitions = None
            if not key_lookup.is_small:
                (total_weight,) = rows.agg(
                    F.zeroifnull(F.sum(estimate_row_weight(rows)))
                ).first()
                num_partitions = estimate_num_partitions(
                    self.spark, total_weight + key_lookup.rows.count()
                )
            return key_lookup.onto(rows, keys.columns, "left_semi", num_partitions)

        return self._read(
            layout, (bucket for (bucket,) in buckets.collect()), filter_by_keys
        )

    @abstractmethod
    def _bucket_count(self) -> int:
        """Return the number of buckets for a new table, fixed until the table is replaced."""

    @abstractmethod
    def _bucket(self, buckets: int) -> Column:
        """Return an expression for each row's bucket id."""

    @abstractmethod
    def _combine(self, base: DataFrame, deltas: DataFrame) -> DataFrame:
        """Merge each bucket's base (oldest directory) with its deltas to get the current rows."""

    def _layout(self, version: Version | None) -> dict[str, Any]:
        empty_layout = {"buckets": self._bucket_count(), "folders": {}}
        return version.facts["layout"] if version else empty_layout

    def _add(
        self, rows: DataFrame, facts: dict[str, Any], afresh: bool = False
    ) -> None:
        """Write a new directory and commit it together with any bucket compaction it triggers."""
        previous_version = self.versions.latest()
        base_version = None if afresh else previous_version
        layout = self._layout(base_version)
        bucket_dirs = layout["folders"]
        dir_name, buckets = self._write(
            rows, layout, previous_version.number if previous_version else 0
        )
        bucket_dirs |= {
            bucket: [*bucket_dirs.get(bucket, []), dir_name] for bucket in buckets
        }
        if to_compact := [
            bucket for bucket in buckets if len(bucket_dirs[bucket]) > COMPACT_AFTER
        ]:
            dir_name, non_empty = self._write(
                self._read(layout, to_compact), layout, previous_version.number
            )
            bucket_dirs |= {
                bucket: [dir_name] if bucket in non_empty else []
                for bucket in to_compact
            }
        active_dirs = sorted(
            {
                self.versions.folder(name)
                for names in bucket_dirs.values()
                for name in names
            }
        )
        facts = (
            (base_version.facts if base_version else {}) | facts | {"layout": layout}
        )
        self.versions.commit(previous_version, active_dirs, **facts)

    def _write(
        self, rows: DataFrame, layout: dict[str, Any], turn: int
    ) -> tuple[str, list[str]]:
        """Write a new directory with sequence number `turn`; return its name and written buckets."""
        output_dir = self.versions.new_folder()
        rows = rows.withColumns(
            {"turn": F.lit(turn), "bucket": self._bucket(layout["buckets"])}
        )
        if layout["buckets"] > 1:
            # Rebalance so a small bucket becomes one file while a large one is written in parallel.
            rows = rows.hint("rebalance", "bucket")
        rows.write.partitionBy("bucket").parquet(output_dir)
        buckets = [
            name.removeprefix("bucket=") for name in list_names(self.spark, output_dir)
        ]
        return output_dir.rpartition("/")[2], buckets

    def _read(
        self,
        layout: dict[str, Any],
        buckets: Iterable[str],
        row_filter: RowFilter = lambda rows: rows,
    ) -> DataFrame:
        base_paths, delta_paths = [], []
        for bucket in buckets:
            for i, name in enumerate(layout["folders"].get(bucket, [])):
                (delta_paths if i else base_paths).append(
                    f"{self.versions.folder(name)}/bucket={bucket}"
                )
        empty_df = create_small_dataframe(self.spark, [], self.schema)
        if not base_paths:
            return empty_df
        reader = self.spark.read.schema(f"{self.schema}, turn int, deleted boolean")
        rows = row_filter(reader.parquet(*base_paths))
        if delta_paths:
            rows = self._combine(rows, row_filter(reader.parquet(*delta_paths)))
        return rows.filter("deleted IS NULL").select(*empty_df.columns)


@dataclass(frozen=True)
class KeyedTable(BucketedTable):
    """A merge-on-read table where an upsert replaces all rows for its keys. Keys must be non-null.

    An upsert writes only its own rows; reads take each key from the latest directory containing it.
    Rows are bucketed by the first key column. A table marked `small` has a single bucket.
    """

    key: tuple[str, ...]
    small: bool = False

    def replace(self, rows: DataFrame, **facts: Any) -> None:
        """Overwrite the table with `rows`."""
        self._add(rows, facts, afresh=True)

    def upsert(
        self, rows: DataFrame, deleted_keys: DataFrame | None = None, **facts: Any
    ) -> None:
        """Upsert `rows` and delete `deleted_keys` in a single commit.

        A key in both is upserted. `facts` is table metadata that persists until overwritten.
        """
        if deleted_keys is not None:
            tombstones = deleted_keys.withColumn("deleted", F.lit(True))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._add(rows, facts)

    def _bucket_count(self) -> int:
        return 1 if self.small else TABLE_BUCKETS.get(self.spark)

    def _bucket(self, buckets: int) -> Column:
        # Cast to string so an id hashes the same regardless of its integer type.
        return F.pmod(F.xxhash64(F.col(self.key[0]).cast("string")), F.lit(buckets))

    def _combine(self, base: DataFrame, deltas: DataFrame) -> DataFrame:
        unchanged = base.join(deltas.select(*self.key), list(self.key), "left_anti")
        recency_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("turn"))
        )
        return (
            deltas.withColumn("age", recency_rank)
            .filter("age = 1")
            .drop("age")
            .unionByName(unchanged)
        )


@dataclass(frozen=True)
class DailyEventLog(BucketedTable):
    """An append-only event table, bucketed by event time in the epoch `day` column."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been committed."""
        latest_version = self.versions.latest()
        if latest_version is None or latest_version.facts["batch_id"] < batch_id:
            self._add(rows, {"batch_id": batch_id})

    def _bucket_count(self) -> int:
        return NUM_DAY_BUCKETS

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.floor(F.col("day") / DAYS_PER_BUCKET), F.lit(buckets))

    def _combine(self, base: DataFrame, deltas: DataFrame) -> DataFrame:
        return base.unionByName(deltas)
