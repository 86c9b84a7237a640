"""Blocked cross join against all movies, without materializing a row per pair.

Pairs exist only inside a task, as a matrix product between a batch of rows and a block of movies.
They are reduced to top-k lists, counts or packed scores before the task emits them.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.kernels.arrays import Batches
from reelwise.operators.joins import collect_if_small
from reelwise.session import BROADCAST_ROWS
from reelwise.sources.scratch import materialize

# Target number of rows cogrouped with each block when the movies cannot be broadcast.
TILE_ROWS = 100_000

# A kernel receives a task's non-empty batches and one non-empty block, sorted by movie_id.
Kernel = Callable[[Batches, pa.Table], Batches]


class MovieBlocks:
    """A per-movie table, partitioned into blocks that each fit in a task.

    Within the broadcast limits it is broadcast as a single block, and the other side is not
    shuffled. Otherwise, blocks are cogrouped with tiles of the other side in a shuffle.
    """

    def __init__(self, movies: DataFrame):
        spark = movies.sparkSession
        table = collect_if_small(movies)
        self.is_whole = table is not None
        if self.is_whole:
            self.movies = movies
            self.size = table.num_rows
            self.count = 1
            self._whole = spark.sparkContext.broadcast(table.sort_by("movie_id"))
        else:
            self.movies = materialize(movies)
            self.size = self.movies.count()
            self.count = max(2, -(-self.size // BROADCAST_ROWS.get(spark)))

    def ids(self) -> DataFrame:
        """Return one row per block with its sorted movie `ids`."""
        ids = F.sort_array(F.collect_list("movie_id")).alias("ids")
        return (
            self.movies.groupBy(_hash_partition_id("movie_id", self.count))
            .agg(ids)
            .select("ids")
        )

    def meet(
        self,
        df: DataFrame,
        key: str,
        kernel: Kernel,
        schema: str,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Apply `kernel` so that each row of `df` is paired with each block exactly once.

        Rows with the same `key` that are co-located in the input stay co-located in the kernel.
        """
        if not self.is_whole:
            return self._meet_in_tiles(materialize(df), key, kernel, schema, tile_rows)
        broadcast_block = self._whole

        def apply_to_partition(batches: Batches) -> Batches:
            if broadcast_block.value.num_rows:
                yield from kernel(
                    (batch for batch in batches if batch.num_rows),
                    broadcast_block.value,
                )

        return df.mapInArrow(apply_to_partition, schema)

    def _meet_in_tiles(
        self, df: DataFrame, key: str, kernel: Kernel, schema: str, tile_rows: int
    ) -> DataFrame:
        num_tiles = max(1, -(-df.count() // tile_rows))
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        group_cols = ["tile_no", "block_no"]

        def apply_to_cogroup(tile: pa.Table, block: pa.Table) -> pa.Table:
            if not tile.num_rows or not block.num_rows:
                return arrow_schema.empty_table()
            batches = iter(tile.drop_columns(group_cols).combine_chunks().to_batches())
            results = list(
                kernel(batches, block.drop_columns(group_cols).sort_by("movie_id"))
            )
            if not results:
                return arrow_schema.empty_table()
            return pa.Table.from_batches(results).cast(arrow_schema)

        tiles = df.withColumn("tile_no", _hash_partition_id(key, num_tiles))
        tiles = tiles.withColumn("block_no", _explode_partition_ids(self.count))
        blocks = self.movies.withColumn(
            "block_no", _hash_partition_id("movie_id", self.count)
        )
        blocks = blocks.withColumn("tile_no", _explode_partition_ids(num_tiles))
        cogrouped = tiles.groupBy(*group_cols).cogroup(blocks.groupBy(*group_cols))
        return cogrouped.applyInArrow(apply_to_cogroup, schema)


def _hash_partition_id(key: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
