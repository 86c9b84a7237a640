"""The rating matrix partitioned into user blocks, and the ALS steps that run locally on them.

Each block is one row of binary-packed arrays, read once per training iteration. A packed array
is transferred to NumPy in a single copy, whereas a list column is converted element by element.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import Batches, from_matrix, list_parent_indices, to_matrix
from reelwise.kernels.least_squares import (
    compute_gravity_moments,
    compute_list_moments,
    moments_length,
    solve_least_squares,
)
from reelwise.model import Settings
from reelwise.operators.regression import SOLUTION_COLUMNS, solve_moments_batch
from reelwise.sources.scratch import materialize

# Per user: id and number of cells. Per cell: movie index, rating count and rating sum.
BLOCK_DTYPES = {
    "user_ids": "<i8",
    "lengths": "<i8",
    "places": "<i4",
    "counts": "<f8",
    "totals": "<f8",
}
# All users in a block are solved together, so this bounds the memory used by their moments.
BLOCK_USERS = 10_000

UserBlock = dict[str, np.ndarray]


def user_blocks(partial_aggregates: DataFrame, movie_ids: pa.ChunkedArray) -> DataFrame:
    """Sum the output of `get_partial_cell_aggregates` into materialized user blocks.

    `movie_ids` must be sorted and contain every movie in the input. The input is partitioned by
    user into partitions of bounded size, so each task packs its whole partition in memory.
    """

    def pack_partition(batches: Batches) -> Batches:
        if not (non_empty_batches := list(filter(len, batches))):
            return
        rows = pa.concat_batches(non_empty_batches)
        user_ids = rows["user_id"].unique().sort()
        user_indices = (
            pc.index_in(rows["user_id"], user_ids).to_numpy().astype(np.int64)
        )
        movie_indices = pc.index_in(
            rows["movie_id"], movie_ids.combine_chunks()
        ).to_numpy()
        cell_keys, cell_indices = np.unique(
            user_indices * len(movie_ids) + movie_indices, return_inverse=True
        )
        user_indices, movie_indices = np.divmod(cell_keys, len(movie_ids))
        counts, totals = (
            np.bincount(cell_indices, rows[name])
            for name in ("rating_rows", "rating_sum")
        )
        per_user = (user_ids.to_numpy(), np.bincount(user_indices))
        per_cell = (movie_indices, counts, totals)
        for offset in range(0, len(user_ids), BLOCK_USERS):
            user_slice = slice(offset, offset + BLOCK_USERS)
            cell_slice = slice(
                *np.searchsorted(user_indices, [user_slice.start, user_slice.stop])
            )
            arrays = (
                *(array[user_slice] for array in per_user),
                *(array[cell_slice] for array in per_cell),
            )
            packed = {
                name: [array.astype(dtype).tobytes()]
                for array, (name, dtype) in zip(arrays, BLOCK_DTYPES.items())
            }
            yield pa.record_batch(packed)

    return materialize(
        partial_aggregates.mapInArrow(
            pack_partition, ", ".join(f"{name} binary" for name in BLOCK_DTYPES)
        )
    )


def solve_user_factors(
    blocks: DataFrame, movies: Broadcast, settings: Settings
) -> DataFrame:
    """Solve each user's least-squares factors, holding the broadcast movie factors fixed."""

    def solve_partition(batches: Batches) -> Batches:
        for block, rating_counts, user_vectors in _solve_blocks(
            batches, movies.value, settings
        ):
            columns = [
                block["user_ids"],
                rating_counts.astype(np.int64),
                from_matrix(user_vectors),
            ]
            yield pa.record_batch(columns, ["user_id", "rating_rows", "features"])

    return blocks.mapInArrow(
        solve_partition, "user_id long, rating_rows long, features array<double>"
    )


def solve_users_then_movies(
    blocks: DataFrame, movies: Broadcast, settings: Settings
) -> DataFrame:
    """Run one ALS iteration and return the updated movie factors.

    Shuffle size scales with the number of cores and movies, not the number of ratings.
    """
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    moments_width = moments_length(settings.rank)

    def aggregate_movie_moments(batches: Batches) -> Batches:
        moments = np.zeros((movies.value.num_rows, moments_width))
        for block, _, user_vectors in _solve_blocks(batches, movies.value, settings):
            _accumulate_movie_moments(moments, block, user_vectors)
            moments += compute_gravity_moments(user_vectors, settings.gravity)
        chunk_size = -(-len(moments) // num_cores)
        offsets = range(0, len(moments), chunk_size)
        chunks = [moments[offset : offset + chunk_size].tobytes() for offset in offsets]
        yield pa.record_batch({"first": offsets, "moments": chunks})

    def solve_chunk(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        partial_sums = (
            np.frombuffer(chunk.as_py())
            for batch in batches
            for chunk in batch["moments"]
        )
        moments = sum(partial_sums).reshape(-1, moments_width)
        movie_ids = (
            movies.value["movie_id"]
            .slice(key[0].as_py(), len(moments))
            .combine_chunks()
        )
        yield solve_moments_batch(
            "movie_id", movie_ids, moments, settings.rank, settings.reg
        )

    return (
        blocks.coalesce(2 * num_cores)
        .mapInArrow(aggregate_movie_moments, "first long, moments binary")
        .groupBy("first")
        .applyInArrow(solve_chunk, f"movie_id long, {SOLUTION_COLUMNS}")
    )


def _solve_blocks(
    batches: Batches, movies: pa.Table, settings: Settings
) -> Iterator[tuple[UserBlock, np.ndarray, np.ndarray]]:
    """Yield each unpacked block with its per-user rating counts and solved user vectors."""
    movie_vectors = to_matrix(movies["features"])
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in BLOCK_DTYPES.items()
        }
        cell_arrays = (block["places"], block["counts"], block["totals"])
        moments = compute_list_moments(movie_vectors, *cell_arrays, block["lengths"])
        moments += compute_gravity_moments(movie_vectors, settings.gravity)
        yield block, moments[:, 0], solve_least_squares(
            moments, settings.rank, settings.reg
        )


def _accumulate_movie_moments(
    moments: np.ndarray, block: UserBlock, user_vectors: np.ndarray
) -> None:
    # Downcast the indices because NumPy sorts integers of up to 16 bits in linear time.
    movie_order = np.argsort(
        block["places"].astype(np.min_scalar_type(len(moments))), kind="stable"
    )
    rater_counts = np.bincount(block["places"])
    rated_indices = np.flatnonzero(rater_counts)
    cell_arrays = (
        list_parent_indices(block["lengths"]),
        block["counts"],
        block["totals"],
    )
    moments[rated_indices] += compute_list_moments(
        user_vectors,
        *(array[movie_order] for array in cell_arrays),
        rater_counts[rated_indices],
    )
