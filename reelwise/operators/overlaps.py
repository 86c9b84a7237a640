"""Jaccard similarity between movies, based on their audiences or tags.

A *basket* holds the movies of one user or tag, and two movies co-occur in each basket that holds
both. A self-join would emit every pair in every basket. Instead, each task counts co-occurrences
in its own baskets and emits one packed stripe of counts per movie (Lin and Dyer, 2010). This keeps
popular movies from becoming hot keys. Very large baskets are split across tasks beforehand.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import (
    Batches,
    lookup_sorted,
    list_parent_indices,
    coalesce_batches,
    spans,
    list_offsets,
    to_ragged,
)
from reelwise.model import DEFAULT_TOP_K
from reelwise.operators.blocks import MovieBlocks
from reelwise.operators.ranking import top_k_per_group
from reelwise.session import get_shuffle_partitions

# Batch sizes for counting baskets and for returning stripes to Spark.
BASKETS_PER_CHUNK = 200_000
STRIPES_PER_BATCH = 200
# A basket with more pairs than this is split into chunks.
MAX_PAIRS_PER_CHUNK = 10_000_000


def top_k_by_jaccard(baskets: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each movie's top `k` neighbours as (movie_id, rank, other_id, shared, jaccard).

    In each basket, `sources` lists the movies that need neighbours and `targets` lists the
    candidate neighbours. The baskets are read several times, so they should be materialized.
    """

    def find_neighbours(batches: Batches, block: pa.Table) -> Batches:
        yield from coalesce_batches(_reduce_stripes_to_top_k(batches, block, k), 10_000)

    target_counts = (
        baskets.select(F.explode("targets").alias("movie_id"))
        .groupBy("movie_id")
        .count()
    )
    stripes = _split_large_baskets(baskets).mapInArrow(
        _build_cooccurrence_stripes,
        "movie_id long, size long, others binary, shared binary",
    )
    candidates = MovieBlocks(target_counts).meet(
        stripes.repartition("movie_id").sortWithinPartitions("movie_id"),
        "movie_id",
        find_neighbours,
        "movie_id long, other_id long, shared long, jaccard double",
        tile_rows=STRIPES_PER_BATCH,
    )
    return top_k_per_group(candidates, ["movie_id"], [F.desc("jaccard"), "other_id"], k)


def _split_large_baskets(baskets: DataFrame) -> DataFrame:
    """Split the sources of each large basket across partitions, without shuffling other baskets."""
    chunk_size = F.ceil(MAX_PAIRS_PER_CHUNK / (F.size("targets") + 1)).cast("int")
    is_large = F.size("sources") > chunk_size
    chunks = (
        baskets.filter(is_large)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("sources"), chunk_size))
        )
        .select(F.slice("sources", "first", chunk_size).alias("sources"), "targets")
        .repartition(get_shuffle_partitions(baskets.sparkSession), "sources")
    )
    return baskets.filter(~is_large).select("sources", "targets").union(chunks)


def _build_cooccurrence_stripes(batches: Batches) -> Batches:
    """Yield one stripe per chunk and source movie: basket count, target ids and their counts."""
    for chunk in coalesce_batches(batches, BASKETS_PER_CHUNK):
        sources, source_lengths = to_ragged(chunk["sources"])
        targets, target_lengths = to_ragged(chunk["targets"])
        movie_ids, basket_counts = np.unique(sources, return_counts=True)
        baskets_by_movie = np.split(
            list_parent_indices(source_lengths)[np.argsort(sources)],
            list_offsets(basket_counts)[1:],
        )
        other_ids, codes = np.unique(targets, return_inverse=True)
        codes = codes.astype(np.min_scalar_type(len(other_ids)))
        offsets = list_offsets(target_lengths)
        for start in range(0, len(movie_ids), STRIPES_PER_BATCH):
            batch_slice = slice(start, start + STRIPES_PER_BATCH)
            stripes = {
                "movie_id": movie_ids[batch_slice],
                "size": basket_counts[batch_slice],
                "others": [],
                "shared": [],
            }
            for basket_indices in baskets_by_movie[batch_slice]:
                counts = np.bincount(
                    codes.take(
                        spans(offsets[basket_indices], target_lengths[basket_indices])
                    )
                )
                nonzero_indices = np.flatnonzero(counts)
                stripes["others"].append(other_ids[nonzero_indices].tobytes())
                stripes["shared"].append(
                    counts[nonzero_indices].astype(np.int32).tobytes()
                )
            yield pa.record_batch(stripes)


def _reduce_stripes_to_top_k(batches: Batches, block: pa.Table, k: int) -> Batches:
    """Sum each movie's stripes incrementally and yield its `k` most similar movies in the block."""
    other_ids = block["movie_id"].to_numpy()
    other_sizes = block["count"].to_numpy()
    rows = (row for batch in batches for row in batch.sort_by("movie_id").to_pylist())
    for movie_id, stripes in groupby(rows, lambda row: row["movie_id"]):
        size = 0
        intersection = np.zeros(len(other_ids), np.int64)
        for stripe in stripes:
            in_block, indices = lookup_sorted(
                other_ids, np.frombuffer(stripe["others"], np.int64)
            )
            intersection[indices] += np.frombuffer(stripe["shared"], np.int32)[in_block]
            size += stripe["size"]
        intersection[other_ids == movie_id] = 0
        jaccard = intersection / (size + other_sizes - intersection)
        threshold = np.partition(jaccard, -min(k, len(jaccard)))[-min(k, len(jaccard))]
        top_indices = np.flatnonzero((jaccard >= threshold) & (intersection > 0))
        top_indices = top_indices[np.argsort(-jaccard[top_indices], kind="stable")[:k]]
        yield pa.record_batch(
            [
                np.full(len(top_indices), movie_id),
                other_ids[top_indices],
                intersection[top_indices],
                jaccard[top_indices],
            ],
            ["movie_id", "other_id", "shared", "jaccard"],
        )
