"""Approximate nearest neighbour search by inner product, using multiprobe p-stable hashing.

The buckets of all hash tables are partitioned into shards. A query is sent once to each shard that
holds buckets it probes and is scored exactly against their vectors; the per-shard top-k lists are
then merged. Skewed shards are split into tiles on both sides, so no bucket is ever truncated.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import (
    Batches,
    from_ragged,
    list_parent_indices,
    list_offsets,
    to_matrix,
    to_ragged,
)
from reelwise.kernels.top_scores import DOT_PRODUCT_TOLERANCE, first_per_group
from reelwise.llm.embeddings import Embeddings
from reelwise.llm.frames import SizedTable
from reelwise.llm.stable_hashing import HashTables, lift_queries, lift_stored
from reelwise.operators.ranking import top_k_per_group
from reelwise.session import get_shuffle_partitions
from reelwise.sources.scratch import written_copy

MAX_HASH_FUNCTIONS = 24
# Limits the hash functions per table: assuming each halves the rows, buckets stay about this large.
MIN_BUCKET_SIZE = 16
ROUTING_BATCH_SIZE = 2_048
SCORING_BATCH_SIZE = 2**19
RERANK_BATCH_SIZE = 2**13
TILE_KEY = ["shard", "stored_block", "query_block"]
CANDIDATES_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
RANKED_COLUMN_TYPES = {
    "query_id": "long",
    "rank": "int",
    "vec_id": "long",
    "score": "double",
}


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of a table's valid vectors, with hash tables tuned for `k`-nearest-neighbour search.

    Vectors that `Embeddings` rejects are excluded from both the index and the queries. Rows are
    deduplicated by vec_id, keeping one vector per id.
    """

    stored: Embeddings
    hashing: HashTables
    k: int
    tile_values: int

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        k: int,
        target_recall: float = 0.97,
        tables: int = 12,
        max_tuning_queries: int = 200,
        tile_values: int = 2**20,
        seed: int = 0,
    ) -> Self:
        """Index every valid row. Each side of a tile holds about `tile_values` vector components.

        The slot width and the numbers of hash functions and probes are tuned by measuring recall
        against brute force over all rows, using a hash sample of at most `max_tuning_queries` rows.
        """
        valid = Embeddings.of(embeddings_df.select("vec_id", "embedding"))
        # Ties go to the lower id, so duplicate vectors beyond the first k + 1 can never be returned.
        pruned_df = top_k_per_group(
            _deduplicate_by_id(valid.rows), ["embedding"], ["vec_id"], k + 1
        )
        stored_df = written_copy(pruned_df.select("vec_id", "embedding"))
        stored = replace(valid, rows=stored_df, count=stored_df.count())
        exact_index = cls(
            stored, HashTables.single_bucket(stored.dimensions + 1), k, tile_values
        )
        num_functions = min(
            MAX_HASH_FUNCTIONS, int(math.log2(max(stored.count / MIN_BUCKET_SIZE, 1)))
        )
        if not num_functions:
            return exact_index

        sample_df = written_copy(stored.sample(max_tuning_queries, seed))
        ground_truth_df = exact_index._probe(sample_df).join(
            F.broadcast(sample_df.toDF("query_id", "query")), "query_id"
        )
        pairs = stored_df.join(
            F.broadcast(written_copy(ground_truth_df)), "vec_id"
        ).toArrow()
        queries = lift_queries(to_matrix(pairs["query"]))
        neighbours = lift_stored(to_matrix(pairs["embedding"]), stored.largest_norm)
        tuned_hashing = HashTables.tune(
            queries, neighbours, tables, num_functions, target_recall, seed
        )
        return replace(exact_index, hashing=tuned_hashing)

    def search(self, queries_df: DataFrame) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each query (vec_id, embedding).

        Returns query_id, a 1-based rank, vec_id and score, the inner product in double precision.
        Ties go to the lower id, and a query never matches its own id. Queries whose buckets hold
        too few vectors fall back to brute force, so only an undersized index returns fewer than `k`.
        """
        valid = Embeddings.of(
            queries_df.filter(F.size("embedding") == self.stored.dimensions)
        )
        queries_df = written_copy(_deduplicate_by_id(valid.rows))
        results_df = written_copy(self._probe(queries_df))
        complete_ids_df = results_df.filter(F.col("rank") == self.k).select(
            F.col("query_id").alias("vec_id")
        )
        fallback_queries_df = written_copy(
            queries_df.join(complete_ids_df, "vec_id", "anti")
        )
        if fallback_queries_df.isEmpty():
            return results_df
        complete_results_df = results_df.join(
            complete_ids_df.toDF("query_id"), "query_id", "semi"
        )
        return complete_results_df.unionByName(
            self.brute_force()._probe(fallback_queries_df)
        )

    def brute_force(self) -> Self:
        """Return an index with the same vectors in a single bucket, for exact blockwise search."""
        return replace(
            self, hashing=HashTables.single_bucket(self.stored.dimensions + 1)
        )

    def recall(self, queries_df: DataFrame) -> float:
        """Return the fraction of true neighbours that `search` finds, or 1 if there are none."""
        join_keys = ["query_id", "vec_id"]
        hits_df = self.search(queries_df).select(*join_keys, F.lit(1).alias("hit"))
        ground_truth_df = (
            self.brute_force().search(queries_df).join(hits_df, join_keys, "left")
        )
        return ground_truth_df.agg(
            F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
        ).first()[0]

    def _probe(self, queries_df: DataFrame) -> DataFrame:
        rows_per_block = max(self.tile_values // self.stored.dimensions, 1)
        # Size shards at half capacity to leave headroom for bucket skew.
        num_shards = math.ceil(2 * self.stored.count / rows_per_block) or 1
        router = _Router(self.hashing, self.stored.largest_norm, num_shards)
        sides = {
            "stored": router.deal(self.stored.rows, as_queries=False),
            "query": router.deal(queries_df, as_queries=True),
        }
        shard_assignments = (
            df.select("shard", F.lit(side).alias("side")) for side, df in sides.items()
        )
        block_counts = (
            F.ceil(F.count_if(F.col("side") == s) / rows_per_block).alias(s)
            for s in sides
        )
        tile_plan = (
            DataFrame.union(*shard_assignments).groupBy("shard").agg(*block_counts)
        )
        tile_plan = SizedTable.of(tile_plan.filter("stored > 0 AND query > 0"))

        def group_by_tile(side: str, other_side: str):
            df = tile_plan.onto(sides[side], "shard")
            df = df.withColumn(f"{side}_block", F.pmod(F.hash("vec_id"), F.col(side)))
            other_blocks = F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            df = df.withColumn(f"{other_side}_block", other_blocks).drop(*sides)
            return df.repartition(
                get_shuffle_partitions(df.sparkSession), *TILE_KEY
            ).groupBy(*TILE_KEY)

        k = self.k
        candidates_df = (
            group_by_tile("query", "stored")
            .cogroup(group_by_tile("stored", "query"))
            .applyInArrow(
                lambda queries, stored: _search_tile(queries, stored, k),
                CANDIDATES_SCHEMA,
            )
        )
        sorted_df = candidates_df.repartition("query_id").sortWithinPartitions(
            "query_id"
        )
        schema = ", ".join(map(" ".join, RANKED_COLUMN_TYPES.items()))
        return sorted_df.mapInArrow(
            lambda batches: _merge_candidates(batches, k), schema
        )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _merge_candidates(batches: Batches, k: int) -> Batches:
    """Merge per-tile candidate lists into ranked rows. The input must be sorted by query.

    Only the top `k` of a batch's last query carry over, however many tiles that query probed.
    """
    carryover = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]

    def to_ranked_batch(
        query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        ranks = (
            np.arange(len(query_ids)) - query_ids.searchsorted(query_ids) + 1
        ).astype(np.int32)
        return pa.record_batch(
            [query_ids, ranks, vec_ids, scores], list(RANKED_COLUMN_TYPES)
        )

    for batch in filter(len, batches):
        (vec_ids, lengths), (scores, _) = to_ragged(batch["vec_ids"]), to_ragged(
            batch["scores"]
        )
        incoming = np.repeat(batch["query_id"].to_numpy(), lengths), vec_ids, scores
        query_ids, vec_ids, scores = columns = list(map(np.append, carryover, incoming))
        order = np.lexsort([vec_ids, -scores, query_ids])
        order = order[
            np.append(True, (np.diff(query_ids[order]) | np.diff(vec_ids[order])) != 0)
        ]
        top_k = order[first_per_group(query_ids[order], k)]
        is_complete = query_ids[top_k] != query_ids[-1]
        yield to_ranked_batch(*(column[top_k[is_complete]] for column in columns))
        carryover = [column[top_k[~is_complete]] for column in columns]
    yield to_ranked_batch(*carryover)


@dataclass(frozen=True)
class _Router:
    """Routes vectors to the shards that hold their buckets. Each hash table has `shards` shards."""

    hashing: HashTables
    largest_norm: float
    shards: int

    def deal(self, df: DataFrame, as_queries: bool) -> DataFrame:
        """Return one row per vector and shard, with the `buckets` it occupies or probes there."""
        vector_type = df.schema["embedding"].dataType.simpleString()
        schema = (
            f"vec_id long, embedding {vector_type}, shard long, buckets array<long>"
        )

        def route_batches(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, batch.num_rows, ROUTING_BATCH_SIZE):
                    yield from self._route(
                        batch.slice(start, ROUTING_BATCH_SIZE), as_queries
                    )

        return df.select("vec_id", "embedding").mapInArrow(route_batches, schema)

    def _route(self, batch: pa.RecordBatch, as_queries: bool) -> Batches:
        vectors = to_matrix(batch["embedding"])
        points = (
            lift_queries(vectors)
            if as_queries
            else lift_stored(vectors, self.largest_norm)
        )
        compute_keys = self.hashing.probe_keys if as_queries else self.hashing.keys
        for table_index in range(self.hashing.tables):
            keys = compute_keys(points, table_index).reshape(len(points), -1)
            row_shard_keys = (
                np.arange(len(points))[:, None] * self.shards + keys % self.shards
            ).ravel()
            order = np.argsort(row_shard_keys, kind="stable")
            distinct_keys, lengths = np.unique(row_shard_keys, return_counts=True)
            row_indices, shard_ids = np.divmod(distinct_keys, self.shards)
            shard_ids += table_index * self.shards
            routed = batch.take(row_indices).append_column("shard", pa.array(shard_ids))
            yield routed.append_column(
                "buckets", from_ragged(keys.ravel()[order], lengths)
            )


def _search_tile(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` among the tile's vectors in the buckets it probes."""
    candidates = _TopKCandidates(queries, stored, k)
    probe_keys, lengths = to_ragged(queries["buckets"])
    stored_keys, _ = to_ragged(stored["buckets"])
    probe_order = np.argsort(probe_keys)
    stored_order = np.argsort(stored_keys)
    query_indices, probe_keys, stored_keys = (
        list_parent_indices(lengths)[probe_order],
        probe_keys[probe_order],
        stored_keys[stored_order],
    )
    buckets = np.intersect1d(probe_keys, stored_keys)
    search_sides = "left", "right"
    bounds = (
        keys.searchsorted(buckets, side)
        for keys in (probe_keys, stored_keys)
        for side in search_sides
    )
    for query_start, query_end, stored_start, stored_end in zip(*bounds):
        step = max(SCORING_BATCH_SIZE // (stored_end - stored_start), 1)
        for start in range(query_start, query_end, step):
            candidates.offer(
                query_indices[start : min(start + step, query_end)],
                stored_order[stored_start:stored_end],
            )
    return candidates.to_arrow()


class _TopKCandidates:
    """Tracks the running top-k candidates for each query in a tile.

    Matrix products serve only as a prefilter. Final scores are recomputed pair by pair, so a pair
    gets an identical score in every tile and equal vectors tie exactly.
    """

    def __init__(self, queries: pa.Table, stored: pa.Table, k: int):
        self.k = k
        self.query_ids = queries["vec_id"].to_numpy()
        self.vec_ids = stored["vec_id"].to_numpy()
        self.queries, self.vectors = (
            to_matrix(table["embedding"]) if table.num_rows else np.empty((0, 1))
            for table in (queries, stored)
        )
        norms = [
            np.linalg.norm(matrix, axis=1) for matrix in (self.queries, self.vectors)
        ]
        self.slack = DOT_PRODUCT_TOLERANCE * norms[0] * norms[1].max(initial=0)
        self.floors = np.full(len(self.queries), -np.inf)
        self.pending = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.waiting = 0

    def offer(self, query_indices: np.ndarray, vector_indices: np.ndarray) -> None:
        """Score all given query-vector pairs and buffer those that meet the query's threshold."""
        scores = self.queries[query_indices] @ self.vectors[vector_indices].T
        rows, columns = np.nonzero(scores >= self.floors[query_indices, None])
        self.pending.append(
            (query_indices[rows], vector_indices[columns], scores[rows, columns])
        )
        self.waiting += len(rows)
        if self.waiting > 4 * self.k * len(self.queries):
            self._cut()

    def to_arrow(self) -> pa.Table:
        query_indices, vector_indices, scores = self._cut()
        matched_queries, lengths = np.unique(query_indices, return_counts=True)
        list_columns = [
            from_ragged(values, lengths)
            for values in (self.vec_ids[vector_indices], scores)
        ]
        return pa.table(
            [self.query_ids[matched_queries], *list_columns],
            ["query_id", "vec_ids", "scores"],
        )

    def _cut(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to each query's top `k` by exact score and raise the score thresholds to match."""
        query_indices, vector_indices, approx_scores = map(
            np.concatenate, zip(*self.pending)
        )
        approx_scores[self.query_ids[query_indices] == self.vec_ids[vector_indices]] = (
            np.nan
        )
        order, ranks = self._ranked(query_indices, np.argsort(-approx_scores))
        kth = order[ranks == self.k - 1]
        self.floors[query_indices[kth]] = np.fmax(
            approx_scores[kth] - self.slack[query_indices[kth]], -np.inf
        )
        meets_threshold = approx_scores >= self.floors[query_indices]
        query_indices = query_indices[meets_threshold]
        vector_indices = vector_indices[meets_threshold]

        scores = np.empty(len(query_indices))
        for start in range(0, len(query_indices), RERANK_BATCH_SIZE):
            chunk = slice(start, start + RERANK_BATCH_SIZE)
            scores[chunk] = (
                self.queries[query_indices[chunk]] * self.vectors[vector_indices[chunk]]
            ).sum(axis=1)
        order, ranks = self._ranked(
            query_indices, np.lexsort([self.vec_ids[vector_indices], -scores])
        )
        top_k = order[ranks < self.k]
        self.pending, self.waiting = [
            (query_indices[top_k], vector_indices[top_k], scores[top_k])
        ], 0
        return self.pending[0]

    @staticmethod
    def _ranked(
        query_indices: np.ndarray, score_order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by query and then score, and each candidate's 0-based rank per query."""
        downcast_indices = query_indices.astype(
            np.min_scalar_type(query_indices.max(initial=0))
        )
        order = score_order[np.argsort(downcast_indices[score_order], kind="stable")]
        return (
            order,
            np.arange(len(order))
            - list_offsets(np.bincount(query_indices))[query_indices[order]],
        )
