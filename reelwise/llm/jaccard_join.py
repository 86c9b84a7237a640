"""Jaccard similarity self-join on word shingles, using the Chosen Path algorithm.

Follows Christiani, Pagh and Sivertsen (2018). Each shingle set is first reduced to a MinHash
sketch. A run partitions the sets recursively: each bucket samples a few sketch positions, and sets
with the same tokens at those positions go to the same child bucket. Small buckets are compared by
brute force, as are dense buckets, whose members are too similar for splitting to help. One run
finds a similar pair with a known probability, so runs are repeated to reach the target recall.

Partitioning uses only ids and sketches. Sets with similar sketches form candidate groups,
identified by their minimum id, and only their texts are shuffled for the exact comparison.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.kernels.arrays import Batches, list_offsets
from reelwise.llm.frames import SizedTable
from reelwise.llm.linking import link_within_groups, propagate_to_duplicates
from reelwise.llm.shingles import SKETCH_TOKENS, TOKEN_TYPE, JaccardMetric, ShingleSets
from reelwise.llm.words import make_text_udf
from reelwise.sources.scratch import written_copy

# Number of sketch tokens sampled per split, and number of independent splits of a large bucket.
SPLIT_TOKENS = 4
NUM_BRANCHES = 4
# Buckets that are still large after this many splits are compared exactly, like dense buckets.
MAX_SPLITS = 6
# A bucket is dense if its members' mean similarity is at least this fraction of the threshold.
DENSE_BUCKET_RATIO = 0.75
COHESION_TOKENS = 32
# Sketches count as similar down to this many standard errors below the threshold.
SKETCH_TOLERANCE = 4.0
SKETCH_SCHEMA = "struct<fingerprint: binary, tokens: binary>"


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose word shingles have a Jaccard similarity of at least `threshold`.

    Each shingle has `shingle_words` words. Every link is verified exactly. A pair at the threshold
    is found with probability `recall` regardless of recursion depth, and more similar pairs are
    almost always found. Buckets of up to `small_bucket` sets are not split further.

    Case and whitespace differences are ignored. A text shorter than one shingle is treated as a
    single shingle, so null, empty and blank texts are all duplicates of each other. Rows that share
    a doc_id are one document, represented by one of their texts; rows with a null doc_id are ignored.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    small_bucket: int = 500
    seed: int = 0

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: doc_id, class_id (the minimum id in its connected component),
        n_links (the number of directly linked documents) and kept (doc_id = class_id).
        """
        sketched = self._sketch(documents)
        representative = F.min(F.struct("id", "text_hash", "bytes", "tokens")).alias(
            "lowest"
        )
        sets = sketched.groupBy("fingerprint").agg(
            representative, F.count("*").alias("copies")
        )
        sets = written_copy(sets.select("fingerprint", "copies", "lowest.*"))

        groups = self._candidate_groups(sets.select("id", "tokens"))
        candidates = SizedTable.of(
            sets.drop("fingerprint", "tokens").join(groups, "id")
        )
        texts = documents.select(
            *_document_key_columns(), F.coalesce("text", F.lit("")).alias("content")
        )
        items = candidates.onto(
            texts, ["id", "text_hash"], skewed=False
        ).dropDuplicates(["id"])
        metric = JaccardMetric(self.threshold, self.shingle_words)
        linked = link_within_groups(written_copy(items), metric)
        return propagate_to_duplicates(
            sketched.select("id", "fingerprint"), sets, linked
        ).select(
            F.col("id").alias("doc_id"),
            F.col("root").alias("class_id"),
            F.col("links").alias("n_links"),
            (F.col("id") == F.col("root")).alias("kept"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return one full row per duplicate cluster, plus all rows with a null doc_id."""
        kept_ids = self.classes(documents).filter("kept").select("doc_id")
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
        )
        rows = documents.join(kept_ids, "doc_id", "semi")
        rows = rows.select(F.struct("*").alias("row"), row_number.alias("place"))
        null_id_rows = documents.filter(F.col("doc_id").isNull())
        return null_id_rows.unionByName(rows.filter("place = 1").select("row.*"))

    def runs(self) -> int:
        """Return the number of runs needed to reach `recall` for a pair at the threshold."""
        matches = np.arange(SKETCH_TOKENS + 1)
        likelihood = np.array([float(math.comb(SKETCH_TOKENS, n)) for n in matches])
        likelihood *= self.threshold**matches * (1 - self.threshold) ** matches[::-1]
        collision_prob = (matches / SKETCH_TOKENS) ** SPLIT_TOKENS
        survival_prob = collision_prob * (matches >= self._least_agreement())
        for _ in range(MAX_SPLITS - 1):
            survival_prob = collision_prob * (1 - (1 - survival_prob) ** NUM_BRANCHES)
        for num_runs in range(1, 2_000):
            if likelihood @ (1 - (1 - survival_prob) ** num_runs) >= self.recall:
                return num_runs
        raise ValueError(
            f"a recall of {self.recall} is out of reach at threshold {self.threshold}"
        )

    def _least_agreement(self) -> float:
        std_error = math.sqrt(SKETCH_TOKENS * self.threshold * (1 - self.threshold))
        return SKETCH_TOKENS * self.threshold - SKETCH_TOLERANCE * std_error

    def _sketch(self, documents: DataFrame) -> DataFrame:
        def compute_sketches(texts: pa.Array) -> pa.StructArray:
            sets = ShingleSets.of(texts, self.shingle_words)
            tokens = [row.tobytes() for row in sets.sketches(self.seed)]
            columns = [
                pa.array(values, pa.binary())
                for values in (sets.fingerprints(), tokens)
            ]
            return pa.StructArray.from_arrays(columns, ["fingerprint", "tokens"])

        rows = documents.filter(F.col("doc_id").isNotNull()).select(
            *_document_key_columns(),
            F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"),
            make_text_udf(compute_sketches, SKETCH_SCHEMA)("text").alias("sketch"),
        )
        deduped = rows.groupBy("id").agg(
            F.min(F.struct("text_hash", "bytes", "sketch")).alias("one")
        )
        return written_copy(
            deduped.select("id", "one.text_hash", "one.bytes", "one.sketch.*")
        )

    def _candidate_groups(self, sets: DataFrame) -> DataFrame:
        """Split the buckets of all runs together, level by level, and return id and `groups`."""
        small_buckets, dense_groups = [], []
        members = _split_buckets(sets.withColumn("path", F.lit(self.seed)), self.runs())
        for depth in range(1, MAX_SPLITS + 1):
            buckets = (
                members.groupBy("path")
                .agg(F.count("*").alias("size"))
                .filter("size > 1")
            )
            bucketed = written_copy(
                SizedTable.of(buckets).onto(members, "path").join(sets, "id")
            )
            small_buckets.append(bucketed.filter(F.col("size") <= self.small_bucket))
            large_buckets = bucketed.filter(F.col("size") > self.small_bucket)
            is_dense = (
                _estimate_bucket_similarity() >= DENSE_BUCKET_RATIO * self.threshold
            ) | F.lit(depth == MAX_SPLITS)
            group_id = F.min("id").alias("group")
            bucket_stats = SizedTable.of(
                large_buckets.groupBy("path").agg(group_id, is_dense.alias("crowd"))
            )
            large_buckets = bucket_stats.onto(large_buckets, "path")
            dense_groups.append(large_buckets.filter("crowd").select("id", "group"))
            if bucket_stats.rows.filter("NOT crowd").isEmpty():
                break
            members = _split_buckets(large_buckets.filter("NOT crowd"), NUM_BRANCHES)

        leaves = reduce(DataFrame.union, small_buckets).groupBy("path")
        leaves = leaves.agg(
            F.sort_array(F.collect_list(F.struct("id", "tokens"))).alias("sets")
        )
        leaf_groups = leaves.select("sets").mapInArrow(
            self._brute_force, "id long, group long"
        )
        memberships = reduce(DataFrame.union, dense_groups, leaf_groups)
        return memberships.groupBy("id").agg(F.collect_set("group").alias("groups"))

    def _brute_force(self, batches: Batches) -> Batches:
        """Group the sets in each small bucket into connected components of similar sketches."""
        min_matches = self._least_agreement()
        for batch in batches:
            sets = batch["sets"].flatten()
            sizes = batch["sets"].value_lengths().to_numpy()
            ids = sets.field("id").to_numpy()
            sketches = np.frombuffer(
                b"".join(sets.field("tokens").to_pylist()), TOKEN_TYPE
            )
            sketches = sketches.reshape(-1, SKETCH_TOKENS)
            roots = np.empty(len(ids), np.int64)
            for start, size in zip(list_offsets(sizes), sizes):
                bucket = slice(start, start + size)
                roots[bucket] = start + _find_sketch_roots(
                    sketches[bucket], min_matches
                )
            has_match = np.bincount(roots, minlength=len(ids))[roots] > 1
            yield pa.record_batch(
                {"id": ids[has_match], "group": ids[roots][has_match]}
            )


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _token_at(position: Column) -> Column:
    return F.substring(
        "tokens", position.cast("int") * TOKEN_TYPE.itemsize + 1, TOKEN_TYPE.itemsize
    )


def _split_buckets(members: DataFrame, num_branches: int) -> DataFrame:
    """Assign each member to one child bucket per branch, and return id and the child's `path`.

    Sampled positions depend only on the path and branch, so all members of a bucket use the same ones.
    """
    branch = F.explode(F.sequence(F.lit(1), F.lit(num_branches))).alias("branch")
    position_hashes = (
        F.xxhash64("path", "branch", F.lit(step)) for step in range(SPLIT_TOKENS)
    )
    tokens = [_token_at(F.pmod(h, F.lit(SKETCH_TOKENS))) for h in position_hashes]
    branched = members.select("id", "path", "tokens", branch)
    return branched.select("id", F.xxhash64("path", "branch", *tokens).alias("path"))


def _estimate_bucket_similarity() -> Column:
    """Return an aggregate that estimates a large bucket's mean similarity without comparing pairs.

    Each token is hashed to 1 or -1. Unequal tokens get the same sign half of the time, so the
    squared mean of the signs estimates the fraction of pairs with equal tokens.
    """
    signs = (
        F.crc32(_token_at(F.lit(position))) % 2 * 2 - 1
        for position in range(COHESION_TOKENS)
    )
    return sum(F.avg(sign) ** 2 for sign in signs) / COHESION_TOKENS


def _find_sketch_roots(sketches: np.ndarray, min_matches: float) -> np.ndarray:
    """Return each sketch's lowest connected index, where an edge needs `min_matches` equal tokens."""
    roots = np.arange(len(sketches))
    unvisited = np.arange(len(sketches))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_similar = (sketches[unvisited] == sketches[frontier.pop()]).sum(
                axis=1
            ) >= min_matches
            roots[unvisited[is_similar]] = root
            frontier.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
    return roots
