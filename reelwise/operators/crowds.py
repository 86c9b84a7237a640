"""History similarity searches that avoid enumerating all pairs in near-duplicate clusters.

n near-duplicates produce n^2 similar pairs, but grouping needs only n of them and top-k lists only
k * n. Members of hot buckets are therefore first compared with a few pivots, and the histories
connected this way form a cluster (the `crowd` column). The bucket join then handles only the pairs
that are not within the same cluster.

Clustering affects only performance. Pairs within a cluster are matched by the same rule as in the
standard search, and unclustered histories are searched as usual.
"""

from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import lookup_sorted, list_parent_indices, to_ragged
from reelwise.kernels.set_keys import minwise_sketches
from reelwise.kernels.top_scores import (
    first_per_group,
    iter_score_chunks,
    select_top_k_candidates,
)
from reelwise.operators.components import connected_components
from reelwise.operators.history_search import (
    PAIR_ID_COLUMNS,
    MINWISE_COLUMNS,
    Banding,
    Buckets,
    with_other_prefix,
    candidates,
    deduplicate_pairs,
    may_reach_threshold,
    join_postings,
    verified,
)
from reelwise.operators.joins import LookupTable, join_lookup
from reelwise.operators.ranking import top_k_per_group
from reelwise.session import get_shuffle_partitions
from reelwise.sources.scratch import materialize

PIVOTS_PER_BUCKET = 4
# Target number of histories on each side of a tile in the within-cluster comparison.
TILE_HISTORIES = 2_000


@dataclass(frozen=True)
class _ClusterSplit:
    """Cluster `members` as (history_id, crowd), and the candidate pairs not within a cluster."""

    members: DataFrame | None
    candidates: DataFrame


def find_spanning_edges(histories: DataFrame, threshold: Fraction) -> DataFrame:
    """Return history id pairs with the same connected components as all pairs at `threshold`."""
    split = _split_dense_clusters(histories, threshold, banding=None)
    has_clusters = split.members is not None
    edges = verified(
        split.candidates, histories, threshold, salted=has_clusters
    ).select(*PAIR_ID_COLUMNS)
    return edges.union(split.members) if has_clusters else edges


def find_nearest_edges(
    histories: DataFrame, threshold: Fraction, k: int, banding: Banding = Banding()
) -> DataFrame:
    """Return `verified` pairs that include each history's top `k` matches under `banding`.

    Ties in similarity are broken by lowest history id.
    """
    split = _split_dense_clusters(histories, threshold, banding)
    if split.members is None:
        return verified(split.candidates, histories, threshold, banding=banding)
    intra_cluster_pairs = _closest_within_crowds(
        split.members, histories, threshold, k, banding
    )
    pairs = split.candidates.union(intra_cluster_pairs)
    return verified(pairs, histories, threshold, salted=True, banding=banding)


def _split_dense_clusters(
    histories: DataFrame, threshold: Fraction, banding: Banding | None
) -> _ClusterSplit:
    buckets = Buckets.of(histories, threshold, banding)
    prefilter = may_reach_threshold(threshold, banding)
    if buckets.hot_keys is None:
        return _ClusterSplit(
            None,
            candidates(
                threshold, join_postings(buckets.ordinary(histories), prefilter)
            ),
        )
    hot_postings = buckets.crowded(histories)
    members = _find_cluster_members(hot_postings.rows, prefilter, histories, threshold)
    cluster_lookup = LookupTable(members)

    def with_cluster_id(df: DataFrame) -> DataFrame:
        labelled = cluster_lookup.onto(df, ["history_id"], "left")
        return labelled.withColumn("crowd", F.coalesce("crowd", "history_id"))

    labelled_histories = with_cluster_id(histories.select("history_id", "movies"))
    regular_postings = buckets.ordinary(
        (
            labelled_histories
            if cluster_lookup.is_small
            else materialize(labelled_histories)
        ),
        "crowd",
    )
    hot_postings = replace(
        hot_postings, rows=materialize(with_cluster_id(hot_postings.rows))
    )
    # Drop each bucket's largest cluster from the probe side: the other probes still match it.
    cluster_sizes = hot_postings.rows.groupBy("bucket", "crowd").count()
    largest_clusters = top_k_per_group(
        cluster_sizes, ["bucket"], [F.desc("count"), "crowd"], 1
    )
    probes = join_lookup(
        hot_postings.rows, largest_clusters, ["bucket", "crowd"], "left_anti"
    )
    condition = (F.col("crowd") != F.col("other_crowd")) & prefilter
    posting_pairs = join_postings(regular_postings, condition), join_postings(
        hot_postings, condition, probes
    )
    return _ClusterSplit(members, candidates(threshold, *posting_pairs))


def _find_cluster_members(
    hot_postings: DataFrame,
    prefilter: Column,
    histories: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    pivots = top_k_per_group(
        hot_postings, ["bucket"], [F.xxhash64("history_id")], PIVOTS_PER_BUCKET
    )
    pivot_pairs = join_lookup(
        hot_postings, with_other_prefix(pivots, "bucket"), ["bucket"]
    ).filter(prefilter)
    pairs = materialize(candidates(threshold, pivot_pairs))
    paired_ids = pairs.select(
        F.explode(F.array(*PAIR_ID_COLUMNS)).alias("history_id")
    ).distinct()
    paired_histories = join_lookup(
        histories[["history_id", "movies"]], paired_ids, ["history_id"], "left_semi"
    )
    edges = verified(pairs, materialize(paired_histories), threshold, salted=True)
    non_root_members = connected_components(edges.select(*PAIR_ID_COLUMNS)).toDF(
        "history_id", "crowd"
    )
    return non_root_members.union(
        non_root_members.selectExpr("crowd AS history_id", "crowd").distinct()
    )


def _closest_within_crowds(
    members: DataFrame,
    histories: DataFrame,
    threshold: Fraction,
    k: int,
    banding: Banding,
) -> DataFrame:
    """Pair each member with its `k` nearest neighbours in its cluster that match under `banding`."""

    def top_k_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("history_id")
        movie_lists = left["movies"], right["movies"]
        candidate_mask = _lsh_candidate_mask(banding, threshold, *movie_lists)
        rows, columns, jaccards = _top_k_by_jaccard(*movie_lists, candidate_mask, k + 1)
        pair_ids = [left["history_id"].take(rows), right["history_id"].take(columns)]
        return pa.table([*pair_ids, jaccards], [*PAIR_ID_COLUMNS, "jaccard"])

    block_counts = members.groupBy("crowd").agg(
        F.ceil(F.count("*") / TILE_HISTORIES).alias("parts")
    )
    member_histories = join_lookup(
        histories, join_lookup(members, block_counts, ["crowd"]), ["history_id"]
    )
    assigned_block = F.pmod(F.xxhash64("history_id"), "parts")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left, right = (
        member_histories.select(
            "history_id", "movies", "crowd", left_block, right_block
        )
        .toDF("history_id", "movies", "crowd", "across", "down")
        .repartition(
            get_shuffle_partitions(members.sparkSession), "crowd", "across", "down"
        )
        .groupBy("crowd", "across", "down")
        for left_block, right_block in (
            (assigned_block, all_blocks),
            (all_blocks, assigned_block),
        )
    )
    schema = "history_id long, other_history_id long, jaccard double"
    tile_pairs = left.cogroup(right).applyInArrow(top_k_in_tile, schema)
    non_self_pairs = tile_pairs.filter("history_id != other_history_id")
    order_by = [F.desc("jaccard"), "other_history_id"]
    return deduplicate_pairs(
        top_k_per_group(non_self_pairs, ["history_id"], order_by, k)
    )


def _lsh_candidate_mask(
    banding: Banding, threshold: Fraction, left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Return a mask of the (left, right) pairs that share a band and pass the minwise filter."""
    shares_band = np.zeros((len(left), len(right)), bool)
    if not shares_band.size:
        return shares_band
    sides = to_ragged(left), to_ragged(right)
    for left_keys, right_keys in zip(
        *(banding.keys(*side)[1].reshape(banding.bands, -1) for side in sides)
    ):
        shares_band |= left_keys[:, None] == right_keys
    hamming_distances = np.zeros(shares_band.shape, np.int16)
    for left_words, right_words in zip(
        *(minwise_sketches(*side, len(MINWISE_COLUMNS)) for side in sides)
    ):
        hamming_distances += np.bitwise_count(
            (left_words[:, None] ^ right_words).view(np.uint64)
        )
    combined_sizes = np.add.outer(*(sizes for _, sizes in sides))
    return shares_band & (
        combined_sizes >= banding.least_sizes(threshold)[hamming_distances]
    )


def _top_k_by_jaccard(
    left: pa.ChunkedArray, right: pa.ChunkedArray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each left set's top `k` right sets as (left index, right index, Jaccard) arrays.

    Only pairs in `candidate_mask` are considered. Ties are broken by lowest right index.
    """
    (left_ids, left_sizes), (right_ids, right_sizes) = to_ragged(left), to_ragged(right)
    common_ids = np.intersect1d(left_ids, right_ids)
    if not len(common_ids):
        return np.empty(0, int), np.empty(0, int), np.empty(0)

    def build_indicator_matrix(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        is_common, positions = lookup_sorted(common_ids, ids)
        matrix = np.zeros((len(sizes), len(common_ids)), np.float32)
        matrix[list_parent_indices(sizes)[is_common], positions] = 1
        return matrix

    chunk_results = []
    matrices = build_indicator_matrix(left_ids, left_sizes), build_indicator_matrix(
        right_ids, right_sizes
    )
    for row_slice, intersection_sizes in iter_score_chunks(*matrices):
        similarity = intersection_sizes / (
            left_sizes[row_slice, None] + right_sizes - intersection_sizes
        )
        rows, columns = select_top_k_candidates(
            np.where(candidate_mask[row_slice], similarity, -np.inf), k, 0.0
        )
        jaccards = similarity[rows, columns]
        selected = first_per_group(rows, k, -jaccards)
        chunk_results.append(
            (rows[selected] + row_slice.start, columns[selected], jaccards[selected])
        )
    return tuple(map(np.concatenate, zip(*chunk_results)))
