"""Exact pairwise comparison within candidate groups, without materialising a row per pair.

A group is split into blocks of bounded size, and each pair of blocks is a tile that one task compares
as a matrix. A tile emits one row per linked item, with its link count and the minimum id in its
connected component within the tile. That is enough to derive the global link counts and clusters.

A very large group usually consists of near-duplicates. Items within half the distance threshold of
its centre are all linked to each other, by the triangle inequality. They form a clique, whose link
counts follow from its size, and are compared only with group members outside the clique.
"""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import list_parent_indices, to_ragged
from reelwise.llm.components import find_component_roots, min_reachable_nodes
from reelwise.llm.frames import SizedTable
from reelwise.operators.ranking import top_k_per_group
from reelwise.session import PAIR_SLICE_ROWS, get_shuffle_partitions
from reelwise.sources.scratch import written_copy

BLOCK_BYTES = 2**22
# Number of members sampled to estimate the centre of a large group.
CENTRE_SAMPLE_SIZE = 9


class Metric(Protocol):
    def linked(self, contents: pa.Array, rows: slice, columns: slice) -> np.ndarray:
        """Return a boolean `rows` by `columns` matrix of the pairs within the distance threshold."""

    def near_centre(self, contents: pa.Array, sample: pa.Array) -> np.ndarray:
        """Flag the contents within half the threshold of a centre determined only by `sample`."""


def link_within_groups(items: DataFrame, metric: Metric) -> DataFrame:
    """Find all links between items that share a group; return each linked item's id, `links`, `root`.

    `items` is a materialised table with a unique id, `copies` (the number of rows it represents),
    `groups` (distinct longs), `content` and its size in `bytes`. `links` is the sum of `copies` over
    an item's neighbours. A pair that shares several groups is counted only in the lowest one.
    """
    large_groups = SizedTable.of(
        _members(items).groupBy("group").agg(_blocks(items)).filter("blocks > 1")
    )
    if large_groups.count:
        cliques = _find_cliques(large_groups.onto(_members(items), "group"), metric)
        labelled = cliques.onto(items, "id", "left", skewed=False)
        tile_links = _compare_tiles(
            _assign_tiles(_members(labelled), large_groups), metric
        )
        partial_links = tile_links.union(
            _count_clique_links(labelled.dropna(subset="clique"))
        )
    else:
        single_tile_cols = dict.fromkeys(["low", "high", "block"], F.lit(0))
        tiles = _members(items).withColumns(
            single_tile_cols | {"clique": F.lit(None).cast("long")}
        )
        partial_links = _compare_tiles(tiles, metric)
    partial_links = written_copy(partial_links)
    roots = find_component_roots(
        partial_links.filter("root < node").select("node", "root")
    )
    partial_links = partial_links.unionByName(roots, allowMissingColumns=True)
    by_item = partial_links.groupBy(F.col("node").alias("id"))
    return by_item.agg(F.sum("links").alias("links"), F.min("root").alias("root"))


def _members(items: DataFrame) -> DataFrame:
    return items.withColumn("group", F.explode("groups"))


def _blocks(items: DataFrame) -> Column:
    """Return an aggregate for the number of `blocks` needed to stay within the row and byte limits."""
    max_rows = PAIR_SLICE_ROWS.get(items.sparkSession)
    return F.ceil(
        F.greatest(F.count("*") / max_rows, F.sum("bytes") / BLOCK_BYTES)
    ).alias("blocks")


def _apply_per_tile(
    rows: DataFrame, key: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` per tile. Tiles are small but costly, so fix the partition count to bypass AQE."""
    tiles = rows.repartition(get_shuffle_partitions(rows.sparkSession), *key).groupBy(
        *key
    )
    return tiles.applyInArrow(func, schema)


def _find_cliques(members: DataFrame, metric: Metric) -> SizedTable:
    """Return the items near the centre of a large group, with the largest such group as `clique`."""

    def filter_near_centre(block: pa.Table) -> pa.Table:
        sample = block.filter(pc.is_valid(block["rank"])).sort_by("rank")["content"]
        candidates = block.filter(pc.is_null(block["rank"]))
        if candidates.num_rows:
            contents = (
                column.combine_chunks() for column in (candidates["content"], sample)
            )
            candidates = candidates.filter(metric.near_centre(*contents))
        return candidates.select(["id", "group", "blocks"])

    members = members.select("group", "blocks", "id", "content")
    sample = top_k_per_group(members, ["group"], [F.xxhash64("id")], CENTRE_SAMPLE_SIZE)
    sample = sample.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    blocks = members.withColumn("block", F.pmod(F.hash("id"), "blocks"))
    blocks = blocks.unionByName(sample, allowMissingColumns=True)
    central_items = _apply_per_tile(
        blocks,
        ["group", "block"],
        filter_near_centre,
        "id long, group long, blocks long",
    )
    largest_group = F.min_by("group", F.struct(-F.col("blocks"), "group"))
    return SizedTable.of(central_items.groupBy("id").agg(largest_group.alias("clique")))


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.sum("copies").alias("all"), F.min("id").alias("root")
    )
    return (
        SizedTable.of(totals)
        .onto(cliques, "clique")
        .selectExpr("id", "all - copies", "root")
    )


def _assign_tiles(members: DataFrame, large_groups: SizedTable) -> DataFrame:
    """Replicate each member to every tile (block pair `low`, `high`) that includes its block.

    The largest clique of a large group gets the last blocks, which are not compared with each other.
    """
    block_counts = (
        large_groups.onto(members, "group", "semi")
        .groupBy("group", "clique")
        .agg(_blocks(members))
    )
    main_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("blocks", "clique"))
    )
    num_other_blocks = F.sum("blocks") - F.coalesce(main_clique["blocks"], F.lit(0))
    plan = SizedTable.of(
        block_counts.groupBy("group").agg(
            main_clique.alias("main"), num_other_blocks.alias("loose")
        )
    )

    num_other_blocks = F.coalesce("loose", F.lit(1))
    id_hash = F.hash("id")
    in_main_clique = F.col("clique") == F.col("main.clique")
    block = F.when(
        in_main_clique, num_other_blocks + F.pmod(id_hash, "main.blocks")
    ).otherwise(F.pmod(id_hash, num_other_blocks))
    num_tiles = F.when(in_main_clique, num_other_blocks).otherwise(
        num_other_blocks + F.coalesce("main.blocks", F.lit(0))
    )
    assigned = (
        plan.onto(members, "group", "left")
        .filter(num_tiles > 0)
        .withColumn("block", block)
    )
    return assigned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).select(
        "group",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        *("block", "id", "copies", "groups", "clique", "content"),
    )


def _compare_tiles(tiles: DataFrame, metric: Metric) -> DataFrame:
    schema = "node long, links long, root long"
    return _apply_per_tile(
        tiles, ["group", "low", "high"], lambda tile: _link_tile(tile, metric), schema
    )


def _link_tile(tile: pa.Table, metric: Metric) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    on_diagonal = tile["low"][0] == tile["high"][0]
    low_block_size = pc.sum(pc.equal(tile["block"], tile["low"])).as_py()
    rows = slice(0, low_block_size)
    columns = slice(0 if on_diagonal else low_block_size, len(ids))

    adjacency = metric.linked(tile["content"].combine_chunks(), rows, columns)
    if on_diagonal:
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        earlier_groups = _earlier_group_membership(tile)
        encoded_cliques = tile["clique"].combine_chunks().dictionary_encode()
        cliques = encoded_cliques.indices.fill_null(-1).to_numpy()
        adjacency &= earlier_groups[rows] @ earlier_groups[columns].T == 0
        adjacency &= (cliques[rows, None] != cliques[columns]) | (cliques[columns] < 0)
    edges = np.stack(np.nonzero(adjacency)) + [[0], [columns.start]]
    link_counts = np.bincount(
        edges.ravel(), copies[edges[::-1]].ravel(), len(ids)
    ).astype(np.int64)
    sorted_ids, id_ranks = np.unique(ids, return_inverse=True)
    roots = sorted_ids[min_reachable_nodes(id_ranks[edges], len(ids))][id_ranks]
    return pa.table({"node": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _earlier_group_membership(tile: pa.Table) -> np.ndarray:
    """Return a 0/1 item-by-group matrix of the lower-id groups shared by two or more tile items."""
    groups, lengths = to_ragged(tile["groups"])
    group_ids, group_indices, member_counts = np.unique(
        groups, return_inverse=True, return_counts=True
    )
    is_relevant = (group_ids < tile["group"][0].as_py()) & (member_counts > 1)
    mask = is_relevant[group_indices]
    matrix = np.zeros((len(lengths), is_relevant.sum()), np.float32)
    matrix[
        list_parent_indices(lengths)[mask],
        (np.cumsum(is_relevant) - 1)[group_indices[mask]],
    ] = 1
    return matrix


def propagate_to_duplicates(
    rows: DataFrame, distinct: DataFrame, linked: DataFrame
) -> DataFrame:
    """Return `links` and `root` for each of `rows` (id, fingerprint), including exact duplicates.

    `distinct` has the minimum id and the `copies` of each fingerprint, and `linked` is the output of
    `link_within_groups` for those ids. A row with a null fingerprint forms its own cluster.
    """
    fingerprint_links = distinct.select("id", "fingerprint", "copies").join(
        linked, "id", "left"
    )
    fingerprint_links = fingerprint_links.select(
        "fingerprint",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("root", "id").alias("root"),
    )
    joined = SizedTable.of(fingerprint_links.filter("links > 0")).onto(
        rows, "fingerprint", "left"
    )
    return joined.select(
        "id",
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("root", "id").alias("root"),
    )
