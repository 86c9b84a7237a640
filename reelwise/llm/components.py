"""Find the connected components of a graph, labelling each with its minimum node id.

Each iteration reattaches every node's children to its minimum neighbour, as in star contraction
(Kiveris et al., 2014), and then each task merges the components within its partition. The number of
iterations is logarithmic in the length of the longest path. Edges are partitioned by their higher
endpoint, so a very large component stays spread across all tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import Batches, coalesce_batches
from reelwise.llm.frames import SizedTable
from reelwise.sources.scratch import written_copy

# Number of edges that a task merges per batch.
RUN_LINKS = 1_000_000


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return one row per node with the minimum id in its connected component as `root`.

    Each input edge must point from a `node` to a lower `root`. The component roots themselves have
    no output row.
    """
    while True:
        partitioned = links.repartition("node").sortWithinPartitions("node")
        links = written_copy(
            partitioned.mapInArrow(_contract_edges, "node long, root long")
        )
        endpoints = links.selectExpr("stack(2, node, root, root, NULL) AS (id, lower)")
        nodes = endpoints.groupBy("id").agg(
            F.min("lower").alias("lowest"), F.count("*").alias("links")
        )
        unconverged = nodes.filter("lowest IS NOT NULL AND links > 1")
        root_updates = SizedTable.of(
            unconverged.select(F.col("id").alias("root"), "lowest")
        )
        if not root_updates.count:
            return links
        joined = root_updates.onto(links, "root", "left")
        links = joined.select("node", F.coalesce("lowest", "root").alias("root"))


def min_reachable_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's minimum reachable node, given a (2, n) array of indices < `num_nodes`."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _contract_edges(batches: Batches) -> Batches:
    """Point each node directly at its minimum reachable node. Edges must be sorted by node.

    The last edge of each batch is carried over to the next, so a node's lower neighbours are all
    merged even if its edges span batches.
    """
    carryover = np.empty((2, 0), np.int64)
    for batch in coalesce_batches(batches, RUN_LINKS):
        ids = np.hstack(
            [carryover, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
        )
        nodes, edges = np.unique(ids, return_inverse=True)
        roots = nodes[min_reachable_nodes(edges, len(nodes))]
        contracted, carryover = np.hsplit(
            np.stack([nodes, roots])[:, roots < nodes], [-1]
        )
        yield pa.record_batch(list(contracted), ["node", "root"])
    yield pa.record_batch(list(carryover), ["node", "root"])
