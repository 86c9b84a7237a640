"""Connected components by alternating star contraction (Kiveris et al., 2014).

The number of iterations is logarithmic in the length of the longest path. Before each iteration,
every task contracts the edges in its own partition, similar to a map-side combine.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import Batches, coalesce_batches
from reelwise.operators.joins import SaltedRows
from reelwise.sources.scratch import materialize

# Number of edges a task contracts per batch.
RUN_LINKS = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum id in its connected component.

    `edges` must consist of two id columns. Root nodes have no row of their own in the result.
    """
    endpoint_columns = edges.columns
    links = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    while True:
        links = materialize(
            links.repartition("root").mapInArrow(
                _contract_edges, "node long, root long"
            )
        )
        if _is_star_forest(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def _contract_edges(batches: Batches) -> Batches:
    """Link each node directly to the minimum node reachable within its batch of edges."""
    for links in coalesce_batches(batches, RUN_LINKS):
        endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        parents = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents[parents] != parents).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
        is_non_root = nodes[parents] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[parents][is_non_root]}
        )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether each node has a single root and no root has a root of its own."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (id, roots)")
    counts = endpoints.groupBy("id").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return counts.filter("roots > 0 AND links > 1").isEmpty()


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    joined = SaltedRows.of(links, ["root"]).join(min_roots, "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_roots = _min_root_per_node(links)
    neighbour_links = (
        SaltedRows.of(links, ["node"]).join(min_roots).select("root", "lowest")
    )
    return neighbour_links.union(min_roots).toDF("node", "root")
