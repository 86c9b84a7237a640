"""Semantic deduplication of embeddings (Abbas et al., 2023).

Spherical k-means partitions the vectors into cells, vectors are compared only within a cell, and
one representative of each connected component of near-duplicates is kept.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import normalize_rows
from reelwise.kernels.top_scores import DOT_PRODUCT_TOLERANCE
from reelwise.llm.cells import CellTree
from reelwise.llm.embeddings import Embeddings, to_unit_matrix
from reelwise.llm.linking import link_within_groups, propagate_to_duplicates
from reelwise.sources.scratch import written_copy


@dataclass(frozen=True)
class CosineMetric:
    """Angular distance metric that links vectors with cosine similarity of at least `threshold`."""

    threshold: float

    def linked(self, embeddings: pa.Array, rows: slice, columns: slice) -> np.ndarray:
        unit_vectors = to_unit_matrix(embeddings)
        return unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold

    def near_centre(self, embeddings: pa.Array, sample: pa.Array) -> np.ndarray:
        """Return a mask of the embeddings within half the threshold angle of the centroid.

        The centroid is the normalised mean of the largest neighbourhood of linked vectors in
        `sample`.
        """
        sample_vectors = to_unit_matrix(sample)
        adjacency = sample_vectors @ sample_vectors.T >= self.threshold
        centroid = normalize_rows(
            adjacency[[adjacency.sum(axis=1).argmax()]] @ sample_vectors
        )[0]
        return (
            to_unit_matrix(embeddings) @ centroid
            > math.sqrt((1 + self.threshold) / 2) + DOT_PRODUCT_TOLERANCE
        )


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors whose double-precision cosine similarity is at least `threshold`.

    There are no false positives. A pair exactly at the threshold is found with probability of about
    `recall`, and closer pairs with higher probability. There is about one cell per `cell_rows`
    vectors. Cells are fitted level by level on hash-based samples of at most `max_sample` vectors;
    all vectors are then assigned and compared.

    Vectors that `Embeddings` rejects as invalid are never linked. Rows with the same vec_id are
    deduplicated to one vector, and rows with a null vec_id are dropped.
    """

    threshold: float = 0.93
    recall: float = 0.995
    cell_rows: int = 500
    max_sample: int = 65_536
    seed: int = 0

    def groups(self, df: DataFrame, within: str | None = None) -> DataFrame:
        """Return vec_id, n_links, component_id (the minimum reachable id) and kept for each vector.

        If `within` is set, only vectors with the same non-null value in that column are compared.
        """
        blocking_key = (F.lit(0) if within is None else F.col(within)).alias("part")
        vectors = Embeddings.of(
            df.select("vec_id", blocking_key, "embedding").dropna(subset="part")
        )
        canonical_row = F.min(F.struct("part", "embedding")).alias("chosen")
        rows = vectors.rows.groupBy(F.col("vec_id").alias("id")).agg(canonical_row)
        hashes = (F.xxhash64(F.lit(i), "chosen").alias(f"half_{i}") for i in range(2))
        rows = written_copy(
            rows.select("id", "chosen.*", F.struct(*hashes).alias("fingerprint"))
        )
        min_id_row = F.min(F.struct("id", "part", "embedding")).alias("lowest")
        distinct_df = rows.groupBy("fingerprint").agg(
            min_id_row, F.count("*").alias("copies")
        )
        distinct_df = written_copy(
            distinct_df.select("fingerprint", "copies", "lowest.*")
        )

        assigned = written_copy(self._assign(distinct_df, vectors))
        linked = link_within_groups(assigned, CosineMetric(self.threshold))
        ids = df.select(F.col("vec_id").cast("long").alias("id")).dropna().distinct()
        id_fingerprints = ids.join(rows.select("id", "fingerprint"), "id", "left")
        return propagate_to_duplicates(id_fingerprints, distinct_df, linked).select(
            F.col("id").alias("vec_id"),
            F.col("links").alias("n_links"),
            F.col("root").alias("component_id"),
            (F.col("id") == F.col("root")).alias("kept"),
        )

    def _assign(self, distinct_df: DataFrame, vectors: Embeddings) -> DataFrame:
        tree = CellTree(
            self.threshold, self.recall, self.cell_rows, self.max_sample, self.seed
        )
        return tree.assign(distinct_df, vectors).select(
            "id",
            "copies",
            F.transform("cells", lambda cell: F.xxhash64("part", cell)).alias("groups"),
            F.col("embedding").alias("content"),
            (F.size("embedding") * np.dtype(float).itemsize).alias("bytes"),
        )
