"""Partition unit vectors into overlapping cells with spherical k-means.

To avoid missing pairs that cross a cell boundary, each vector is assigned to several of its nearest
cells; the number is calibrated to the target recall. A bounded sample can only fit a limited number
of cells, so for larger tables the executors split each cell again using a sample of its members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelwise.kernels.arrays import from_matrix, to_matrix, normalize_rows
from reelwise.llm.embeddings import Embeddings, to_unit_matrix
from reelwise.llm.frames import SizedTable, uniform
from reelwise.operators.ranking import top_k_per_group
from reelwise.session import get_shuffle_partitions
from reelwise.sources.scratch import written_copy

KMEANS_ITERATIONS = 10
# Bounds on the number of vectors sampled per cell.
MIN_SAMPLES_PER_CELL = 16
MAX_SAMPLES_PER_CELL = 128
CALIBRATION_PAIRS = 4_000
# Maximum fraction of a sample held out from the fit. If the holdout is too small, nothing is split.
HOLDOUT_FRACTION = 0.25
MIN_HOLDOUT_ROWS = 8
# Maximum number of vector-to-centroid cosine similarities held in memory at once.
COSINES_PER_CHUNK = 2**21
# A cell is split only if that reduces its pairwise comparisons to at most this fraction.
MAX_COST_RATIO = 0.5
CENTROIDS_SCHEMA = (
    "cell long, blocks long, joined int, number long, centroid array<double>"
)


@dataclass(frozen=True)
class Cells:
    """Unit-length centroids and the number of nearest cells (`joined`) assigned to each vector."""

    centroids: np.ndarray
    joined: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, num_cells: int) -> Self:
        """Fit spherical k-means to a shuffled sample of unit vectors."""
        cells = cls(np.unique(sample[:num_cells], axis=0))
        for _ in range(KMEANS_ITERATIONS):
            sums = np.zeros_like(cells.centroids)
            np.add.at(sums, cells.nearest(sample)[:, 0], sample)
            cells = cls(
                np.where(
                    sums.any(axis=1, keepdims=True),
                    normalize_rows(sums),
                    cells.centroids,
                )
            )
        return cells

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of the `joined` nearest cells for each unit vector."""
        ranked = (
            np.argpartition(chunk, self.joined - 1)
            for chunk in self._distances(vectors)
        )
        return np.concatenate(
            [cells[:, : self.joined].astype(np.int64) for cells in ranked]
        )

    def widened(
        self, holdout: np.ndarray, cosine: float, recall: float, seed: int
    ) -> Self:
        """Calibrate `joined` so that a `recall` fraction of pairs at exactly `cosine` share a cell.

        Calibration pairs are built by rotating `holdout` vectors by that angle along the difference
        of two others. Training vectors are too close to their centroids to be representative.
        """
        rng = np.random.default_rng(seed)
        anchors, heads, tails = holdout[
            rng.integers(len(holdout), size=(3, CALIBRATION_PAIRS))
        ]
        directions = heads - tails
        directions = normalize_rows(
            directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
        )
        rotated = cosine * anchors + math.sqrt(1 - cosine**2) * directions
        required_cells = [
            np.maximum(
                anchor_dist.argsort().argsort(), rotated_dist.argsort().argsort()
            ).min(axis=1)
            + 1
            for anchor_dist, rotated_dist in zip(
                self._distances(anchors), self._distances(rotated)
            )
        ]
        cells_per_vector = np.quantile(
            np.concatenate(required_cells), recall, method="inverted_cdf"
        )
        return replace(self, joined=int(cells_per_vector))

    def compared_share(self, sample: np.ndarray) -> float:
        """Estimate the ratio of within-cell comparisons to all-pairs comparisons."""
        return float(
            ((np.bincount(self.nearest(sample).ravel()) / len(sample)) ** 2).sum()
        )

    def _distances(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the negative cosine similarity to every centroid, one chunk of vectors at a time."""
        chunks = np.array_split(
            vectors, math.ceil(len(vectors) * len(self.centroids) / COSINES_PER_CHUNK)
        )
        return (chunk @ -self.centroids.T for chunk in chunks)


@dataclass(frozen=True)
class CellTree:
    """Hierarchical k-means where a pair at `cosine` shares a leaf cell with probability ~`recall`.

    There is about one cell per `cell_rows` vectors. Each fit uses at most `max_sample` vectors.
    """

    cosine: float
    recall: float
    cell_rows: int
    max_sample: int
    seed: int

    def assign(self, df: DataFrame, vectors: Embeddings) -> DataFrame:
        """Add a `cells` column. Each row must have a unique id and an embedding from `vectors`."""
        num_levels = self.levels(vectors.count)
        per_level = replace(self, recall=self.recall ** (1 / num_levels))
        df = per_level._cut_sphere(df, vectors)
        for _ in range(num_levels - 1):
            df = per_level._cut_cells(written_copy(df))
        return df

    def levels(self, vectors: int) -> int:
        """Return the tree depth needed to produce enough cells for the given number of vectors."""
        num_levels = 1
        while self._most_cells() ** num_levels < vectors // self.cell_rows:
            num_levels += 1
        return num_levels

    def fit(self, sample: np.ndarray, vectors: int) -> Cells:
        """Fit one level of cells to a shuffled sample, where `vectors` is the population size."""
        holdout, train = np.split(
            sample, [min(int(len(sample) * HOLDOUT_FRACTION), CALIBRATION_PAIRS)]
        )
        if len(holdout) < MIN_HOLDOUT_ROWS:
            return Cells(sample[:1])
        cells = Cells.fit(train, min(vectors // self.cell_rows, self._most_cells()))
        return cells.widened(holdout, self.cosine, self.recall, self.seed)

    def _most_cells(self) -> int:
        return max(self.max_sample // MIN_SAMPLES_PER_CELL, 2)

    def _cut_sphere(self, df: DataFrame, vectors: Embeddings) -> DataFrame:
        target_cells = vectors.count // self.cell_rows
        if target_cells < 2:
            return df.withColumn("cells", F.array(F.lit(0).cast("long")))
        sample_df = vectors.sample(
            min(self.max_sample, target_cells * MAX_SAMPLES_PER_CELL), self.seed
        )
        sample = to_unit_matrix(sample_df.select("embedding").toArrow()["embedding"])
        cells = self.fit(sample, vectors.count)

        @F.arrow_udf("array<long>")
        def nearest_cells_udf(embeddings: pa.Array) -> pa.Array:
            return from_matrix(cells.nearest(to_unit_matrix(embeddings)))

        return df.withColumn("cells", nearest_cells_udf("embedding"))

    def _cut_cells(self, df: DataFrame) -> DataFrame:
        """Split each cell into subcells where that saves enough comparisons.

        Members are cogrouped with their cell's centroids in hash-based blocks, so no single task
        receives all of a very large cell.
        """
        members = df.select("id", "embedding", F.explode("cells").alias("cell"))
        cell_sizes = members.groupBy("cell").agg(F.count("*").alias("size"))
        members = SizedTable.of(cell_sizes).onto(members, "cell")
        members = members.withColumn("blocks", F.ceil(F.col("size") / self.max_sample))

        sample_key = uniform("id", "cell", seed=self.seed)
        large_cell_members = members.filter(F.col("size") >= 2 * self.cell_rows)
        candidates = large_cell_members.filter(
            sample_key < MAX_SAMPLES_PER_CELL / self.cell_rows
        )
        samples = top_k_per_group(candidates, ["cell"], [sample_key], self.max_sample)
        centroids = _repartition_and_group(samples, "cell").applyInArrow(
            lambda s: self._centroids(s), CENTROIDS_SCHEMA
        )

        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        centroids = written_copy(centroids).withColumn("block", block_ids)
        members = members.withColumn("block", F.pmod(F.hash("id"), "blocks"))
        cogrouped = _repartition_and_group(members, "cell", "block").cogroup(
            _repartition_and_group(centroids, "cell", "block")
        )
        subcells = cogrouped.applyInArrow(
            _assign_subcells, "id long, cell long, part long"
        )
        cells = subcells.groupBy("id").agg(
            F.collect_set(F.xxhash64("cell", "part")).alias("cells")
        )
        return df.drop("cells").join(cells, "id")

    def _centroids(self, sample_table: pa.Table) -> pa.Table:
        """Fit a cell's subcell centroids; none if a split saves little, as in a dense cluster."""
        sample = to_unit_matrix(sample_table.sort_by("rank")["embedding"])
        cells = self.fit(sample, sample_table["size"][0].as_py())
        num_subcells = (
            len(cells.centroids)
            if cells.compared_share(sample) <= MAX_COST_RATIO
            else 0
        )
        centroids = {
            **{
                name: pa.repeat(sample_table[name][0], num_subcells)
                for name in ("cell", "blocks")
            },
            "joined": np.full(num_subcells, cells.joined, np.int32),
            "number": np.arange(num_subcells),
            "centroid": from_matrix(cells.centroids[:num_subcells]),
        }
        return pa.table(centroids)


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _assign_subcells(members: pa.Table, centroids: pa.Table) -> pa.Table:
    """Return one row per member and assigned subcell. A cell without centroids is not split."""
    subcells = np.zeros((members.num_rows, 1), np.int64)
    if members.num_rows and centroids.num_rows:
        sorted_centroids = centroids.sort_by("number")
        cells = Cells(
            to_matrix(sorted_centroids["centroid"]),
            sorted_centroids["joined"][0].as_py(),
        )
        subcells = cells.nearest(to_unit_matrix(members["embedding"]))
    repeated = members.select(["id", "cell"]).take(
        np.arange(len(subcells)).repeat(subcells.shape[1])
    )
    return repeated.append_column("part", pa.array(subcells.ravel()))
