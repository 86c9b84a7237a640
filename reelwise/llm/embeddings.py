"""Validate a table of embeddings before indexing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import to_matrix, normalize_rows
from reelwise.llm.frames import bounded_sample


@dataclass(frozen=True)
class Embeddings:
    """The valid rows of an embeddings table, with their count, dimension and maximum L2 norm.

    A vector is invalid if it or its vec_id is null, if it is empty or zero, if it has a null or
    non-finite component, or if its dimension is not the most common one (ties go to the largest).
    """

    rows: DataFrame
    count: int
    dimensions: int
    largest_norm: float

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        squared_norm = F.aggregate(
            "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        # A null component makes the squared norm null, and Spark orders NaN above infinity.
        is_valid = squared_norm.between(np.finfo(float).tiny, np.finfo(float).max)
        valid_df = df.filter(F.col("vec_id").isNotNull() & is_valid)
        dimension_stats = valid_df.groupBy(F.size("embedding").alias("dimensions"))
        dimension_stats = dimension_stats.agg(
            F.count("*").alias("count"), F.sqrt(F.max(squared_norm))
        )
        most_common = dimension_stats.orderBy(
            F.desc("count"), F.desc("dimensions")
        ).first()
        dimensions, count, largest_norm = most_common or (1, 0, 1.0)
        valid_df = valid_df.withColumn("vec_id", F.col("vec_id").cast("long"))
        return cls(
            valid_df.filter(F.size("embedding") == dimensions),
            count,
            dimensions,
            largest_norm,
        )

    def sample(self, max_rows: int, seed: int) -> DataFrame:
        return bounded_sample(self.rows, "vec_id", self.count, max_rows, seed)


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of valid vectors to a float64 matrix with L2-normalised rows."""
    return normalize_rows(to_matrix(vectors))
