"""Arithmetic on vector columns of a known dimension.

Sums are unrolled because higher-order array functions do not support whole-stage code generation.
They accumulate left to right in double precision, like the numpy kernels, so both produce
bit-identical scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Derived scores are compared at this precision so that floating-point error cannot break a tie.
TIE_PRECISION_DECIMALS = 9


def dot(left_col: str, right_col: str, dim: int) -> Column:
    """Compute the dot product of two array columns."""
    return F.expr(
        " + ".join(f"double({left_col}[{i}]) * {right_col}[{i}]" for i in range(dim))
    )


def norm(vector_col: str, dim: int) -> Column:
    """Compute the L2 norm of an array column."""
    return F.sqrt(dot(vector_col, vector_col, dim))


def cosine(left_col: str, right_col: str, dim: int) -> Column:
    """Compute the cosine similarity of two array columns, or null if either is a zero vector."""
    return F.try_divide(
        dot(left_col, right_col, dim), norm(left_col, dim) * norm(right_col, dim)
    )


def distance(left_col: str, right_col: str, dim: int) -> Column:
    """Compute the Euclidean distance between two array columns."""
    squared_diffs = (
        f"pow(double({left_col}[{i}]) - {right_col}[{i}], 2)" for i in range(dim)
    )
    return F.sqrt(F.expr(" + ".join(squared_diffs)))


def is_nonzero_vector(vector_col: str) -> Column:
    """Check whether an array column has at least one non-zero element."""
    return (F.array_max(vector_col) != 0) | (F.array_min(vector_col) != 0)


def with_unit_vectors(df: DataFrame, dim: int) -> DataFrame:
    """Add the L2-normalised `features` as `direction`, dropping rows with a zero vector."""
    with_norm_df = df.filter(is_nonzero_vector("features")).withColumn(
        "norm", norm("features", dim)
    )
    return with_norm_df.select(
        *df.columns, F.expr("transform(features, x -> x / norm) AS direction")
    )
