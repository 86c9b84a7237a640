"""Small-file utilities for any file system supported by Spark's Hadoop client."""

from bisect import bisect_left
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a URI or plain path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def count_sequential_paths(spark: SparkSession, path_fn: Callable[[int], str]) -> int:
    """Count the existing paths numbered 0, 1, 2, ..., assuming the sequence has no gaps.

    A stream adds one path per micro-batch, so this uses binary search instead of a listing.
    """
    bound = 1
    while exists(spark, path_fn(bound - 1)):
        bound *= 2
    return bisect_left(
        range(bound), True, bound // 2, key=lambda n: not exists(spark, path_fn(n))
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, text: str, draft: str, path: str
) -> None:
    """Atomically create a text file by writing to the temporary path `draft` and renaming it."""
    fs, temp_path = resolve_hadoop_path(spark, draft)
    _, target_path = resolve_hadoop_path(spark, path)
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another run has written {path}")
