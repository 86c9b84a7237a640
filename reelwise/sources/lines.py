"""Read and write raw text files as DataFrames of (file_name, line_no, line)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.operators.joins import join_lookup
from reelwise.sources.files import resolve_hadoop_path
from reelwise.sources.scratch import written_copy

# Jobs that parse raw files accept either a DataFrame of lines or a path to the files.
LineSource = DataFrame | str


def read_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read a file, directory or glob as numbered lines. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    # Materialize the positions: they depend on the input splits, which can differ between scans.
    return with_line_numbers(
        written_copy(with_positions(with_split_metadata(spark.read.text(source))))
    )


def require_files(spark: SparkSession, source: LineSource) -> None:
    """Fail fast if a path matches no files, before a job spends time on its other inputs."""
    if isinstance(source, str):
        fs, hadoop_path = resolve_hadoop_path(spark, source)
        if not fs.globStatus(hadoop_path):
            raise FileNotFoundError(f"there is no file at {source}")


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and input split start offset to each line of a text scan."""
    return text_df.select(
        _percent_decode(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a `position` column that is consecutive within each input split."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based line number per file and the file's `first_line`, without shuffling the lines.

    One pass computes each split's line count and first line; only those aggregates are shuffled.
    """
    split_key = ["file_name", "split_start"]
    split_stats = lines.groupBy(*split_key).agg(
        F.min("position").alias("first"),
        F.count("*").alias("size"),
        F.min_by("line", "position").alias("first_line"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    offset = (F.sum("size").over(file_window) - F.col("size") - F.col("first")).alias(
        "shift"
    )
    split_offsets = split_stats.select(
        *split_key, offset, F.first("first_line").over(file_window).alias("first_line")
    )
    return join_lookup(lines, split_offsets, split_key).select(
        "file_name",
        (F.col("position") + F.col("shift") + 1).alias("line_no"),
        "line",
        "first_line",
    )


def restore_files(lines: DataFrame, output_dir: str) -> None:
    """Write lines back out as text, with each source file in its own `delivery=NAME` partition.

    Each file is written by a single task. If files may be split, apply `split_into_chunks` first.
    """
    (
        lines.withColumnRenamed("file_name", "delivery")
        .repartition("delivery")
        .sortWithinPartitions("delivery", "line_no")
        .select("delivery", "line")
        .write.mode("append")
        .partitionBy("delivery")
        .text(output_dir)
    )


def split_into_chunks(lines: DataFrame, volume_lines: int = 1_000_000) -> DataFrame:
    """Split large files into chunks NAME, NAME.1, NAME.2, ..., repeating the first line in each.

    The chunks parse to the same rows as the original file and can be written in parallel.
    """
    first_lines = lines.groupBy("file_name").agg(
        F.min(F.struct("line_no", "line")).alias("first")
    )
    chunk_index = F.floor((F.col("line_no") - F.col("first.line_no")) / volume_lines)
    chunk_name = F.concat_ws(".", "file_name", F.nullif(chunk_index, F.lit(0)))
    chunked = join_lookup(lines, first_lines, ["file_name"]).withColumn(
        "file_name", chunk_name
    )
    headers = chunked.filter(chunk_index > 0).select("file_name", "first.*").distinct()
    return chunked.select(*headers.columns).union(headers)


def extract_source_file_name(path: Column) -> Column:
    """Return the source file name recorded by `restore_files`, falling back to the base name."""
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    partition_value = _percent_decode(F.substring_index(parent_dir, "=", -1))
    base_name = F.substring_index(path, "/", -1)
    return F.when(parent_dir.startswith("delivery="), partition_value).otherwise(
        base_name
    )


def _percent_decode(path: Column) -> Column:
    """Decode percent escapes. Unlike in a URL query string, plus signs are preserved."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)
