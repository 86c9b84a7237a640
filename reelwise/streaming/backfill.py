"""Replay a stored table as a stream to backfill a streaming job's tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.tables import Tables

# Maximum rows per rewritten file, so that each micro-batch has enough files to read in parallel.
ROWS_PER_FILE = 250_000


def split_by_arrival_period(
    df: DataFrame, arrival_col: str, num_periods: int
) -> list[DataFrame]:
    """Split all rows into `num_periods` equal-length arrival date ranges, earliest first."""
    day = F.unix_date(F.col(arrival_col).cast("date")).cast("long")
    min_day, max_day = df.agg(
        F.zeroifnull(F.min(day)), F.zeroifnull(F.max(day))
    ).first()
    period = F.zeroifnull(
        F.floor((day - min_day) * num_periods / (max_day - min_day + 1))
    )
    return [df.filter(period == index) for index in range(num_periods)]


def replay(tables: Tables, table_name: str, num_batches: int = 3) -> DataFrame:
    """Stream all rows of a stored table, unchanged, in about `num_batches` micro-batches.

    A micro-batch consists of whole files. A table with enough files is streamed in place;
    otherwise it is first rewritten as smaller files in a scratch directory.
    """
    df = tables.read(table_name)
    folder = tables.path(table_name)
    if len(df.inputFiles()) < num_batches:
        folder = create_scratch_dir(tables.spark, "replay")
        rows_per_file = min(-(-df.count() // num_batches), ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder, mode="append"
        )
    return _read_in_micro_batches(df, folder, num_batches)


def replay_in_order(df: DataFrame, arrival_col: str, num_batches: int = 3) -> DataFrame:
    """Stream `df` like `replay`, but ordered by arrival period, earliest first.

    The file source reads the oldest files first, so the periods are written sequentially.
    """
    folder = create_scratch_dir(df.sparkSession, "replay")
    for period_df in split_by_arrival_period(df, arrival_col, num_batches):
        period_df.write.parquet(folder, mode="append")
    return _read_in_micro_batches(df, folder, num_batches)


def _read_in_micro_batches(
    source_df: DataFrame, folder: str, num_batches: int
) -> DataFrame:
    spark = source_df.sparkSession
    num_files = len(spark.read.schema(source_df.schema).parquet(folder).inputFiles())
    reader = spark.readStream.schema(source_df.schema)
    return reader.option("maxFilesPerTrigger", -(-num_files // num_batches)).parquet(
        folder
    )
