"""Ingest rating files from an inbox directory into a typed table, exactly once per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators.parsing import (
    BAD_LINE_SCHEMA,
    select_bad_lines,
    select_valid_rows,
    parse_ratings,
)
from reelwise.plans import sql
from reelwise.session import ConfigurableLimit, run_concurrently
from reelwise.sources.lines import (
    extract_source_file_name,
    with_line_numbers,
    restore_files,
    with_split_metadata,
    with_positions,
)
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.stored_tables import BatchTable
from reelwise.sources.tables import Tables
from reelwise.streaming.job import StreamJob, cached

RATING_SCHEMA = (
    "file_name string, user_id long, movie_id long, rating double, rated_at long"
)
# A backlog is processed in micro-batches of about this size, each committed separately.
MAX_BATCH_BYTES = ConfigurableLimit("spark.reelwise.ingestBatchBytes", 8 * 2**30)


def read_inbox_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the lines of all files under `inbox`. Files must be fully written, then moved in."""
    # By default Spark skips files over a week older than the newest, which a moved file may be.
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxBytesPerTrigger=MAX_BATCH_BYTES.get(spark),
    )
    return with_split_metadata(reader.text(inbox))


class RatingIngest(StreamJob):
    """Appends valid lines from `read_inbox_stream` to `ratings` and bad lines to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.ratings = BatchTable(spark, f"{folder}/ratings", RATING_SCHEMA)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", BAD_LINE_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A micro-batch's file splits are fixed, so positions are deterministic across scans.
        parsed = parse_ratings(with_line_numbers(with_positions(batch)))
        with cached(
            parsed.withColumn("file_name", extract_source_file_name(F.col("file_name")))
        ) as lines:
            run_concurrently(
                batch.sparkSession,
                lambda: self.ratings.append(
                    select_valid_rows(lines).drop("line_no"), batch_id
                ),
                lambda: self.quarantine.append(select_bad_lines(lines), batch_id),
            )


def ingest_rating_files(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Ingest the archived rating files over `num_runs` runs and return the typed table."""
    lines = Tables(spark, data_dir).rating_lines
    inbox = create_scratch_dir(spark, "inbox")
    job = RatingIngest(spark, create_scratch_dir(spark, "ingest"))
    for run_index in range(num_runs):
        restore_files(
            lines.filter(F.pmod(F.xxhash64("file_name"), num_runs) == run_index), inbox
        )
        job.run(read_inbox_stream(spark, inbox))
    return job.ratings.read()


INGEST_RATING_FILES_SQL = f"WITH {sql.RATING_RECORDS_CTE} SELECT * FROM rating_records"
