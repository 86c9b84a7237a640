"""Validation and ingestion of raw input files."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.parsing import (
    parse_movies,
    parse_ratings,
    build_rating_file_report,
)
from reelwise.plans import sql
from reelwise.sources.lines import LineSource, read_lines
from reelwise.sources.quarantine import (
    quarantine_and_get_valid_rows,
    quarantine_bad_lines,
)
from reelwise.sources.scratch import create_scratch_dir
from reelwise.sources.tables import Tables


def read_ratings(
    spark: SparkSession, files: LineSource, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Rating files as (user_id, movie_id, rating, rated_at); bad lines go to `quarantine`."""
    valid_df = quarantine_and_get_valid_rows(
        parse_ratings(read_lines(spark, files)), quarantine_path, strict
    )
    return valid_df.drop("file_name", "line_no")


def read_catalogue(
    spark: SparkSession, files: LineSource, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Catalogue files as (file_name, line_no, movie_id, title, genres), with titles kept whole."""
    return quarantine_and_get_valid_rows(
        parse_movies(read_lines(spark, files)), quarantine_path, strict
    )


def check_rating_files(
    spark: SparkSession, files: LineSource, quarantine_path: str
) -> DataFrame:
    """Write malformed rating lines to `quarantine_path` and return a validation report per file."""
    return build_rating_file_report(
        quarantine_bad_lines(parse_ratings(read_lines(spark, files)), quarantine_path)
    )


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each raw rating file by category and quarantine the malformed ones."""
    quarantine_path = f"{create_scratch_dir(spark, 'validation')}/quarantine"
    return check_rating_files(
        spark, Tables(spark, data_dir).rating_lines, quarantine_path
    )


VALIDATE_RATING_FILES_SQL = f"""
WITH {sql.RATING_RECORDS_CTE}
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (kind = 'bad_number') AS bad_number_lines,
       count(*) FILTER (kind = 'good') AS good_lines,
       count(*) FILTER (kind = 'good' AND 2 * try_cast(f[3] AS DOUBLE)
                        NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS off_scale_lines,
       min(first_line) <> 'userId,movieId,rating,timestamp' AS header_missing
FROM rating_kinds GROUP BY file_name
"""


def parse_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalogue into a typed table, preserving commas and quotes in titles."""
    quarantine_path = f"{create_scratch_dir(spark, 'catalogue')}/quarantine"
    return read_catalogue(
        spark, Tables(spark, data_dir).movie_lines, quarantine_path
    ).drop("file_name")


PARSE_CATALOGUE_SQL = f"WITH {sql.MOVIE_RECORDS_CTE} SELECT * FROM movie_records"
