"""Quarantine malformed input lines, or fail on them in strict mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.parsing import (
    BAD_LINE_SCHEMA,
    select_bad_lines,
    select_valid_rows,
)
from reelwise.sources.files import exists
from reelwise.sources.scratch import written_copy


class BadLinesError(ValueError):
    """Raised in strict mode when the input contains a line that cannot be parsed."""


def quarantine_bad_lines(
    parsed: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Append bad lines and their rejection reasons to `quarantine_path`; return all parsed lines.

    Lines already quarantined are skipped, so reruns are idempotent. The parsed lines are
    materialized to avoid parsing them again downstream. In strict mode, a bad line raises
    `BadLinesError` instead, before any output is written.
    """
    materialized = written_copy(parsed)
    if strict and (
        bad_line := select_bad_lines(materialized)
        .orderBy("file_name", "line_no")
        .first()
    ):
        raise BadLinesError(
            f"{bad_line.file_name}, line {bad_line.line_no}: {bad_line.reason}"
        )
    spark = parsed.sparkSession
    rejected = select_bad_lines(materialized)
    if exists(spark, quarantine_path):
        already_quarantined = spark.read.schema(BAD_LINE_SCHEMA).parquet(
            quarantine_path
        )
        rejected = written_copy(
            rejected.join(already_quarantined, rejected.columns, "left_anti")
        )
        if rejected.isEmpty():
            return materialized
    rejected.withColumn("rejected_at", F.current_timestamp()).write.parquet(
        quarantine_path, "append"
    )
    return materialized


def quarantine_and_get_valid_rows(
    parsed: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Run `quarantine_bad_lines` and return only the valid rows."""
    return select_valid_rows(quarantine_bad_lines(parsed, quarantine_path, strict))
