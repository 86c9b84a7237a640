"""Parsers that convert raw CSV lines into typed rows.

Each parser takes (file_name, line_no, line) and labels every line with its `kind`. For valid lines,
typed fields replace the raw text. A file's first line is treated as its header, as is any later
line equal to it, which handles concatenated files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_off_scale
from reelwise.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    integer_or_null,
    trim_to_null,
)
from reelwise.operators.joins import join_lookup
from reelwise.session import spread

RATING_HEADER = "userId,movieId,rating,timestamp"
BAD_LINE_SCHEMA = "file_name string, line_no long, line string, reason string"

RATING_RECORD_PATTERN = (
    rf"\A *{INTEGER_PATTERN} *, *{INTEGER_PATTERN} *, *{DECIMAL_PATTERN} *(?:,|\z)"
)
# Matches a quoted field (with quotes escaped by doubling) or one that does not start with a quote.
# Possessive quantifiers keep matching linear-time and avoid stack overflows on any input.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
CSV_RECORD_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, each with its file_name and line_no."""
    return parsed_df.filter(F.col("kind") == "good").drop("kind", "line")


def select_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their location and rejection reason."""
    rejected = parsed_df.filter((F.col("kind") != "good") & (F.col("kind") != "header"))
    return rejected.select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def _parse_lines(
    lines: DataFrame,
    well_formed: Column,
    faults: dict[str, Column],
    fields: dict[str, Column],
) -> DataFrame:
    """Classify each line and extract `fields` from the valid ones.

    A malformed line that is not blank and matches none of `faults` is labelled `bad_number`.
    """
    with_header = spread(lines, "line_no")
    if "first_line" not in lines.columns:
        first_line = F.min_by("line", "line_no").alias("first_line")
        with_header = join_lookup(
            with_header, lines.groupBy("file_name").agg(first_line), ["file_name"]
        )
    kind = F.when(F.col("line") == F.col("first_line"), "header").when(
        well_formed, "good"
    )
    for reason, condition in {"blank": F.trim("line") == "", **faults}.items():
        kind = kind.when(condition, reason)
    is_valid = F.col("kind") == "good"
    return with_header.withColumn("kind", kind.otherwise("bad_number")).select(
        "file_name",
        "line_no",
        "kind",
        F.when(~is_valid, F.col("line")).alias("line"),
        *(F.when(is_valid, value).alias(name) for name, value in fields.items()),
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Read user_id, movie_id, rating and an optional rated_at; further fields are ignored.

    Quotes mean nothing in these files, and the rating scale is not checked.
    """
    line = F.col("line")
    return _parse_lines(
        lines,
        well_formed=line.rlike(RATING_RECORD_PATTERN),
        faults={"short": ~_has_field(line, 2)},
        fields={
            "user_id": _extract_plain_field(line, 0).try_cast("long"),
            "movie_id": _extract_plain_field(line, 1).try_cast("long"),
            "rating": _extract_plain_field(line, 2).try_cast("double"),
            "rated_at": F.when(
                _has_field(line, 3), integer_or_null(_extract_plain_field(line, 3))
            ),
        },
    )


def _has_field(line: Column, index: int) -> Column:
    return F.substring_index(line, ",", index) != line


def _extract_plain_field(line: Column, index: int) -> Column:
    """Extract a field that is known to exist. Unlike `split`, this scans bytes without decoding."""
    return F.substring_index(F.substring_index(line, ",", index + 1), ",", -1)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Read movie_id, title and genres as real CSV, keeping commas, quotes and spaces."""
    line = F.col("line")
    has_valid_quoting = line.rlike(CSV_RECORD_PATTERN)
    return _parse_lines(
        lines,
        well_formed=has_valid_quoting & line.rlike(rf'\A("?) *{INTEGER_PATTERN} *\1,'),
        faults={
            "bad_quoting": ~has_valid_quoting,
            "short": ~line.rlike(rf"\A{CSV_FIELD_PATTERN},"),
        },
        fields={
            "movie_id": _extract_csv_field(0).try_cast("long"),
            "title": _extract_csv_field(1),
            "genres": _extract_csv_field(2),
        },
    )


def _extract_csv_field(index: int) -> Column:
    """Extract and unquote a field of a well-formed record; null if it is empty or missing."""
    raw = F.regexp_extract(
        "line", rf"\A(?:{CSV_FIELD_PATTERN},){{{index}}}({CSV_FIELD_PATTERN})", 1
    )
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(raw.startswith('"'), unquoted).otherwise(raw), F.lit(""))


def parse_short_titles(lines: DataFrame) -> DataFrame:
    """Parse movie_id and title using the rule that existing consumers of the mapping rely on.

    All quotes are removed before the line is split, so a title is truncated at its first comma.
    """
    unquoted_line = F.replace("line", F.lit('"'))
    return _parse_lines(
        lines,
        well_formed=unquoted_line.rlike(rf"\A *{INTEGER_PATTERN} *,"),
        faults={"short": ~_has_field(unquoted_line, 1)},
        fields={
            "movie_id": _extract_plain_field(unquoted_line, 0).try_cast("long"),
            "title": trim_to_null(_extract_plain_field(unquoted_line, 1)),
        },
    )


def build_rating_file_report(parsed_df: DataFrame) -> DataFrame:
    """Report each rating file's line counts by kind, off-scale ratings and missing-header flag."""
    kind = F.col("kind")
    kinds = ("header", "blank", "short", "bad_number", "good")
    return parsed_df.groupBy("file_name").agg(
        F.count("*").alias("total_lines"),
        *(F.count_if(kind == name).alias(f"{name}_lines") for name in kinds),
        F.count_if(is_off_scale()).alias("off_scale_lines"),
        F.bool_or((kind == "header") & (F.col("line") != RATING_HEADER)).alias(
            "header_missing"
        ),
    )
