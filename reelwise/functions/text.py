"""Column expressions for parsing and formatting numbers and labels as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number formats accepted in input files. Eighteen digits always fit in a bigint.
INTEGER_PATTERN = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"

# Placeholder the catalogue uses for an empty genre list.
NO_GENRES = "(no genres listed)"


def integer_or_null(field: Column) -> Column:
    """Parse the field as a bigint, ignoring surrounding spaces; return null if it is not an integer."""
    return F.when(field.rlike(rf"\A *{INTEGER_PATTERN} *\z"), field.try_cast("long"))


def named_id(entry: Column) -> Column:
    """Parse `entry` as an id in canonical decimal form; return null for ' 7', '007' or '+7'."""
    parsed_id = entry.try_cast("long")
    return F.when(parsed_id.cast("string") == entry, parsed_id)


def plain_decimal(number: Column) -> Column:
    """Format a finite double as the shortest decimal string that round-trips, such as 4.0 or 0.0001.

    A string cast works for typical values, but uses scientific notation for very large and very
    small ones and can emit an extra digit for long ones.
    """
    text = number.cast("string")
    is_cast_safe = (F.length(text) <= 15) & ~text.contains("E")
    return F.when(is_cast_safe, text).otherwise(_format_plain_decimal(number))


def _format_plain_decimal(number: Column) -> Column:
    magnitude = F.abs(number)
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda precision: F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit("e")), magnitude
        ),
    )
    exact_candidates = F.filter(
        candidates, lambda text: text.try_cast("double") == magnitude
    )
    shortest = F.get(
        F.transform(F.slice(exact_candidates, 1, 1), _expand_scientific_notation), 0
    )
    return F.concat(F.when(number < 0, "-").otherwise(""), shortest)


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific to decimal notation, e.g. 1.25e+04 to 12500.0 and 1.25e-04 to 0.000125."""
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    digits = F.concat(
        F.repeat(F.lit("0"), -exponent),
        F.replace(F.substring_index(scientific, "e", 1), F.lit(".")),
    )
    num_integer_digits = F.greatest(exponent, F.lit(0)) + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), num_integer_digits + 1), "0")
    return F.overlay(padded, F.lit("."), num_integer_digits + 1, 0)


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def genre_names(genres: Column) -> Column:
    """Split a '|'-delimited list into distinct genres, dropping empty entries and `NO_GENRES`."""
    return F.array_except(F.split(genres, r"\|"), F.array(F.lit(""), F.lit(NO_GENRES)))
