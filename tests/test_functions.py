from datetime import date

import numpy as np
from pyspark.sql import functions as F

from reelwise.functions.dates import to_epoch_seconds, utc_date
from reelwise.functions.text import genre_names, named_id, plain_decimal
from reelwise.session import create_small_dataframe


def apply_column_function(spark, function, data_type, values):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_plain_decimal_uses_shortest_form_without_exponent(spark):
    rng = np.random.default_rng(0)
    values = [
        4.0,
        4.5,
        -1.0,
        0.0,
        0.1 + 0.2,
        1e7,
        1e-4,
        -2.5e-9,
        2e23,
        1e18,
        1.7e308,
        5e-324,
    ]
    values += (rng.normal(size=300) * 10.0 ** rng.integers(-12, 16, 300)).tolist()
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert apply_column_function(spark, plain_decimal, "double", values) == expected


def test_named_id_parses_only_canonical_integers(spark):
    valid_ids = {"5": 5, "-5": -5, "0": 0, str(2**63 - 1): 2**63 - 1}
    invalid_ids = ["05", " 5", "5 ", "+5", "5.0", "-0", str(2**63), "", None]
    actual = apply_column_function(
        spark, named_id, "string", [*valid_ids, *invalid_ids]
    )
    assert actual == [*valid_ids.values(), *(None for _ in invalid_ids)]


def test_genre_names_drops_duplicates_and_placeholders(spark):
    raw_genres = ["War||War|Drama|", "(no genres listed)", "", None]
    assert apply_column_function(spark, genre_names, "string", raw_genres) == [
        ["War", "Drama"],
        [],
        [],
        None,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    actual = apply_column_function(
        spark, utc_date, "long", [-1, 0, 86_399, 86_400, 2**63 - 1, None]
    )
    assert actual == [
        date(1969, 12, 31),
        *[date(1970, 1, 1)] * 2,
        date(1970, 1, 2),
        None,
        None,
    ]


def test_epoch_seconds_are_unaffected_by_dst_gap(spark):
    def parse_epoch_seconds(column):
        return to_epoch_seconds(column.cast("timestamp_ntz"))

    assert apply_column_function(
        spark, parse_epoch_seconds, "string", ["2023-03-12 02:30:00.999999"]
    ) == [1_678_588_200]
