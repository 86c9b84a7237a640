"""Tests for raw file ingestion. The malformed lines are synthetic."""

import gzip

import pytest

from reelwise.operators.parsing import (
    select_valid_rows,
    parse_ratings,
    parse_short_titles,
)
from reelwise.plans.intake import read_catalogue, read_ratings
from reelwise.sources.lines import split_into_chunks, read_lines
from reelwise.sources.quarantine import BadLinesError
from tests.odd_tables import (
    BAD_RATING_LINES,
    GOOD_RATING_LINES,
    MOVIE_LINES,
    RATING_HEADER,
)
from tests.support import assert_same_rows, get_file_mtimes


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines = [f"line {line_no}" for line_no in range(1, 401)]
    (tmp_path / "a b+c.csv").write_text("\r\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines[:7]).encode())
    )
    rows = read_lines(spark, str(tmp_path)).collect()
    assert_same_rows(
        [(row.file_name.rpartition("/")[2], row.line_no, row.line) for row in rows],
        [("a b+c.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
        + [
            ("packed.csv.gz", line_no, line)
            for line_no, line in enumerate(lines[:7], 1)
        ],
    )


def test_rating_lines_are_parsed_or_quarantined_with_location_and_reason(
    spark, tmp_path
):
    path = tmp_path / "ratings.csv"
    quarantine_dir = str(tmp_path / "quarantine")
    lines = [RATING_HEADER, *BAD_RATING_LINES, RATING_HEADER, *GOOD_RATING_LINES]
    path.write_text("\n".join(lines))
    assert_same_rows(
        read_ratings(spark, str(path), quarantine_dir),
        [
            (7, -3, 4.5, 12),
            (1, 2, 4.0, None),
            (1, 2, 4.0, None),
            (1, 3, 10.0, None),
            (1, 4, -1.0, None),
            (1, 5, 3.75, None),
            (999_999_999_999_999_999, 6, 0.0, -5),
            (2, 7, 2.5, 1_700_000_000),
        ],
    )
    assert_same_rows(
        spark.read.parquet(quarantine_dir).drop("rejected_at"),
        [
            (f"file:{path}", line_no, *bad_record)
            for line_no, bad_record in enumerate(BAD_RATING_LINES.items(), 2)
        ],
    )


def test_quarantine_writes_are_idempotent(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    quarantine_dir = tmp_path / "quarantine"
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text(f"{RATING_HEADER}\nbroken\nbroken\n")
    read_ratings(spark, str(landing_dir), str(quarantine_dir))
    mtimes_before = get_file_mtimes(quarantine_dir)
    read_ratings(spark, str(landing_dir), str(quarantine_dir))
    assert get_file_mtimes(quarantine_dir) == mtimes_before
    (landing_dir / "second.csv").write_text(f"{RATING_HEADER}\nbroken\n")
    read_ratings(spark, str(landing_dir), str(quarantine_dir))
    assert spark.read.parquet(str(quarantine_dir)).count() == 3


def test_chunked_parsing_matches_whole_file_parsing(odd):
    chunks_df = split_into_chunks(odd.rating_lines, volume_lines=40)
    assert (
        max(row["count"] for row in chunks_df.groupBy("file_name").count().collect())
        <= 41
    )
    expected_df, actual_df = (
        parse_ratings(lines_df).filter("kind != 'header'").drop("file_name")
        for lines_df in (odd.rating_lines, chunks_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_catalogue_parsing_follows_csv_quoting_rules(spark, tmp_path):
    path = tmp_path / "movies.csv"
    quarantine_dir = str(tmp_path / "quarantine")
    path.write_text("\n".join(MOVIE_LINES) + "\n")
    rows = read_catalogue(spark, str(path), quarantine_dir).collect()
    movies = {row.movie_id: (row.title, row.genres) for row in rows}
    assert movies[1] == ("Harbor, The (1995)", "Drama")
    assert movies[2] == ('Say "Hi" (2001)', "Comedy")
    assert movies[4] == (" Padded ", None)
    assert movies[6] == (None, None)
    assert movies[8] == ("Back\\slash\\", 'Mid"quote')
    assert movies[901] == ('long, "title" ' * 2000, "Drama")
    reasons = [
        row.reason
        for row in spark.read.parquet(quarantine_dir).orderBy("line_no").collect()
    ]
    assert reasons == [*["bad_quoting"] * 3, *["bad_number"] * 2, "short", "blank"]
    with pytest.raises(BadLinesError, match="movies.csv, line 16: bad_quoting"):
        read_catalogue(spark, str(path), quarantine_dir, strict=True)


def test_short_titles_are_truncated_at_first_comma(odd):
    titles = dict(
        select_valid_rows(parse_short_titles(odd.movie_lines))[
            ["movie_id", "title"]
        ].collect()
    )
    assert [titles[movie] for movie in (1, 2, 4, 5)] == [
        "Harbor",
        "Say Hi (2001)",
        "Padded",
        None,
    ]
