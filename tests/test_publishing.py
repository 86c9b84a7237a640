"""Tests for exports, JDBC reads and writes, and the full refresh."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelwise.model import Settings
from reelwise.plans import intake, pages, refresh
from reelwise.session import create_small_dataframe
from reelwise.sources.database import Database
from reelwise.sources.quarantine import BadLinesError
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    collect_user_and_movie_vectors,
    reference_top_movies,
)

HISTORY_ROWS = [
    ("1", "10", "10.0"),
    ("1", "20", "9.5"),
    ("1", "99", "4.5"),
    ("5000000000", "10", "4.0"),
]
FAST_SETTINGS = Settings(iterations=1)


def titles(spark, rows):
    return {
        "mapping": create_small_dataframe(spark, rows, "movieId string, title string")
    }


@pytest.mark.parametrize("connections", [3, 16])
def test_parallel_jdbc_round_trip_transfers_each_row_once(spark, database, connections):
    database = replace(database, connections=connections)
    rows = [(str(movie), "Title") for movie in range(-5, 200)] + [("odd", None)]
    database.replace_tables(spark, titles(spark, rows))
    df = database.read_table(spark, "mapping")
    assert_same_rows(df, rows)
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == connections
        and max(partition_sizes) < 2 * len(rows) / connections
    )


def test_replace_tables_accepts_empty_dataframe(spark, database):
    original_df = titles(spark, [("10", "Paper Moonrise")])["mapping"]
    for empty_df in original_df.filter("false"), original_df.repartition(3).filter(
        "movieId = '11'"
    ):
        database.replace_tables(spark, {"mapping": original_df})
        database.replace_tables(spark, {"mapping": empty_df})
        assert database.row_count(spark, "mapping") == 0


def test_failed_load_leaves_existing_tables_intact(spark, database, monkeypatch):
    history_df = create_small_dataframe(
        spark, HISTORY_ROWS, "userId string, movieId string, rating string"
    )
    catalogue = [(str(movie), f"Title {movie}") for movie in range(100)]
    existing = {
        "result": history_df.drop("rating"),
        "history": history_df,
        **titles(spark, catalogue),
    }
    database.replace_tables(spark, existing)
    oversized_id_tables = titles(spark, [("1", "New"), ("9" * 30, "New")])
    with pytest.raises(Exception, match="truncation"):
        database.replace_tables(
            spark,
            {name: existing[name].limit(1) for name in existing} | oversized_id_tables,
        )
    for name, expected_df in existing.items():
        assert_same_rows(database.read_table(spark, name), expected_df)
    assert database.row_count(spark, "sys.systables WHERE tabletype = 'T'") == len(
        existing
    )

    fetched_dfs = []
    monkeypatch.setattr(
        pages, "served_pages", lambda *tables: fetched_dfs.extend(tables) or tables[0]
    )
    pages.read_page_from_database(spark, database, 1)
    assert_same_rows(fetched_dfs[-1], [catalogue[movie] for movie in (10, 20, 99)])


def test_task_retry_does_not_leave_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    rows = [("1", None), ("odd", "x" * 50_000)]
    database.replace_tables(spark, titles(spark, rows))
    assert_same_rows(database.read_table(spark, "mapping"), rows)


def test_credentials_are_read_from_config_and_hidden_from_repr(spark, configure):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy values.
    configure("spark.reelwise.jdbc.url", "jdbc:mysql://db.example/movies")
    configure("spark.reelwise.jdbc.password", "not-a-password")
    database = Database.from_settings(spark)
    assert database == Database(
        "jdbc:mysql://db.example/movies", {"password": "not-a-password"}
    )
    assert "not-a-password" not in repr(database)


def test_downstream_steps_use_refreshed_model(spark, odd):
    rows = refresh.reuse_refresh_output(spark, odd.folder).collect()
    users, movies = collect_user_and_movie_vectors(rows)
    catalogue = (
        connect_duckdb(odd)
        .sql(intake.PARSE_CATALOGUE_SQL)
        .select("movie_id, title")
        .fetchall()
    )
    for side, key, _, actual_titles, top_ids in rows:
        if side == "user":
            expected = sorted(
                movie for _, movie, _ in reference_top_movies(users[key], movies)
            )
            assert (actual_titles, top_ids) == (None, expected)
        else:
            expected_titles = {
                title for movie, title in catalogue if movie == key and title
            }
            assert actual_titles == sorted(expected_titles)
            expected = [score for *_, score in reference_top_movies(movies[key], users)]
            assert [users[user] @ movies[key] for user in top_ids] == pytest.approx(
                expected
            )


def test_invalid_catalogue_fails_refresh_before_model_is_saved(spark, files, tmp_path):
    output_dir = tmp_path / "output"
    with pytest.raises(FileNotFoundError, match="typo.csv"):
        refresh.refresh(spark, files[0], str(tmp_path / "typo.csv"), str(output_dir))
    assert not output_dir.exists()
    (tmp_path / "movies.csv").write_text("movieId,title\nmade-up broken line\n")
    with pytest.raises(BadLinesError):
        refresh.refresh(
            spark,
            *files,
            str(output_dir),
            settings=Settings(iterations=500),
            strict=True,
        )
    assert not list(output_dir.rglob("model"))


def test_user_id_filter_is_pushed_down_to_scan(spark, odd):
    page_df = pages.user_page(spark, odd.folder, user_id=404)
    assert page_df.collect() == []
    assert "EqualTo(user_id,404)" in get_executed_plan(page_df)
    with pytest.raises(ValueError):
        pages.user_page(spark, odd.folder, user_id="5 OR 1=1")
