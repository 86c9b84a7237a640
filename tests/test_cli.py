import shutil
import uuid

import pytest

from reelwise.cli import main
from reelwise.streaming.ingest import RatingIngest
from reelwise.streaming.retraining import Retraining
from tests.support import assert_same_rows


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that runs a CLI command and collects the rows it saves."""

    def run_command(*args):
        path = str(tmp_path / uuid.uuid4().hex)
        main([*args, "--save", path])
        return spark.read.parquet(path).collect()

    return run_command


def test_end_to_end_from_raw_files_to_served_page(
    result_of, files, database, configure, tmp_path, capsys
):
    configure("spark.reelwise.jdbc.url", database.url)
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "output")
    main(["train", files[0], model_dir, "--iterations", "1", "--rank", "3"])
    main(["export-result", model_dir, output_dir, "--preview"])
    assert "|userId    |movieId|" in capsys.readouterr().out
    main(["export-history", files[0], output_dir])
    main(["export-mapping", files[1], output_dir])
    main(["load-database", output_dir, "--preview"])
    assert "Paper Moonrise (1995)" in capsys.readouterr().out
    assert_same_rows(
        result_of("served-page", "1"),
        [
            ("recommended", None, 10, "Paper Moonrise (1995)", None),
            ("recommended", None, 20, "Harbor", None),
            ("history", 1, 10, "Paper Moonrise (1995)", 10.0),
            ("history", 2, 20, "Harbor", 9.5),
        ],
    )


def test_missing_model_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been published"):
        main(["export-result", str(tmp_path), str(tmp_path)])
    with pytest.raises(SystemExit, match="nothing has been published"):
        main(["load-database", str(tmp_path)])


def test_individual_commands_run_after_full_refresh(
    spark, result_of, files, database, configure, tmp_path
):
    output_dir = str(tmp_path / "output")
    export_dir = str(tmp_path / "again")
    with open(files[0], "a") as ratings_file:
        ratings_file.write("2,10,1.0\n2,20,2.0\n")
    main(["full-refresh", *files, output_dir, "--iterations", "1"])
    configure("spark.reelwise.jdbc.url", database.url)
    main(["load-database", output_dir])
    main(["export-result", output_dir, export_dir])
    assert database.row_count(spark, "result") == 9
    assert_same_rows(spark.table("result"), database.read_table(spark, "result"))
    audience = result_of(
        "audience", output_dir, files[1], "--title", "Harbor, The (1995)"
    )
    assert [(row.movie_id, row.user_id) for row in audience if row.rank == 1] == [
        (20, 1)
    ]
    similar_pairs = result_of(
        "similar-users", files[0], str(tmp_path / "similar"), "--band-width", "2"
    )
    assert (1, 2, 2, 2 / 3) in similar_pairs


def test_validates_and_parses_raw_files(result_of, files, tmp_path):
    (report,) = result_of("validate", files[0], str(tmp_path))
    assert (report.good_lines, report.off_scale_lines, report.header_missing) == (
        4,
        2,
        False,
    )
    titles = {
        row.title for row in result_of("parse-catalogue", files[1], str(tmp_path))
    }
    assert titles == {"Paper Moonrise (1995)", "Harbor, The (1995)", None}


def test_sql_command_queries_latest_refresh(result_of, files, tmp_path, capsys):
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        main(["full-refresh", *files, output_dir, "--iterations", "1"])
    query = "SELECT title FROM result JOIN mapping USING (movieId) WHERE userId = '1'"
    assert_same_rows(
        result_of("sql", output_dir, query), [("Paper Moonrise (1995)",), ("Harbor",)]
    )
    main(["unused-folders", output_dir])
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_query_commands_read_input_tables(result_of, odd, tmp_path):
    assert len(result_of("query", "serving_gaps", odd.folder)) > 0
    assert {row.section for row in result_of("user-page", odd.folder, "45")} == {
        "history"
    }
    model_dir = str(tmp_path / "model")
    matrix_dir = str(tmp_path / "matrix")
    main(["import-model", odd.folder, model_dir])
    (tmp_path / "titles.csv").write_text("movieId,title\n1,Twin\n33,Twin\n2,Other\n")
    audience = result_of(
        "audience", model_dir, str(tmp_path / "titles.csv"), "--title", "Twin"
    )
    assert {row.movie_id for row in audience} == {1, 33}
    main(["store-matrix", model_dir, matrix_dir])
    assert len(result_of("user-scores", matrix_dir, "5")) == odd.model.movies.count()
    assert result_of("user-scores", matrix_dir, "404") == []


def test_ingest_and_retrain_process_new_files(spark, odd, files, tmp_path):
    landing_dir, store_dir, serving_dir = (
        tmp_path / name for name in ("inbox", "store", "serving")
    )
    landing_dir.mkdir()
    shutil.copy(files[0], landing_dir)
    main(["ingest", str(landing_dir), str(store_dir)])
    assert RatingIngest(spark, str(store_dir)).ratings.read().count() == 4
    main(
        ["retrain", odd.folder, str(landing_dir), str(serving_dir), "--iterations", "1"]
    )
    result_df = Retraining(spark, str(serving_dir)).edition().result.read()
    assert result_df.filter("user_id IN (5, 5000000000)").count() == 10
