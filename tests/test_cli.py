"""Tests for running batch jobs, streaming jobs and the CSV recommenders from the CLI."""

import pytest

from reelrank.cli import main
from reelrank.streaming import ratings_sql
from tests.support import assert_same_rows, run_sql


def test_streaming_job_processes_backlog_and_writes_result(spark, odd_dir, tmp_path):
    main(
        [
            "stream_daily_rmse",
            odd_dir,
            "--output-dir",
            str(tmp_path / "state"),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(ratings_sql.DAILY_ERROR, odd_dir),
    )


@pytest.fixture
def csv_folder(tmp_path):
    movies = [
        "movieId,title,genres",
        "1,Harbor,Drama",
        "2,Orbit,Comedy",
        "3,Quay,Drama",
        "4,Harbor 2,Drama|Comedy",
    ]
    (tmp_path / "movies.csv").write_text("\n".join(movies))
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating\n1,1,5\n1,2,5\n")
    (tmp_path / "ignored.txt").write_text("Comedy\n")
    return tmp_path


def test_similar_prints_numbered_matches_and_accepts_stop_words(
    spark, csv_folder, capsys
):
    options = [
        "--choice",
        "2",
        "--top-k",
        "2",
        "--stop-words",
        str(csv_folder / "ignored.txt"),
    ]
    main(["similar", str(csv_folder / "movies.csv"), "harb", *options])
    matches, recommendations = (
        capsys.readouterr().out.replace(" ", "").split("request_id")
    )
    assert "|1|Harbor|false|" in matches and "|2|Harbor2|true|" in matches
    assert (
        "Quay" in recommendations
        and "Orbit" not in recommendations
        and "Harbor2" not in recommendations
    )


def test_favorite_prints_matches_and_accepts_model_settings(
    spark, csv_folder, capsys, caplog
):
    main(
        [
            "favorite",
            str(csv_folder),
            "harb",
            "--rank",
            "3",
            "--iterations",
            "2",
            "--reg-param",
            "0.5",
        ]
    )
    matches, recommendations = capsys.readouterr().out.split("request_id")
    assert (
        matches.count("true") == 2
        and "Orbit" in recommendations
        and "Harbor" not in recommendations
    )
    assert "n_factors=3, n_iterations=2, reg_param=0.5" in caplog.text
