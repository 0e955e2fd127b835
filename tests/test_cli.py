"""Test the command-line interface."""

import pytest
from starloom.cli import get_jobs, main
from starloom.sources.store import TableStore
from tests.helpers import build_zip_archive


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == get_jobs().keys()


def test_run_writes_result_alongside_job_tables(spark, awkward, tmp_path):
    main(["run", "pivot_ratings", awkward, "--output", str(tmp_path)])
    assert TableStore(spark, tmp_path).read("columns").count() == 10
    assert TableStore(spark, tmp_path / "result").read("pivot_ratings").columns[:2] == [
        "user_id",
        "top_01",
    ]


def test_show_displays_tables_loaded_from_archives(spark, tmp_path, capsys):
    uploads_dir = tmp_path / "uploads"
    output_dir = str(tmp_path / "tables")
    uploads_dir.mkdir()
    members = {
        "export/ratings.dat": b"1::2::3.5::4\n",
        "export/movies.dat": b"2::Invented (1990)::Saga\n",
    }
    (uploads_dir / "export.zip").write_bytes(build_zip_archive(members))
    main(["load", "archives", str(uploads_dir), output_dir])
    main(["show", output_dir, "rated_movies"])
    assert "Invented (1990)" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no table films, only .*movies"):
        main(["show", output_dir, "films"])


def test_show_exits_with_error_when_directory_has_no_tables(spark, tmp_path):
    with pytest.raises(SystemExit, match="no stored tables"):
        main(["show", str(tmp_path)])
