from types import SimpleNamespace

import pytest

from tests.builders import append_rows, csv_text, incident, write_files
from touchline import cli
from touchline.session import CHECKPOINT_SETTING, resolve_output_dir, get_shared_dir


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in [*cli.discover_table_jobs(), "merge_league_folders"]
    )


def test_options_are_passed_to_job(spark, run, tmp_path):
    append_rows(tmp_path, incidents=[incident(), incident(league="BBB")])
    run(
        "final_ratings",
        tmp_path,
        "--leagues",
        "BBB",
        "--k-factor",
        10,
        "--home-advantage",
        0,
        "--save-to",
        tmp_path / "out",
    )
    saved_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((row.league, row.rating) for row in saved_rows) == [
        ("BBB", 1495),
        ("BBB", 1505),
    ]


def test_merge_prints_output_paths(run, tmp_path, capsys):
    data_dir = write_files(
        tmp_path / "data",
        {f"{league}/a.csv": csv_text(incident()) for league in ("ENG", "FRA", "SPA")},
    )
    run("merge_league_folders", data_dir, "--output-dir", tmp_path)
    assert capsys.readouterr().out.splitlines() == [
        f"{n}\t{tmp_path}/{n}_combined.csv" for n in ("ENG", "FRA", "SPA")
    ]


def test_table_jobs_read_imported_league_folders(run, tmp_path, capsys):
    data_dir = write_files(tmp_path / "data", {"AAA/a.csv": csv_text(incident())})
    run(
        "import_league_folders",
        data_dir,
        "--leagues",
        "AAA",
        "--output-dir",
        tmp_path / "tables",
    )
    run("final_ratings", tmp_path / "tables")
    assert "1511.60" in capsys.readouterr().out


def test_output_dir_defaults_to_shared_dir(spark):
    assert resolve_output_dir(spark, None, "job").startswith(
        spark.conf.get(CHECKPOINT_SETTING) + "/job-"
    )


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
