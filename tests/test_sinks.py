"""Tests that a rerun replaces its output without destroying the previous version."""

import pytest
from pyspark.sql.functions import raise_error

from touchline.session import create_literal_dataframe
from touchline.sources.filesystem import REPLACED_SUFFIX
from touchline.sources.sinks import (
    write_batch_by_league,
    write_by_league,
    write_report,
    write_table,
)


def make_goals_df(spark, *rows):
    return create_literal_dataframe(spark, rows, "league string, goals int")


def rows_of(df):
    return sorted(map(tuple, df.select("league", "goals").collect()))


@pytest.mark.parametrize("write", [write_table, write_by_league])
def test_rerun_can_read_the_table_it_overwrites(spark, tmp_path, write):
    original_df = write(
        make_goals_df(spark, ("ENG", 1), ("FRA", 2)), f"{tmp_path}/table"
    )
    assert rows_of(write(original_df.filter("goals = 2"), f"{tmp_path}/table")) == [
        ("FRA", 2)
    ]


@pytest.mark.parametrize("write", [write_table, write_by_league])
def test_failed_rerun_preserves_existing_table(spark, tmp_path, write):
    original_df = write(make_goals_df(spark, ("ENG", 1)), f"{tmp_path}/table")
    failing_df = make_goals_df(spark, ("FRA", 2)).withColumn(
        "goals", raise_error("stopped by the test").cast("int")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        write(failing_df, f"{tmp_path}/table")
    assert rows_of(original_df) == [("ENG", 1)]
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


@pytest.mark.parametrize("write", [write_table, write_by_league, write_report])
def test_existing_files_at_output_path_are_backed_up(spark, tmp_path, write):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("keep me")
    write(make_goals_df(spark, ("ENG", 1)), f"{tmp_path}/table")
    assert [
        path.read_text()
        for path in tmp_path.glob(f"{REPLACED_SUFFIX}/*/table/notes.txt")
    ] == ["keep me"]


def test_retried_batch_overwrites_only_its_own_rows(spark, tmp_path):
    write_batch_by_league(make_goals_df(spark, ("ENG", 1)), str(tmp_path), 0)
    for _ in range(2):
        write_batch_by_league(
            make_goals_df(spark, ("ENG", 2), ("a/b: 5%", 3)), str(tmp_path), 1
        )
    write_batch_by_league(make_goals_df(spark), str(tmp_path), 2)
    assert rows_of(spark.read.parquet(str(tmp_path))) == [
        ("ENG", 1),
        ("ENG", 2),
        ("a/b: 5%", 3),
    ]
