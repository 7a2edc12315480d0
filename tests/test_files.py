"""Tests for raw match files and combined tables. The malformed lines are synthetic."""

import os
from pathlib import Path

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    HEADER,
    arrow_table,
    csv_line,
    csv_text,
    make_df,
    incident,
    make_match_file,
    write_files,
)
from tests.comparing import assert_same_rows
from touchline.operators.matches import union_events
from touchline.sources.match_files import (
    filter_accepted_lines,
    read_match_files,
    filter_rejected_lines,
    unpack_delivery,
)

GOAL = incident("GOAL1")
CORNER = incident("CR2", match_id=102)
MALFORMED_LINES = {
    '1,"Open,B,t,F1,1,1': "unclosed_quote",
    "1,A,B,t,F1,1,1,": "too_many_fields",
    "1,A,B,t,F1,1,45+2": "bad_match_minute",
    "1,A,B,t,F1,2147483648,1": "bad_incident_number",
    "1.0,A,B,t,F1,1,1": "bad_match_id",
    HEADER: "bad_match_id",
}


def assert_incidents(actual, *expected_rows):
    assert_same_rows(actual, arrow_table("incidents", expected_rows))


def test_reads_only_top_level_csv_files_in_requested_folders(spark, tmp_path):
    files = {
        "AAA/Cup 1.csv": csv_text(GOAL, GOAL),
        "AAA/copy.csv": csv_text(GOAL, GOAL),
        "AAA/b.csv": csv_text(CORNER),
    }
    ignored_files = dict.fromkeys(
        ["AAA/notes.txt", "AAA/old/a.csv", "AAA/x.csv/a.csv", "BBB/a.csv", "a.csv"],
        csv_text(CORNER),
    )
    lines_df = read_match_files(
        spark, write_files(tmp_path / "my [data] 100%", files | ignored_files), ["AAA"]
    )
    assert_incidents(filter_accepted_lines(lines_df), *[GOAL] * 4, CORNER)
    assert {row.file_path for row in lines_df.collect()} == set(files)


def test_columns_are_aligned_by_name(spark, tmp_path):
    files = {
        "AAA/swapped.csv": '﻿\r\n"AwayTeam","Desk",HomeTeam,Minute\r\n\r\n" East ",4,"North, ""Old""",7\r\n',
        "AAA/short.csv": f'{HEADER}\n5,""\n',
    }
    assert_incidents(
        filter_accepted_lines(
            read_match_files(spark, write_files(tmp_path, files), ["AAA"])
        ),
        {
            "league": "AAA",
            "home_team": 'North, "Old"',
            "away_team": " East ",
            "match_minute": 7,
        },
        {"league": "AAA", "match_id": 5},
    )


@pytest.mark.parametrize(
    ("ending", "spoilt"),
    [("", 0), ("\r", 1)],
    ids=["no_line_end", "bare_carriage_return"],
)
def test_split_read_matches_whole_file_read(spark, tmp_path, ending, spoilt):
    lines = [
        "\ufeff",
        HEADER,
        *MALFORMED_LINES,
        "",
        *(csv_line(incident(incident_number=n % 150)) for n in range(300)),
    ]
    files = {
        "AAA/large [1].csv": "\r\n".join(lines) + ending,
        "AAA/small.csv": csv_text(CORNER),
    }
    expected = read_match_files(spark, write_files(tmp_path, files), ["AAA"]).toArrow()
    for split_bytes in (7, 1000):
        assert_same_rows(
            split_df := read_match_files(spark, str(tmp_path), ["AAA"], split_bytes),
            expected,
        )
    assert (
        filter_accepted_lines(split_df).count(),
        filter_rejected_lines(split_df).count(),
    ) == (301 - spoilt, len(MALFORMED_LINES) + spoilt)


def test_files_are_clustered_by_league_and_balanced_across_partitions(spark, tmp_path):
    file_counts = {"LARGE": 200, **{f"L{n}": 10 for n in range(20)}}
    files = {
        f"{league}/{n}.csv": csv_text(GOAL)
        for league, n_files in file_counts.items()
        for n in range(n_files)
    }
    lines_df = read_match_files(spark, write_files(tmp_path, files), list(file_counts))
    row_counts = (
        lines_df.groupBy(spark_partition_id().alias("task"), "league")
        .count()
        .toPandas()
    )
    partition_sizes = row_counts.groupby("task")["count"].sum()
    assert row_counts.groupby("league")["count"].sum().to_dict() == file_counts
    assert len(partition_sizes) == min(
        spark.sparkContext.defaultParallelism, len(files)
    )
    assert (
        len(row_counts) < len(partition_sizes) + len(file_counts)
        and partition_sizes.max() - partition_sizes.min() <= 1
    )


_TEXT = (
    st.none()
    | st.text('a ,"\\\n\r\t#é́﻿\0\U0001f600', min_size=1, max_size=6)
    | st.sampled_from(["null", '""', "\\N"])
)
_LEAGUE = st.sampled_from(
    ["AAA", "007", "a/b", "_x", ".y", "50% +", "é*[1]", "k=v", ""]
)
_NUMBER = st.none() | st.integers(-(2**31), 2**31 - 1)


def test_unpack_delivery_prevents_path_traversal(spark, tmp_path):
    paths = [
        "../escaped.csv",
        f"{tmp_path}/absolute.csv",
        "AAA/../../up.csv",
        "AAA/a.csv",
    ]
    unpack_delivery(
        make_df(
            spark, "match_files", [make_match_file(path, HEADER) for path in paths]
        ),
        str(tmp_path / "data"),
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["data"]


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, {"a": "int", "b": "string"}, [(1, "x"), (1, "x")])
    second_df = make_df(spark, {"c": "int", "a": "int"}, [(9, 2)])
    assert list(map(tuple, union_events(first_df, second_df).collect())) == [
        (1, "x", None),
        (1, "x", None),
        (2, None, 9),
    ]
